import sys

from screenlake.cli import main

sys.exit(main())
