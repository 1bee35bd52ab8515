"""Registry of all queries that run against a catalog folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from screenlake.analyses import queries as analyses
from screenlake.graph import queries as graph
from screenlake.models import queries as models
from screenlake.plans import queries as plans
from screenlake.quality import queries as quality
from screenlake.recipes import combining, computing, handling, selecting

_MODULES = (
    analyses,
    quality,
    plans,
    graph,
    models,
    selecting,
    combining,
    computing,
    handling,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
