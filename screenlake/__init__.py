"""Spark reports, data quality checks, graphs and models for a film and television catalog."""

import sys

from pyspark import cloudpickle

from screenlake.session import build_session
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import CatalogError

__all__ = ["Catalog", "CatalogError", "build_session"]

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
