"""Entry points that run the graph algorithms on the catalogue in a folder."""

from pyspark.sql import DataFrame, SparkSession

from screenlake.graph import communities, costars, reach, triangles
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import ACTING_CATEGORIES


def _load_co_star_graph(spark: SparkSession, folder: str) -> costars.CoStarGraph:
    return costars.build_co_star_graph(
        Catalog.open(spark, folder).credits(category=ACTING_CATEGORIES)
    )


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of people linked by shared titles."""
    return reach.collaboration_components(Catalog.open(spark, folder).credits())


def degrees_of_separation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find each person's distance and predecessor on a shortest path from the most credited one."""
    return reach.degrees_of_separation(Catalog.open(spark, folder).credits(), **options)


def co_star_core(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the k-core of the co-star graph."""
    return costars.co_star_core(_load_co_star_graph(spark, folder), **options)


def co_star_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each performer's triangle count and local clustering coefficient."""
    return triangles.co_star_triangles(_load_co_star_graph(spark, folder))


def co_star_communities(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Detect communities of performers with the Louvain method."""
    return communities.co_star_communities(
        _load_co_star_graph(spark, folder), **options
    )
