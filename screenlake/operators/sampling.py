"""Deterministic sampling that does not depend on partitioning or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName


def hash_to_unit_interval(*cols: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` distinct rows in pseudorandom order.

    Rows are filtered by hash first, so only about twice that many are shuffled.
    """
    row_hash = hash_to_unit_interval(F.lit(seed), *df.columns)
    fraction = 2 * size / max(df.count(), 1)
    return df.filter(row_hash < fraction).distinct().orderBy(row_hash).limit(size)
