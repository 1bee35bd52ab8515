"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salt columns that identify a tile, i.e. a pair of one left block and one right block.
TILE_COLUMNS = ("_left_block", "_right_block")


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``df.join(other, on, how)`` where ``df`` may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step relies on their partitioning. That does not hold when ``other`` is
    an aggregate or a join on the same key, or when one follows. Adding a hash of the key to the
    join keys forces dedicated shuffles, so skew handling always applies. A side that turns out to
    be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types.get(key) != right_types.get(key) for key in keys):
        raise TypeError(f"both sides need {', '.join(keys)}, with the same types")
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with ``TILE_COLUMNS`` so each matching row pair shares exactly one tile.

    Each side's rows for a key are hashed into blocks of about ``block`` rows, and each block is
    replicated for every block on the other side. Both sides are scanned more than once.
    """
    tagged_keys = left.select(*keys, F.lit(0).alias("_side")).union(
        right.select(*keys, F.lit(1))
    )
    num_blocks = [
        F.ceil(F.count_if(F.col("_side") == side) / block) for side in range(2)
    ]
    block_counts = tagged_keys.groupBy(*keys).agg(F.array(*num_blocks).alias("_blocks"))

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        own_blocks = F.col("_blocks")[side]
        other_blocks = F.col("_blocks")[1 - side]
        return (
            skew_join(df, block_counts.filter(F.array_min("_blocks") > 0), keys)
            .withColumn(TILE_COLUMNS[side], F.pmod(F.xxhash64(*df.columns), own_blocks))
            .withColumn(
                TILE_COLUMNS[1 - side],
                F.explode(F.sequence(F.lit(0), other_blocks - 1)),
            )
            .drop("_blocks")
        )

    return add_salt(left, 0), add_salt(right, 1)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block: int = 1024
) -> DataFrame:
    """Run a salted inner join on many-to-many keys.

    AQE detects skew by input size, so it would leave a few thousand rows that produce millions in
    a single task. Salting limits the output per join key to about ``block`` squared rows.
    """
    left, right = assign_tiles(left, right, keys, block)
    return left.join(right.hint("merge"), [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
