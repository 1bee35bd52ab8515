"""Skew-aware partitioning that bounds the number of rows per task for any input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.sources.scratch import materialize

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 25_000
_PARTS_PER_TASK = 4
_SAMPLES_PER_PART = 100


def estimate_num_partitions(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return a partition count that respects ``rows_per_task`` and uses all cores if worthwhile."""
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / rows_per_task),
        min(row_count // _MIN_ROWS_PER_TASK, cores),
        1,
    )


class KeyPartitioner:
    """Partitions ``rows``, and DataFrames derived from it, by ``keys``, salting hot keys.

    The partition count scales with the row count so that sorts and aggregations stay in memory.
    Hot keys are detected by sampling, which affects only the partitioning, never the results.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ):
        self._keys = list(keys)
        self._tasks = estimate_num_partitions(rows, rows_per_task)
        bucket_size = rows_per_task / _PARTS_PER_TASK
        fraction = min(_SAMPLES_PER_PART / bucket_size, 1.0)
        num_buckets = (
            F.ceil(F.count("*") / fraction / bucket_size).cast("int").alias("_parts")
        )
        hot_keys = (
            rows.select(*keys)
            .sample(fraction, 0)
            .groupBy(*keys)
            .agg(num_buckets)
            .filter("_parts > 1")
        )
        # Safe to broadcast: each hot key exceeds one salt bucket, so there are fewer hot keys
        # than buckets.
        self._hot = F.broadcast(
            materialize(hot_keys) if self._tasks > 1 else hot_keys.limit(0)
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hot, self._keys, "left").fillna({"_parts": 1})

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Add the salt column ``_part`` and repartition by key and salt.

        Identical rows get the same salt. Null keys never match in a join, so they can take any.
        """
        keys_not_null = F.least(
            F.lit(True), *(F.col(key).isNotNull() for key in self._keys)
        )
        num_buckets = F.when(keys_not_null, F.col("_parts")).otherwise(
            self._tasks * _PARTS_PER_TASK
        )
        salt = F.pmod(F.hash(*rows.columns), num_buckets).alias("_part")
        salted = self._with_parts(rows).select(*rows.columns, salt)
        return salted.repartition(self._tasks, *self._keys, "_part")

    def by_key(self, rows: DataFrame) -> DataFrame:
        """Repartition by key without salting. The input should have no hot keys."""
        return rows.repartition(self._tasks, *self._keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with hot keys, and the remaining rows repartitioned by key."""
        hot_df, non_hot_df = (
            rows.join(self._hot, self._keys, how) for how in ("left_semi", "left_anti")
        )
        return hot_df, self.by_key(non_hot_df)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        distinct: bool = False,
    ) -> DataFrame:
        """Run a salted inner or left join with a table that has few rows per key.

        With ``distinct``, ``rows`` is deduplicated first, which needs no extra shuffle.
        """
        salted = self._dealt(rows).distinct() if distinct else self._dealt(rows)
        salt = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
        replicated = self._with_parts(other).select(*other.columns, salt)
        join_keys = [*self._keys, "_part"]
        return salted.join(
            replicated.repartition(self._tasks, *join_keys).hint("merge"),
            join_keys,
            how,
        ).drop("_part")

    def sums(self, rows: DataFrame, within: str, **aggs: Column) -> DataFrame:
        """Compute counts or sums per key and ``within`` value, partitioned by key."""
        grouped = self._dealt(rows).groupBy(*self._keys, "_part", within)
        partial = self.by_key(
            grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        return partial.groupBy(*self._keys, within).agg(
            *(F.sum(name).alias(name) for name in aggs)
        )
