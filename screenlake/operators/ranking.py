"""Top-N operators: global, per group, and per group with exclusions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import with_window_measures, position
from screenlake.session import get_shuffle_partitions

_NUMBERS_PER_BLOCK = 4096


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a 1-based rank column if ``rank`` is given.

    Each task keeps only its local top ``k``, which avoids a full sort.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return (
        top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
        if rank
        else top_df
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "row_num",
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, numbered from 1 in column ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so skewed groups are safe.
    This only applies up to ``windowGroupLimitThreshold``; for a larger ``n``, groups are ranked
    in slices.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= limit_threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= n)
    ranked = with_window_measures(df, group_cols, order_by, **{rank: position()})
    return ranked.filter(F.col(rank) <= n).withColumn(rank, F.col(rank).cast("int"))


def explode_range(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for every number from 1 to ``stop``, splitting long ranges across tasks."""
    blocks = (
        df.withColumn("_last", stop.cast("bigint"))
        .filter(F.col("_last") >= 1)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), "_last", F.lit(_NUMBERS_PER_BLOCK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    block_end = F.least(F.col("_first") + (_NUMBERS_PER_BLOCK - 1), F.col("_last"))
    return blocks.select(
        *df.columns, F.explode(F.sequence("_first", block_end)).alias(output_col)
    )


def top_n_excluding(
    groups: DataFrame, exclusions: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` items of a ranking for each group, skipping the group's exclusions.

    ``groups`` has one row per group and only key columns. ``ranking`` numbers its items from 1
    in ``position``; any columns it shares with ``groups`` select each group's ranking.
    ``exclusions`` has distinct pairs of group key and item key. The result has the group key,
    the ranking's columns and ``row_num``.

    A group with ``h`` exclusions finds its ``n`` items within the top ``h + n``. Only those are
    candidates, so the cost scales with the size of ``exclusions`` rather than groups times items.
    """
    group_keys = groups.columns
    ranking_keys = [name for name in group_keys if name in ranking.columns]
    item_keys = ranking_keys + [
        name for name in exclusions.columns if name not in group_keys
    ]
    excluded = skew_join(
        exclusions, ranking.select(*item_keys, "position"), item_keys
    ).select(*group_keys, "position")
    exclusion_counts = groups.join(
        excluded.groupBy(*group_keys).count(), group_keys, "left"
    )
    candidates = explode_range(
        exclusion_counts, F.coalesce("count", F.lit(0)) + n, "position"
    ).drop("count")
    eligible = candidates.join(excluded, [*group_keys, "position"], "left_anti")
    top_eligible = top_n_per_group(eligible, group_keys, ["position"], n)
    return skew_join(top_eligible, ranking, [*ranking_keys, "position"])
