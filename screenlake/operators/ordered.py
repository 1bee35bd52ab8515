"""Skew-resistant ordered window functions.

A standard window sends each group to one task, which fails when one person or series holds a
large share of the rows. Here rows are range-partitioned by group and sort order, so a large group
is split across consecutive partitions (slices). The window is evaluated within each slice. Only a
slice's first and last groups can span a boundary, so summaries of those two are enough to correct
the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName, as_column
from screenlake.sources.scratch import ScratchTable, checkpoint


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then corrected across slices.

    ``within`` computes the local value, as if the slice held the whole group. ``summary``,
    evaluated at the group's last row in the slice, is the state that other slices need; it
    defaults to ``within``. ``across`` reduces a group's summaries to one correction per slice, and
    ``combine`` applies that correction, which is null where none is needed.
    """

    within: Callable[[WindowSpec], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    summary: Callable[[WindowSpec], Column] | None = None


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap the value in a struct to distinguish a null value from a missing row."""
    return F.struct(as_column(value).alias("value"))


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group."""
    return SlicedWindowFunction(
        within=lambda rows: F.row_number().over(rows).cast("bigint"),
        across=lambda size, slices: F.sum(size).over(_cumulative_frame(slices, -1)),
        combine=lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in each group."""
    return SlicedWindowFunction(
        within=lambda rows: F.count("*").over(
            _cumulative_frame(rows, Window.unboundedFollowing)
        ),
        across=lambda size, slices: F.sum(size).over(
            _cumulative_frame(slices, Window.unboundedFollowing)
        ),
        combine=lambda size, total: F.coalesce(total, size),
    )


def running_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda rows: F.max(value).over(
            _cumulative_frame(rows, Window.currentRow)
        ),
        across=lambda slice_max, slices: F.max(slice_max).over(
            _cumulative_frame(slices, -1)
        ),
        combine=F.greatest,
    )


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row of a group."""
    return SlicedWindowFunction(
        within=lambda rows: F.lag(_wrap_in_struct(value)).over(rows),
        summary=lambda rows: _wrap_in_struct(value),
        across=lambda last, slices: F.lag(last).over(slices),
        combine=lambda local, correction: F.coalesce(local, correction)["value"],
    )


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row of a group."""
    return SlicedWindowFunction(
        within=lambda rows: F.lead(_wrap_in_struct(value)).over(rows),
        summary=lambda rows: F.first(_wrap_in_struct(value)).over(
            _cumulative_frame(rows, Window.currentRow)
        ),
        across=lambda first, slices: F.lead(first).over(slices),
        combine=lambda local, correction: F.coalesce(local, correction)["value"],
    )


def trailing_values(value: ColumnOrName, length: int) -> SlicedWindowFunction:
    """Collect the last ``length`` values, including nulls and the current row, into an array."""

    def combine(local: Column, correction: Column) -> Column:
        merged = F.coalesce(F.concat(correction, local), local)
        return F.slice(merged, -F.least(F.size(merged), F.lit(length)), length)["value"]

    return SlicedWindowFunction(
        within=lambda rows: F.collect_list(_wrap_in_struct(value)).over(
            rows.rowsBetween(1 - length, 0)
        ),
        across=lambda tail, slices: F.flatten(
            F.collect_list(tail).over(slices.rowsBetween(-length, -1))
        ),
        combine=combine,
    )


def with_window_measures(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **measures: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per measure, computed over each group's rows sorted by ``order``.

    ``order`` must break all ties between distinct rows. Null keys form a group of their own.
    """
    sliced = rows.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local_window = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    summary = F.struct(
        F.struct(*group_cols).alias("_group"),
        *(
            (func.summary or func.within)(local_window).alias(name)
            for name, func in measures.items()
        ),
    )
    is_last = F.lead(F.lit(True)).over(local_window).isNull()
    # Range boundaries are sampled, so materialize once to give both consumers the same slices.
    partial = ScratchTable(
        sliced.select(
            "*",
            *(func.within(local_window).alias(name) for name, func in measures.items()),
            F.when(is_last, summary).alias("_summary"),
        ),
        was_cut=F.count_if(F.col("_slice") > 0) > 0,
    )

    summaries = partial.rows.filter(
        F.col("_summary").isNotNull() & partial.measured["was_cut"]
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
    corrections = F.broadcast(_compute_slice_corrections(summaries, measures))
    join_conditions = [F.col("_slice") == F.col("_corrected_slice")]
    join_conditions += [
        F.col(name).eqNullSafe(F.col("_group")[name]) for name in group_cols
    ]
    return partial.rows.join(corrections, join_conditions, "left").select(
        *rows.columns,
        *(
            func.combine(F.col(name), F.col("_correction")[name]).alias(name)
            for name, func in measures.items()
        ),
    )


def _compute_slice_corrections(
    summaries: DataFrame, measures: dict[str, SlicedWindowFunction]
) -> DataFrame:
    boundary_groups = (
        summaries.groupBy("_slice")
        .agg(F.min("_summary").alias("first"), F.max("_summary").alias("last"))
        .select("_slice", F.inline(F.array_distinct(F.array("first", "last"))))
    )
    slices = Window.partitionBy("_group").orderBy("_slice")
    correction_cols = [
        func.across(F.col(name), slices).alias(name) for name, func in measures.items()
    ]
    return boundary_groups.select(
        F.col("_slice").alias("_corrected_slice"),
        "_group",
        F.struct(*correction_cols).alias("_correction"),
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Sort all rows and add a 1-based row number without shuffling to a single partition.

    The result stays sorted, so it can be written without sorting again.
    """
    # The generated ID is the partition ID followed by a 33-bit row index within the partition.
    local_row_number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    ordered = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_slice": F.spark_partition_id(), name: local_row_number}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    partition_sizes = dict(ordered.groupBy("_slice").count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_slice")]
    return ordered.withColumn(name, offset + F.col(name)).drop("_slice")
