"""Table previews and column profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName
from screenlake.functions.aggregates import sum_or_zero
from screenlake.functions.values import known_text, parse_as, quoted


def preview(
    df: DataFrame, n: int = 10, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order`` for a deterministic result."""
    return (df.orderBy(*order) if order else df).limit(n)


def profile(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Return one row per column with its type and its missing, malformed and distinct counts.

    ``types`` maps string columns to their expected types. Numbers are compared by value, so ``01``
    equals ``1``. The table is scanned once, and the counts are exact.
    """
    columns = [
        (name, dtype, (types or {}).get(name, dtype) if dtype == "string" else dtype)
        for name, dtype in df.dtypes
    ]
    cells = F.array(
        *(_profile_cell(index, *column) for index, column in enumerate(columns))
    )
    is_malformed = ~F.col("missing") & F.col("value").isNull()
    counts = (
        df.select(F.inline(cells))
        .groupBy("index", "missing", "value")
        .agg(F.count("*").alias("cells"))
        .groupBy("index")
        .agg(
            F.sum("cells").alias("row_count"),
            sum_or_zero(F.when(F.col("missing"), F.col("cells"))).alias(
                "missing_count"
            ),
            sum_or_zero(F.when(is_malformed, F.col("cells"))).alias("malformed_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    # Build the metadata separately from the counts so an empty table still gets a row per column.
    column_metadata = [
        F.struct(
            F.lit(index).alias("index"),
            F.lit(name).alias("column_name"),
            F.lit(expected_type).alias("data_type"),
        )
        for index, (name, _, expected_type) in enumerate(columns)
    ]
    metadata_df = df.sparkSession.tvf.inline(F.array(*column_metadata))
    return metadata_df.join(counts, "index", "left").drop("index").fillna(0)


def _profile_cell(index: int, name: str, dtype: str, expected_type: str) -> Column:
    if dtype == "string":
        raw_value = known_text(name)
        value = parse_as(name, expected_type)
    else:
        raw_value = value = F.col(quoted(name))
    if expected_type == "double":
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value = value + 0.0
    return F.struct(
        F.lit(index).alias("index"),
        raw_value.isNull().alias("missing"),
        value.cast("string").alias("value"),
    )
