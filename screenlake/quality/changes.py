"""Change detection between two dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.sources.schemas import TITLES

TITLE_VALUE_COLUMNS = [name for name in TITLES.columns if name != TITLES.key]


def title_dump_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed titles, with the names of the changed columns.

    Typed values are compared, so differences in number or null formatting are ignored.
    """
    joined = old.select("tconst", F.struct(*TITLE_VALUE_COLUMNS).alias("old")).join(
        new.select("tconst", F.struct(*TITLE_VALUE_COLUMNS).alias("new")),
        "tconst",
        "full",
    )
    before, after = F.col("old"), F.col("new")
    in_both = before.isNotNull() & after.isNotNull()
    change = (
        F.when(in_both, "changed").when(before.isNull(), "added").otherwise("removed")
    )
    changed_columns = [
        F.when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in TITLE_VALUE_COLUMNS
    ]
    return joined.filter(~before.eqNullSafe(after)).select(
        "tconst",
        change.alias("change"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )
