"""Shared aggregate expressions. All support map-side aggregation, so hot keys are cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName, as_column


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def set_digest(column: ColumnOrName) -> Column:
    """Hash a group of distinct values to a 128-bit digest string without collecting them."""
    return F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(salt), column)) for salt in range(2))
    )


def content_digest(*columns: ColumnOrName) -> Column:
    """Return a short, order-independent checksum of a group's rows."""
    # Serialize to JSON so each value stays tied to its column even when other columns are null.
    row_hash = F.xxhash64(F.to_json(F.struct(*columns)))
    hash_sum = sum_or_zero(row_hash.cast("decimal(38, 0)")).cast("string")
    return F.substring(F.sha2(hash_sum, 256), 1, 16)


def argmax_key(key: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the key with the highest score (lowest key on ties), or null without any scores."""
    score = as_column(score)
    sort_key = F.struct(
        (-score.cast("double")).alias("deficit"), as_column(key).alias("key")
    )
    return F.min(F.when(score.isNotNull(), sort_key))["key"]
