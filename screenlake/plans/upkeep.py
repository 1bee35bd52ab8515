"""Incrementally update stored tables from new dumps and rating readings.

Every step is idempotent, and an interrupted step leaves the table unchanged.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from screenlake.analyses.readings import reading_rejection_reason, filter_valid_readings
from screenlake.analyses.standard import adult_release_totals
from screenlake.functions.aggregates import content_digest, sum_or_zero
from screenlake.functions.periods import utc_week_start
from screenlake.operators.joins import skew_join
from screenlake.quality.changes import TITLE_VALUE_COLUMNS
from screenlake.sources import files
from screenlake.sources.schemas import RATINGS, CatalogError
from screenlake.sources.scratch import new_scratch_path
from screenlake.sources.versioned import VersionedTable

INITIAL_LOAD_LABEL = "first dump"


def initialize_titles(table: VersionedTable, titles: DataFrame) -> None:
    """Load the titles table from a dump, unless it is already initialized."""
    if not table.labels():
        empty_df = titles.limit(0).selectExpr("*", "false AS withdrawn", "1 AS version")
        _merge_titles(table, empty_df, titles, INITIAL_LOAD_LABEL)


def merge_title_dump(
    table: VersionedTable, dump: DataFrame, label: str = "next dump"
) -> dict[str, int]:
    """Upsert titles from a dump and soft-delete those missing from it as ``withdrawn``.

    A withdrawn title keeps its last values. Every change increments the title's ``version``.
    Returns the table's cumulative counts of ``titles``, ``withdrawn`` titles and ``changes``.
    A dump with duplicate or null keys raises ``CatalogError`` and leaves the table unchanged.
    """
    return _merge_titles(table, table.read(), dump, label)


def _merge_titles(
    table: VersionedTable, existing: DataFrame, dump: DataFrame, label: str
) -> dict[str, int]:
    values = F.struct(*TITLE_VALUE_COLUMNS)
    is_invalid = (F.count("*") > 1) | F.col("tconst").isNull()
    incoming = dump.groupBy("tconst").agg(
        F.first(values).alias("new"), is_invalid.alias("faulty")
    )
    joined = existing.select(
        "tconst", values.alias("old"), "withdrawn", "version"
    ).join(incoming, "tconst", "full")
    current = F.coalesce("new", "old")
    is_withdrawn = F.col("new").isNull()
    is_changed = ~current.eqNullSafe(F.col("old")) | (
        is_withdrawn != F.col("withdrawn")
    )
    merged = joined.select(
        "tconst",
        *(current[name].alias(name) for name in TITLE_VALUE_COLUMNS),
        is_withdrawn.alias("withdrawn"),
        F.coalesce(F.col("version") + is_changed.cast("int"), F.lit(1)).alias(
            "version"
        ),
        "faulty",
    )
    metrics = Observation()
    observed = merged.observe(
        metrics,
        F.count("*").alias("titles"),
        F.count_if("withdrawn").alias("withdrawn"),
        sum_or_zero(F.col("version") - 1).alias("changes"),
        F.count_if("faulty").alias("faulty"),
    )

    def validate_keys() -> None:
        if metrics.get["faulty"]:
            raise CatalogError(
                f"a dump repeats or lacks a key, so {table.path} stays as it was"
            )

    table.commit(observed.drop("faulty"), label, validate_keys)
    return {name: total for name, total in metrics.get.items() if name != "faulty"}


def _compute_input_digest(titles: DataFrame, aliases: DataFrame) -> str:
    """Return a digest of all input data that affects the adult release counts."""
    adult_titles = titles.filter("isAdult = 1").selectExpr("tconst", "NULL")
    inputs = aliases.select("titleId", "region").dropna().union(adult_titles)
    return inputs.agg(content_digest(*inputs.columns)).first()[0]


def initialize_region_totals(
    table: VersionedTable, titles: DataFrame, aliases: DataFrame
) -> None:
    """Store the adult release counts per region, unless the table is already initialized."""
    if not table.labels():
        totals = adult_release_totals(titles, aliases).selectExpr(
            "region",
            "0L AS old_total",
            "total AS gained",
            "0L AS lost",
            "total AS new_total",
        )
        table.commit(totals, f"nothing to {_compute_input_digest(titles, aliases)}")


def refresh_region_totals(
    table: VersionedTable, old: DataFrame, new: DataFrame, aliases: DataFrame
) -> None:
    """Incrementally update the stored counts from the ``old`` title dump to the ``new`` one.

    Only aliases of titles whose adult status changed are counted. Updates are identified by their
    input digests, so repeating the last one is a no-op. If the stored counts do not correspond to
    ``old`` and these aliases, the baseline is recomputed first.
    """
    old_digest = _compute_input_digest(old, aliases)
    new_digest = _compute_input_digest(new, aliases)
    label = f"{old_digest} to {new_digest}"
    last_label = ["", *table.labels()][-1]
    if last_label == label:
        return
    if last_label.endswith(old_digest):
        baseline = table.read().filter("new_total > 0").select("region", "new_total")
    else:
        baseline = adult_release_totals(old, aliases)
    title_deltas = (
        old.filter("isAdult = 1")
        .selectExpr("tconst AS titleId", "-1 AS change")
        .union(new.filter("isAdult = 1").selectExpr("tconst", "1"))
        .groupBy("titleId")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    region_deltas = (
        skew_join(aliases.select("titleId", "region").dropna(), title_deltas, "titleId")
        .groupBy("region")
        .agg(
            F.expr("count_if(change > 0) AS gained"),
            F.expr("count_if(change < 0) AS lost"),
        )
    )
    joined = (
        baseline.toDF("region", "old_total")
        .join(region_deltas, "region", "full")
        .fillna(0)
    )
    table.commit(
        joined.withColumn("new_total", F.expr("old_total + gained - lost")), label
    )


def initialize_ratings(table: VersionedTable, ratings: DataFrame) -> None:
    """Load the ratings table from a dump, unless it is already initialized."""
    if not table.labels():
        null_columns = ["timestamp(NULL) AS observedAt", "bigint(NULL) AS updateId"]
        table.commit(
            ratings.selectExpr(*RATINGS.columns, *null_columns), INITIAL_LOAD_LABEL
        )


def upsert_ratings(table: VersionedTable, readings: DataFrame, label: str) -> None:
    """Upsert the latest valid reading for each title, unless the stored row is newer.

    Rows are compared by ``observedAt`` and ``updateId``, so late and duplicate readings are safe.
    """
    updates = filter_valid_readings(readings).select(
        *RATINGS.columns, "observedAt", "updateId"
    )
    table.upsert(updates, "tconst", ["observedAt", "updateId"], label)


def upsert_weekly(
    table: VersionedTable, readings: DataFrame, quarantine: str
) -> list[str]:
    """Upsert a feed in weekly batches by ``receivedAt`` and return the applied batch labels.

    Batches are identified by a content digest. Committed batches are skipped, so an interrupted
    run resumes where it stopped, while different data for the same week is still applied. Invalid
    readings are deduplicated and appended to ``quarantine`` with their rejection reason,
    partitioned by week.
    """
    spark = table.spark
    weekly = readings.withColumn("week", utc_week_start("receivedAt"))
    # Partition by week once, so each batch reads only its own files instead of the whole feed.
    staging_path = new_scratch_path(spark, "weeks")
    weekly.write.partitionBy("week").parquet(staging_path)
    staged = spark.read.schema(weekly.schema).parquet(staging_path)

    digest_columns = ["updateId", *RATINGS.columns, F.unix_micros("observedAt")]
    weeks = (
        staged.groupBy("week")
        .agg(content_digest(*digest_columns))
        .orderBy("week")
        .collect()
    )
    batches = {f"week of {week}, content {digest}": week for week, digest in weeks}

    rejected = (
        staged.withColumn("reason", reading_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )
    if files.exists(spark, quarantine):
        quarantined = spark.read.schema(rejected.schema).parquet(str(quarantine))
        week_filter = (
            F.col("week").isin(list(batches.values())) | F.col("week").isNull()
        )
        rejected = rejected.subtract(
            quarantined.filter(week_filter).select(rejected.columns)
        )
    rejected.write.mode("append").partitionBy("week").parquet(str(quarantine))

    applied = set(table.labels())
    pending = [label for label in batches if label not in applied]
    for label in pending:
        upsert_ratings(
            table, staged.filter(F.col("week").eqNullSafe(batches[label])), label
        )
    return pending
