"""Streaming alerts for sudden rating changes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from screenlake.analyses.readings import filter_valid_readings
from screenlake.functions.periods import utc_day
from screenlake.operators.joins import skew_join, union_all
from screenlake.operators.ordered import with_window_measures, lag
from screenlake.sources import files
from screenlake.sources.schemas import RATING_UPDATES
from screenlake.sources.scratch import ScratchTable
from screenlake.sources.versioned import VersionedTable
from screenlake.streaming.batches import (
    BatchLog,
    foreach_batch_writer,
    deduplicate_stream,
    get_latest_records,
)

_RATING_DECIMAL_TYPE = "decimal(22, 20)"
_READING_COLUMNS = ["updateId", "tconst", "observedAt", "averageRating"]
_EVENT_TIME_ORDER = ["observedAt", "updateId"]
_RATING_CHANGE_SCHEMA = (
    "updateId bigint, tconst string, observedAt timestamp, averageRating double, "
    "previous_rating double"
)


class RatingJumps:
    """Detects readings whose rating differs from the previous reading's by at least ``min_jump``.

    In-order readings are compared against a table of the latest reading per title. A late reading
    is inserted in event-time order and can change whether the next one triggers an alert, so all
    readings are logged and invalidated alerts are retracted. The log is read only when late
    readings arrive, and only from the day of the earliest one onward.
    """

    def __init__(self, spark: SparkSession, folder: str, min_jump: float = 0.5):
        self._folder = folder
        self._min_jump = Decimal(str(min_jump))
        self._latest = VersionedTable(spark, files.join(folder, "latest"))
        self._steps = BatchLog(
            spark, files.join(folder, "readings"), f"{_RATING_CHANGE_SCHEMA}, day date"
        )
        alerts_path = files.join(folder, "alerts")
        self._alerts = BatchLog(
            spark, alerts_path, f"{_RATING_CHANGE_SCHEMA}, stands boolean"
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        valid_readings = filter_valid_readings(RATING_UPDATES.typed(readings)).select(
            _READING_COLUMNS
        )
        return foreach_batch_writer(
            deduplicate_stream(valid_readings), self._compare, self._folder
        )

    def read(self) -> DataFrame:
        active_alerts = get_latest_records(self._alerts.read(), ["updateId"]).filter(
            "stands"
        )
        return active_alerts.select(
            "updateId", "tconst", "observedAt", "previous_rating", "averageRating"
        )

    def _compare(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = batch_df.withColumn("is_new", F.lit(True))
        if batch_id:
            readings = readings.union(
                self._neighbours(batch_df, batch_id).select("*", F.lit(False))
            )
        rating_changes = with_window_measures(
            readings,
            ["tconst"],
            _EVENT_TIME_ORDER,
            previous_rating=lag("averageRating"),
            follows_new=lag("is_new"),
        ).filter("is_new OR follows_new")
        # Sort by day so that scans filtered by start day can skip earlier Parquet pages.
        log_records = rating_changes.select(
            *_READING_COLUMNS, "previous_rating", utc_day("observedAt").alias("day")
        )
        self._steps.write(log_records.sortWithinPartitions("day"), batch_id)

        # Compare as decimals: in floating point, 4.1 - 3.6 is slightly less than 0.5.
        current_rating = F.col("averageRating").cast(_RATING_DECIMAL_TYPE)
        previous_rating = F.col("previous_rating").cast(_RATING_DECIMAL_TYPE)
        is_jump = F.coalesce(
            F.abs(current_rating - previous_rating) >= self._min_jump, F.lit(False)
        )
        alert_updates = rating_changes.withColumn("stands", is_jump).filter(
            "stands OR NOT is_new"
        )
        self._alerts.write(
            alert_updates.select(*_READING_COLUMNS, "previous_rating", "stands"),
            batch_id,
        )
        if len(self._latest.labels()) == batch_id:
            self._latest.upsert(
                batch_df, "tconst", _EVENT_TIME_ORDER, f"batch {batch_id}"
            )

    def _neighbours(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the readings from earlier batches needed to evaluate this batch.

        For each title in the batch, these are the reading just before its earliest new reading
        and all subsequent ones.
        """
        min_event_times = batch_df.groupBy("tconst").agg(
            F.min("observedAt").alias("first_new")
        )
        is_late = F.col("first_new") <= F.col("observedAt")
        latest = ScratchTable(
            self._latest.read(version=batch_id).join(min_event_times, "tconst"),
            late_since=F.min(F.when(is_late, F.unix_date(utc_day("first_new")))),
        )
        in_order_df = latest.rows.filter(~is_late).select(_READING_COLUMNS)
        if latest.measured["late_since"] is None:
            return in_order_df

        start_date = F.date_from_unix_date(F.lit(latest.measured["late_since"]))
        recent_df = self._steps.read(before=batch_id).filter(F.col("day") >= start_date)
        late_titles = latest.rows.filter(is_late).select("tconst", "first_new")
        subsequent_df = get_latest_records(
            skew_join(recent_df, late_titles, "tconst").filter(is_late), ["updateId"]
        )
        # Each title's first subsequent reading stores the preceding rating. Use that as a
        # synthetic baseline reading with a null timestamp.
        baseline_df = subsequent_df.groupBy("tconst").agg(
            F.min_by("previous_rating", F.struct(*_EVENT_TIME_ORDER)).alias(
                "averageRating"
            ),
            *(F.lit(None).alias(name) for name in _EVENT_TIME_ORDER),
        )
        return union_all(
            df.select(_READING_COLUMNS)
            for df in (in_order_df, subsequent_df, baseline_df)
        )
