"""Streaming activity metrics and sessionization for the rating readings feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from screenlake.analyses.readings import filter_valid_readings
from screenlake.functions.periods import MICROS_PER_MINUTE, floor_to, utc_day
from screenlake.sources import files
from screenlake.sources.schemas import RATING_UPDATES
from screenlake.sources.versioned import VersionedTable
from screenlake.streaming.batches import (
    BatchLog,
    foreach_batch_writer,
    deduplicate_stream,
    get_latest_records,
)


class DailyActivity:
    """Tracks readings, distinct titles, mean rating and late readings per day and title type."""

    def __init__(self, spark: SparkSession, folder: str, late_minutes: int = 60):
        self._folder = folder
        self._late_micros = late_minutes * MICROS_PER_MINUTE
        self._days = VersionedTable(spark, files.join(folder, "days"))

    def writer(self, readings: DataFrame, titles: DataFrame) -> DataStreamWriter:
        def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
            title_totals = batch_df.groupBy("day", "tconst").agg(
                F.count("reading").alias("readings"),
                F.count_if(F.col("reading").isNull()).alias("titles"),
                F.sum("reading.averageRating").alias("rating_sum"),
                F.count_if("reading.late").alias("late_readings"),
            )
            enriched_df = title_totals.join(
                titles.select("tconst", "titleType"), "tconst", "left"
            )
            self._days.add_once(
                enriched_df.drop("tconst"), ["day", "titleType"], f"batch {batch_id}"
            )

        delay_micros = F.unix_micros("receivedAt") - F.unix_micros("observedAt")
        reading = F.struct(
            "updateId",
            "averageRating",
            (delay_micros > self._late_micros).alias("late"),
        )
        # Emit an extra row with a null reading to mark each (day, title) pair. One deduplication
        # then yields both the new readings and the new titles, so all metrics are additive.
        events = filter_valid_readings(RATING_UPDATES.typed(readings)).select(
            utc_day("observedAt").alias("day"),
            "tconst",
            F.explode(F.array(reading, F.lit(None))).alias("reading"),
        )
        return foreach_batch_writer(
            deduplicate_stream(events), update_daily_totals, self._folder
        )

    def read(self) -> DataFrame:
        mean_rating_expr = "rating_sum / readings AS mean_rating"
        return self._days.read().selectExpr(
            "day", "titleType", "readings", "titles", mean_rating_expr, "late_readings"
        )


class AttentionBursts:
    """Groups each title's readings into sessions with no gap longer than ``gap_minutes``.

    Only sessions with at least ``min_readings`` are returned, but all are logged, because a late
    reading can extend a session or merge two. Each batch logs the sessions it creates or updates,
    plus a tombstone (zero readings) for each session that is merged into another.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 60,
        min_readings: int = 5,
    ):
        self._folder = folder
        self._min_readings = min_readings
        self._gap = gap_minutes * MICROS_PER_MINUTE
        schema = (
            "tconst string, start_micros bigint, end_micros bigint, readings bigint"
        )
        self._stretches = BatchLog(spark, files.join(folder, "stretches"), schema)

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        events = (
            RATING_UPDATES.typed(readings)
            .select("updateId", "tconst", "observedAt")
            .dropna()
        )
        return foreach_batch_writer(
            deduplicate_stream(events), self._merge, self._folder
        )

    def read(self) -> DataFrame:
        sessions = _get_current_sessions(self._stretches.read())
        return sessions.filter(F.col("readings") >= self._min_readings).select(
            "tconst",
            F.timestamp_micros("start_micros").alias("started_at"),
            F.timestamp_micros("end_micros").alias("ended_at"),
            "readings",
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        event_micros = F.unix_micros("observedAt")
        # Readings in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits skew: even the hottest title has at most one row per bucket.
        new_intervals = (
            batch_df.groupBy(
                "tconst", floor_to(event_micros, max(self._gap, 1)).alias("slot")
            )
            .agg(
                F.min(event_micros).alias("start_micros"),
                F.max(event_micros).alias("end_micros"),
                F.count("*").alias("readings"),
            )
            .drop("slot")
        )
        min_event_micros = batch_df.agg(F.min(event_micros)).scalar()
        candidate_sessions = (
            self._stretches.read(before=batch_id)
            .filter(F.col("end_micros") >= min_event_micros - self._gap)
            .join(new_intervals.select("tconst").distinct(), "tconst", "left_semi")
        )
        intervals = _get_current_sessions(candidate_sessions).withColumn(
            "is_new", F.lit(False)
        )
        intervals = intervals.unionByName(
            new_intervals.withColumn("is_new", F.lit(True))
        )
        self._stretches.write(_merge_sessions(intervals, self._gap), batch_id)


def _get_current_sessions(session_log: DataFrame) -> DataFrame:
    return get_latest_records(session_log, ["tconst", "start_micros"]).filter(
        F.col("readings") > 0
    )


def _merge_sessions(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge intervals at most ``gap_micros`` apart and return changed sessions and tombstones."""
    title_window = Window.partitionBy("tconst").orderBy("start_micros", "is_new")
    max_previous_end = F.max("end_micros").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("start_micros") - max_previous_end > gap_micros, F.lit(True)
    )
    session_window = Window.partitionBy("tconst", "stretch")
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("stretch", F.count_if("opens").over(title_window))
        .select(
            "tconst",
            "start_micros",
            F.max("end_micros").over(session_window).alias("end_micros"),
            F.when(F.col("opens"), F.sum("readings").over(session_window))
            .otherwise(0)
            .alias("readings"),
            (
                F.bool_or("is_new").over(session_window) & F.expr("opens OR NOT is_new")
            ).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )
