"""Streaming top-N charts, republished after every batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from screenlake.analyses.readings import latest_readings, filter_valid_readings
from screenlake.analyses.standard import adult_release_totals, top_regions
from screenlake.functions.lists import distinct_pieces
from screenlake.operators.ranking import top_n_per_group
from screenlake.sources import files
from screenlake.sources.schemas import ALIASES, RATING_UPDATES
from screenlake.sources.scratch import ScratchTable, materialize
from screenlake.sources.versioned import VersionedTable
from screenlake.streaming.batches import (
    BatchLog,
    foreach_batch_writer,
    get_latest_records,
)


class AdultRegionChart:
    """The top ``k`` regions by number of adult title releases, updated as alias files arrive."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 100):
        self._folder, self._k = folder, k
        self._totals = VersionedTable(spark, files.join(folder, "totals"))
        self._chart = VersionedTable(spark, files.join(folder, "chart"))

    def writer(self, aliases_df: DataFrame, titles_df: DataFrame) -> DataStreamWriter:
        adult_df = materialize(
            titles_df.filter("isAdult = 1").select("tconst", "isAdult")
        )

        def publish_chart(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch {batch_id}"
            self._totals.add_once(
                adult_release_totals(adult_df, batch_df), ["region"], label
            )
            self._chart.commit(top_regions(self._totals.read(), self._k), label)

        return foreach_batch_writer(
            ALIASES.typed(aliases_df.select("titleId", "region")),
            publish_chart,
            self._folder,
        )

    def read(self) -> DataFrame:
        return top_regions(self._chart.read(), self._k)


class GenreChart:
    """The top ``n`` titles per genre by latest rating reading, falling back to the dump's rating.

    When a top title's rating drops, another title must replace it. To avoid re-ranking the full
    catalog in most cases, a shortlist stores ``reserve`` extra titles per genre. It ends with a
    cutoff row (``is_bound``): every title ranked above the cutoff is on the shortlist. Batches are
    merged incrementally, and the shortlist is rebuilt only when some genre is left with fewer than
    ``n`` titles above its cutoff.

    The titles and the dump's ratings must not change between runs that use the same folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n: int = 10, reserve: int = 200
    ):
        self._folder = folder
        self._n = n
        self._depth = n + reserve + 1
        schema = "tconst string, averageRating double"
        self._readings = BatchLog(spark, files.join(folder, "readings"), schema)
        self._shortlists = BatchLog(
            spark,
            files.join(folder, "shortlists"),
            f"genre string, {schema}, is_bound boolean, row_num int",
        )
        self._chart = VersionedTable(spark, files.join(folder, "chart"))

    def writer(
        self, readings_df: DataFrame, titles_df: DataFrame, ratings_df: DataFrame
    ) -> DataStreamWriter:
        def publish_chart(updates_df: DataFrame, batch_id: int) -> None:
            self._readings.write(updates_df, batch_id)
            if not (
                batch_id and self._update_shortlist(updates_df, titles_df, batch_id)
            ):
                self._draw_up_shortlist(titles_df, ratings_df, batch_id)
            chart_df = self._shortlists.read_batch(batch_id).filter(
                F.col("row_num") <= self._n
            )
            columns = ["genre", "row_num", "tconst", "averageRating"]
            self._chart.commit(chart_df.select(columns), f"batch {batch_id}")

        valid_df = filter_valid_readings(RATING_UPDATES.typed(readings_df))
        latest_df = latest_readings(valid_df, ["tconst"], ["averageRating"])
        return foreach_batch_writer(
            latest_df.select("tconst", "averageRating"), publish_chart, self._folder
        )

    def read(self) -> DataFrame:
        return self._chart.read()

    def _update_shortlist(
        self, updates_df: DataFrame, titles_df: DataFrame, batch_id: int
    ) -> bool:
        """Upsert a batch into the shortlist, or return False if a genre would be underfilled."""
        previous_df = self._shortlists.read_batch(batch_id - 1).drop("row_num")
        unchanged_df = previous_df.filter("NOT is_bound").join(
            updates_df, "tconst", "left_anti"
        )
        entries_df = previous_df.filter("is_bound").unionByName(unchanged_df)
        merged = ScratchTable(
            self._ranked(
                entries_df.unionByName(_build_chart_entries(updates_df, titles_df))
            ),
            short_genres=F.count_if(F.col("is_bound") & (F.col("row_num") <= self._n)),
        )
        if not merged.measured["short_genres"]:
            self._shortlists.write(merged.rows, batch_id)
        merged.discard()
        return not merged.measured["short_genres"]

    def _draw_up_shortlist(
        self, titles_df: DataFrame, ratings_df: DataFrame, batch_id: int
    ) -> None:
        baseline_df = ratings_df.select(
            "tconst", "averageRating", F.lit(-1).alias("batch")
        )
        latest_df = get_latest_records(
            self._readings.read(batch_id + 1).unionByName(baseline_df), ["tconst"]
        )
        self._shortlists.write(
            self._ranked(_build_chart_entries(latest_df, titles_df)), batch_id
        )

    def _ranked(self, entries_df: DataFrame) -> DataFrame:
        """Rank each genre's entries up to its cutoff. A full list's last row becomes the cutoff."""
        order_by = [F.desc("averageRating"), "tconst", F.desc("is_bound")]
        ranked_df = top_n_per_group(
            entries_df, ["genre"], order_by, self._depth
        ).withColumn("is_bound", F.col("is_bound") | (F.col("row_num") == self._depth))
        cutoff_count = F.count_if("is_bound").over(
            Window.partitionBy("genre").orderBy("row_num")
        )
        is_past_cutoff = cutoff_count > F.col("is_bound").cast("int")
        return (
            ranked_df.withColumn("beyond", is_past_cutoff)
            .filter("NOT beyond")
            .drop("beyond")
        )


def _build_chart_entries(ratings_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    genre = F.explode(distinct_pieces("genres")).alias("genre")
    rated_df = titles_df.join(
        ratings_df.filter(F.col("averageRating").isNotNull()), "tconst"
    )
    return rated_df.select(
        genre, "tconst", "averageRating", F.lit(False).alias("is_bound")
    )
