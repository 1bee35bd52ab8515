"""A star schema for dashboards: title, person and genre dimensions and a credits fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions.lists import distinct_pieces
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import add_global_row_number
from screenlake.operators.spread import KeyPartitioner, estimate_num_partitions
from screenlake.session import run_concurrently
from screenlake.sources import files
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import CREDITS
from screenlake.sources.versioned import VersionedTable

_FACT_COLUMNS = ["title_id", "person_id", "ordering", "category"]
_PERSON_COLUMNS = ["nconst", "primaryName", "unknown_person"]


class StarSchema:
    """The versioned tables ``titles``, ``people``, ``genres``, ``title_genres`` and ``credits``.

    The last two reference the dimensions by surrogate key only. Surrogate keys are never changed
    or reused, so referential integrity holds even if a load is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.titles, self.people, self.genres, self.title_genres, self.credits = (
            VersionedTable(spark, files.join(folder, name))
            for name in ("titles", "people", "genres", "title_genres", "credits")
        )

    def load(self, catalog: Catalog, label: str = "dump") -> None:
        """Synchronize the tables with a dump. Reloading the same dump changes no rows.

        A key with no dimension record in the dump gets a ``placeholder`` row with null attributes
        if it appears in the dump's credits or was stored previously.
        """
        raw_credits = catalog.raw(CREDITS).select(*CREDITS.columns)
        credits = CREDITS.typed(raw_credits, verbatim=["ordering"])
        titles = (
            catalog.titles().drop("genres").join(catalog.ratings(), "tconst", "left")
        )
        genre = F.explode(distinct_pieces("genres")).alias("genre")
        title_genres = catalog.titles().select("tconst", genre)
        dimensions = [
            (self.titles, "title_id", "tconst", titles, credits),
            (self.people, "person_id", "nconst", catalog.people(), credits),
            (
                self.genres,
                "genre_id",
                "genre",
                title_genres.select("genre").distinct(),
                title_genres,
            ),
        ]

        def load_dimension(dimension: tuple) -> DataFrame:
            table, id_column, key, source_df, fact_df = dimension
            ids = _assign_surrogate_keys(
                table, id_column, source_df.select(key).union(fact_df.select(key))
            )
            dimension_df = ids.join(
                source_df.withColumn("placeholder", F.lit(False)), key, "left"
            )
            table.commit(dimension_df.fillna({"placeholder": True}), label)
            return table.read().select(key, id_column)

        title_ids, person_ids, genre_ids = run_concurrently(
            self._spark, load_dimension, dimensions
        )
        bridge_df = skew_join(
            title_genres.join(title_ids, "tconst"), genre_ids, "genre"
        )
        self.title_genres.commit(bridge_df.select("title_id", "genre_id"), label)
        by_title = KeyPartitioner(credits, ["tconst"])
        by_person = KeyPartitioner(credits, ["nconst"])
        facts = by_title.join(credits, title_ids, distinct=True).drop("tconst")
        self.credits.commit(by_person.join(facts, person_ids).drop("nconst"), label)

    def resolved_credits(self) -> DataFrame:
        """Join each credit to its title and person, setting ``placeholder`` if either is one."""
        credits = self.credits.read()
        titles = self.titles.read()
        num_partitions = estimate_num_partitions(titles)
        genre_lists = (
            skew_join(self.title_genres.read(), self.genres.read(), "genre_id")
            .repartition(num_partitions, "title_id")
            .groupBy("title_id")
            .agg(F.sort_array(F.collect_list("genre")).alias("genres"))
        )
        titles = titles.repartition(num_partitions, "title_id").join(
            genre_lists, "title_id", "left"
        )
        people = self.people.read().withColumnRenamed("placeholder", "unknown_person")
        # Titles are wider than people, so join them last to avoid shuffling them once per credit.
        with_people = KeyPartitioner(credits, ["person_id"]).join(
            credits.select(_FACT_COLUMNS), people
        )
        joined = KeyPartitioner(credits, ["title_id"]).join(
            with_people.select(*_FACT_COLUMNS, *_PERSON_COLUMNS), titles
        )
        return joined.select(
            "tconst",
            "ordering",
            "nconst",
            "title_id",
            "person_id",
            "category",
            "primaryTitle",
            "startYear",
            "averageRating",
            F.coalesce("genres", F.array()).alias("genres"),
            "primaryName",
            (F.col("placeholder") | F.col("unknown_person")).alias("placeholder"),
        )


def _assign_surrogate_keys(
    table: VersionedTable, id_column: str, keys: DataFrame
) -> DataFrame:
    """Return existing key-to-id mappings, plus the next sequential ids for new keys in order."""
    keys = keys.dropna().distinct()
    if not table.labels():
        return add_global_row_number(keys, keys.columns, id_column)
    existing = table.read().select(*keys.columns, id_column)
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    new_keys = add_global_row_number(
        keys.join(existing, keys.columns, "left_anti"), keys.columns, id_column
    )
    return existing.union(new_keys.withColumn(id_column, F.col(id_column) + max_id))
