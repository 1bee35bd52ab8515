"""Checks for referential integrity, cross-table consistency and sequence gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.lists import known_pieces
from screenlake.operators.joins import union_all
from screenlake.operators.ordered import with_window_measures, lag
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import (
    ALIASES,
    CREDITS,
    CREW,
    EPISODES,
    PEOPLE,
    RATINGS,
    TITLES,
    Table,
)

_TITLE_FOREIGN_KEYS = (
    (ALIASES, "titleId"),
    (CREDITS, "tconst"),
    (CREW, "tconst"),
    (EPISODES, "tconst"),
    (EPISODES, "parentTconst"),
    (PEOPLE, "knownForTitles"),
    (RATINGS, "tconst"),
)
_PERSON_FOREIGN_KEYS = ((CREDITS, "nconst"), (CREW, "directors"), (CREW, "writers"))
_LIST_COLUMNS = {"knownForTitles", "directors", "writers"}

# Maps each credit category that the crew table also covers to its list column in that table.
CREW_COLUMN_BY_CATEGORY = {"director": "directors", "writer": "writers"}


def broken_links(catalog: Catalog) -> DataFrame:
    """Return the orphaned foreign key values in each column, with their reference counts.

    Joins silently drop these rows, so the result shows what the reports omit.
    """
    orphan_dfs = []
    for target, foreign_keys in (
        (TITLES, _TITLE_FOREIGN_KEYS),
        (PEOPLE, _PERSON_FOREIGN_KEYS),
    ):
        key_counts = (
            union_all(
                _get_foreign_key_values(catalog, table, column)
                for table, column in foreign_keys
            )
            .groupBy("link", "missing_key")
            .agg(F.count("*").alias("mentions"))
        )
        primary_keys = catalog.typed(target).select(
            F.col(target.key).alias("known_key")
        )
        # An anti-join would be pushed below the aggregation, where hot keys still cause skew.
        joined = key_counts.join(
            primary_keys, F.col("missing_key") == F.col("known_key"), "left"
        )
        orphan_dfs.append(joined.filter(F.col("known_key").isNull()).drop("known_key"))
    return union_all(orphan_dfs)


def _get_foreign_key_values(catalog: Catalog, table: Table, column: str) -> DataFrame:
    key = F.explode(known_pieces(column)) if column in _LIST_COLUMNS else F.col(column)
    source = F.lit(f"{table.name}.{column}")
    return (
        catalog.typed(table)
        .select(source.alias("link"), key.alias("missing_key"))
        .dropna()
    )


def crew_credit_mismatches(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each title's directors and writers found in the crew or the credits, but not both."""
    crew_roles = union_all(
        crew.select(
            "tconst",
            F.explode(known_pieces(column)).alias("nconst"),
            F.lit(role).alias("role"),
        )
        for role, column in CREW_COLUMN_BY_CATEGORY.items()
    )
    credit_roles = credits.select(
        "tconst", "nconst", F.col("category").alias("role")
    ).filter(F.col("role").isin(*CREW_COLUMN_BY_CATEGORY))
    found_in = F.when(F.bool_and("listed"), "crew").when(
        ~F.bool_or("listed"), "credits"
    )
    return (
        crew_roles.withColumn("listed", F.lit(True))
        .unionByName(credit_roles.withColumn("listed", F.lit(False)))
        .dropna()
        .groupBy("tconst", "nconst", "role")
        .agg(found_in.alias("found_in"))
        .filter(F.col("found_in").isNotNull())
    )


def episode_numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Return the ranges of missing episode numbers between 1 and each season's maximum."""
    season_keys = ["parentTconst", "seasonNumber"]
    numbers = (
        episodes.select(*season_keys, "episodeNumber")
        .dropna()
        .filter("episodeNumber >= 1")
    )
    with_previous = with_window_measures(
        numbers.distinct(), season_keys, ["episodeNumber"], before=lag("episodeNumber")
    )
    gaps = with_previous.select(
        *season_keys,
        (F.coalesce("before", F.lit(0)) + 1).alias("first_missing"),
        (F.col("episodeNumber") - 1).alias("last_missing"),
    )
    return gaps.filter(F.col("first_missing") <= F.col("last_missing"))
