"""Derived copies of the catalog: one without adult titles, one with duplicate titles merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions.lists import distinct_pieces, known_pieces, pieces
from screenlake.functions.values import MISSING, known_text
from screenlake.operators.joins import skew_join, union_all
from screenlake.operators.ordered import with_window_measures, position
from screenlake.quality.duplicates import duplicate_titles
from screenlake.session import run_concurrently
from screenlake.sources import files
from screenlake.sources.catalog import Catalog, dump_path, parquet_path
from screenlake.sources.schemas import (
    ALIASES,
    CREDITS,
    CREW,
    DUMP_TABLES,
    EPISODES,
    PEOPLE,
    RATINGS,
    TITLES,
)
from screenlake.sources.scratch import ScratchTable, materialize
from screenlake.sources.sinks import overwrite_parquet
from screenlake.sources.tsv import write_tsv


def _crew_members() -> Column:
    return distinct_pieces(F.concat_ws(",", "directors", "writers"))


def _concat_in_order(order_col: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into a comma-separated string, sorted by ``order_col``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col], ","
    )


def _with_known_for(people: DataFrame, known_for: DataFrame) -> DataFrame:
    """Rebuild ``knownForTitles`` from rows of ``nconst``, ``place`` and ``tconst``."""
    title_lists = known_for.groupBy("nconst").agg(
        _concat_in_order("place", "tconst").alias("_list")
    )
    joined = people.join(title_lists, "nconst", "left")
    return joined.withColumn("knownForTitles", F.col("_list")).select(people.columns)


def with_descendants(root_keys: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the given ``tconst`` keys and all their descendants in the episode hierarchy.

    Each iteration doubles the ancestor distance (pointer jumping), so deep hierarchies and cycles
    need few iterations.
    """
    visited = ScratchTable(root_keys.distinct())
    ancestors = episodes.select("tconst", "parentTconst")
    while True:
        descendants = skew_join(
            ancestors, visited.rows.toDF("parentTconst"), "parentTconst", "left_semi"
        )
        previous = visited
        visited = ScratchTable(
            visited.rows.union(descendants.select("tconst")).distinct()
        )
        if visited.count == previous.count:
            return visited.rows
        next_ancestors = skew_join(
            ancestors, ancestors.toDF("parentTconst", "above"), "parentTconst"
        )
        ancestors = materialize(
            next_ancestors.selectExpr("tconst", "above AS parentTconst")
        )


def write_dump_without_adult_titles(catalog: Catalog, folder: str) -> Catalog:
    """Write a dump without adult titles, their episodes and the people credited only on them.

    All rows of those titles and people are dropped, and the title keys are removed from
    ``knownForTitles``. Everything else is preserved as raw text. Overwrites existing files and
    returns the new dump.
    """
    adult_titles = catalog.titles().filter("isAdult = 1").select("tconst")
    removed_titles = with_descendants(adult_titles, catalog.episodes()).withColumn(
        "gone", F.lit(True)
    )
    title_people = catalog.credits().select("tconst", "nconst")
    title_people = title_people.union(
        catalog.crew().select("tconst", F.explode(_crew_members()))
    )
    removed_people = (
        skew_join(title_people, removed_titles, "tconst", "left")
        .groupBy("nconst")
        .agg(F.bool_and(F.col("gone").isNotNull()).alias("gone"))
        .filter("gone")
    )

    filtered_dfs = {}
    for table in DUMP_TABLES:
        removed_keys = (
            (removed_people if table is PEOPLE else removed_titles)
            .drop("gone")
            .toDF(table.key)
        )
        filtered_dfs[table.name] = skew_join(
            catalog.raw(table), removed_keys, table.key, "left_anti"
        )
    known_for = catalog.raw(PEOPLE).select(
        "nconst", F.posexplode(pieces("knownForTitles")).alias("place", "tconst")
    )
    filtered_known_for = skew_join(known_for, removed_titles, "tconst", "left_anti")
    filtered_dfs[PEOPLE.name] = _with_known_for(
        filtered_dfs[PEOPLE.name], filtered_known_for
    )

    spark = removed_titles.sparkSession
    run_concurrently(
        spark,
        lambda t: write_tsv(filtered_dfs[t.name], dump_path(folder, t)),
        DUMP_TABLES,
    )
    return Catalog.from_dump(spark, folder)


def to_dump_lines(dump: Catalog) -> DataFrame:
    """Serialize every row of a dump as its ``table_name`` and a tab-separated ``line``."""
    return union_all(
        dump.raw(table).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws(
                "\t",
                *(
                    F.coalesce(known_text(name), F.lit(MISSING))
                    for name in table.columns
                ),
            ).alias("line"),
        )
        for table in DUMP_TABLES
    )


def merge_duplicate_titles(catalog: Catalog, folder: str) -> DataFrame:
    """Write the catalog with each ``duplicate_titles`` group merged into its canonical title.

    Overwrites the seven tables as typed Parquet, along with ``merges``, which maps old keys to
    new keys. Returns ``summarize_titles`` for the written catalog.
    """
    duplicates = duplicate_titles(catalog.titles(), catalog.ratings())
    key_mapping = overwrite_parquet(
        duplicates.drop("group_size"), files.join(folder, "merges")
    )
    superseded = key_mapping.filter("tconst <> kept_tconst")
    known_for = catalog.people().select(
        "nconst", F.posexplode(known_pieces("knownForTitles")).alias("place", "tconst")
    )
    deduped_known_for = (
        _remap_keys(known_for, "tconst", key_mapping)
        .groupBy("nconst", "tconst")
        .agg(F.min("place").alias("place"))
    )
    builders = {
        TITLES.name: lambda: catalog.titles().join(superseded, "tconst", "left_anti"),
        PEOPLE.name: lambda: _with_known_for(catalog.people(), deduped_known_for),
        CREDITS.name: lambda: _merge_child_rows(
            catalog.credits(), "tconst", key_mapping
        ),
        ALIASES.name: lambda: _merge_child_rows(
            catalog.aliases(), "titleId", key_mapping
        ),
        CREW.name: lambda: _merge_crew(catalog.crew(), key_mapping),
        EPISODES.name: lambda: _merge_episodes(catalog.episodes(), key_mapping),
        RATINGS.name: lambda: _merge_ratings(catalog.ratings(), key_mapping),
    }
    spark = key_mapping.sparkSession
    run_concurrently(
        spark,
        lambda t: overwrite_parquet(builders[t.name](), parquet_path(folder, t)),
        DUMP_TABLES,
    )
    return summarize_titles(Catalog.open(spark, folder), superseded)


def _remap_keys(df: DataFrame, key: str, key_mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, key_mapping.toDF(key, "_kept"), key, "left")
    return joined.withColumn(key, F.coalesce("_kept", key)).select(df.columns)


def _split_by_merge_status(
    df: DataFrame, key: str, key_mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of unaffected titles, and the rows to merge remapped to their canonical key.

    The remapped rows get an ``_origin`` column that sorts the canonical title's own rows first.
    """
    mapping = key_mapping.toDF(key, "_kept")
    origin = F.struct((F.col(key) != F.col("_kept")).alias("is_other"), key)
    matched = skew_join(df, mapping, key).withColumn("_origin", origin)
    return skew_join(df, mapping, key, "left_anti"), matched.withColumn(
        key, F.col("_kept")
    )


def _merge_child_rows(df: DataFrame, key: str, key_mapping: DataFrame) -> DataFrame:
    """Deduplicate the credits or aliases of each merged title and renumber ``ordering``."""
    unchanged, remapped = _split_by_merge_status(df, key, key_mapping)
    deduped = remapped.groupBy(
        *(name for name in df.columns if name != "ordering")
    ).agg(F.min(F.struct("_origin", "ordering")).alias("_first"))
    order_by = [
        "_first",
        *(name for name in deduped.columns if name not in (key, "_first")),
    ]
    numbered = with_window_measures(deduped, [key], order_by, ordering=position())
    renumbered = numbered.withColumn("ordering", F.col("ordering").cast("int"))
    return unchanged.unionByName(renumbered.drop("_first"))


def _merge_crew(crew: DataFrame, key_mapping: DataFrame) -> DataFrame:
    unchanged, remapped = _split_by_merge_status(
        crew.select(*CREW.columns), "tconst", key_mapping
    )
    merged = remapped.select("tconst").distinct()
    for role_col in ("directors", "writers"):
        members = F.posexplode(known_pieces(role_col)).alias("place", "nconst")
        member_lists = (
            remapped.select("tconst", "_origin", members)
            .groupBy("tconst", "nconst")
            .agg(F.min(F.struct("_origin", "place")).alias("first"))
            .groupBy("tconst")
            .agg(_concat_in_order("first", "nconst").alias(role_col))
        )
        merged = merged.join(member_lists, "tconst", "left")
    return unchanged.unionByName(merged)


def _merge_episodes(episodes: DataFrame, key_mapping: DataFrame) -> DataFrame:
    """Remap episode and parent keys, keeping one row per merged episode and parent series."""
    reparented = _remap_keys(
        episodes.select(*EPISODES.columns), "parentTconst", key_mapping
    )
    unchanged, remapped = _split_by_merge_status(reparented, "tconst", key_mapping)
    numbering = F.min_by(F.struct("seasonNumber", "episodeNumber"), "_origin").alias(
        "numbers"
    )
    merged = remapped.groupBy("tconst", "parentTconst").agg(numbering)
    return unchanged.unionByName(merged.select("tconst", "parentTconst", "numbers.*"))


def _merge_ratings(ratings: DataFrame, key_mapping: DataFrame) -> DataFrame:
    """Sum the votes of each merged title and compute its vote-weighted average rating.

    Falls back to the canonical title's own values if there are no valid votes.
    """
    typed_ratings = ratings.select(
        "tconst", "averageRating", F.col("numVotes").cast("bigint")
    )
    unchanged, remapped = _split_by_merge_status(typed_ratings, "tconst", key_mapping)
    valid_votes = "if(numVotes > 0 AND averageRating IS NOT NULL, numVotes, NULL)"
    canonical_value = "max({}) FILTER (WHERE NOT _origin.is_other)".format
    weighted_mean = f"sum(averageRating * {valid_votes}) / sum({valid_votes})"
    merged = remapped.groupBy("tconst").agg(
        F.expr(
            f"coalesce({weighted_mean}, {canonical_value('averageRating')}) AS averageRating"
        ),
        F.expr(
            f"coalesce(sum({valid_votes}), {canonical_value('numVotes')}) AS numVotes"
        ),
    )
    return unchanged.unionByName(merged)


def summarize_titles(catalog: Catalog, superseded: DataFrame) -> DataFrame:
    """Return each title's number of source ``entries``, counts of related rows, and rating.

    ``superseded`` maps the ``tconst`` of each removed duplicate to its canonical ``kept_tconst``.
    """
    known_for = F.explode(known_pieces("knownForTitles"))
    related_dfs = {
        "entries": superseded.select("kept_tconst", "tconst"),
        "credits": catalog.credits().select(
            "tconst", "nconst", "category", "job", "characters"
        ),
        "aliases": catalog.aliases().select("titleId", "title", "region", "language"),
        "crew": catalog.crew().select("tconst", F.explode(_crew_members())),
        "episodes": catalog.episodes().select("parentTconst", "tconst"),
        "known_for": catalog.people().select(known_for, "nconst"),
    }
    counts = (
        union_all(
            df.distinct().selectExpr(f"{df.columns[0]} AS tconst", f"'{name}' AS kind")
            for name, df in related_dfs.items()
        )
        .groupBy("tconst")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in related_dfs))
    )
    return (
        catalog.titles()
        .select("tconst")
        .join(counts, "tconst", "left")
        .fillna(0)
        .withColumn("entries", F.col("entries") + 1)
        .join(catalog.ratings(), "tconst", "left")
    )
