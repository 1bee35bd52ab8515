"""Export the catalog for websites, search services and spreadsheets.

Each job overwrites its previous output and returns a DataFrame based on the written data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.characters import character_roles, malformed_character_lists
from screenlake.functions.text import words
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import (
    with_window_measures,
    add_global_row_number,
    position,
)
from screenlake.operators.ranking import top_k, top_n_per_group
from screenlake.operators.spread import KeyPartitioner, estimate_num_partitions
from screenlake.session import get_shuffle_partitions
from screenlake.sources import files
from screenlake.sources.schemas import CREDITS
from screenlake.sources.scratch import ScratchTable
from screenlake.sources.sinks import overwrite_csv, overwrite_parquet

_CREDIT_COLUMNS = ["ordering", "nconst", "category"]


def export_aliases_csv(aliases: DataFrame, path: str) -> DataFrame:
    """Write all aliases as CSV that round-trips losslessly, including non-Latin text."""
    return overwrite_csv(
        aliases.select("titleId", "title", "region", "attributes"), path
    )


def export_sorted_titles(titles: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Write all titles as CSV, newest and highest-rated first, with a ``position`` for pagination.

    Reading the part files in name order preserves the global sort order.
    """
    rated_titles = titles.join(ratings, "tconst", "left").select(
        "tconst", "primaryTitle", "startYear", "averageRating"
    )
    order_by = [
        F.desc_nulls_last("startYear"),
        F.desc_nulls_last("averageRating"),
        "tconst",
    ]
    return overwrite_csv(
        add_global_row_number(rated_titles, order_by).select(
            "position", *rated_titles.columns
        ),
        path,
    )


def export_character_roles(credits: DataFrame, folder: str) -> DataFrame:
    """Write parsed roles to ``roles`` and credits with a malformed list to ``quarantine``."""
    overwrite_parquet(
        malformed_character_lists(credits), files.join(folder, "quarantine")
    )
    return overwrite_parquet(character_roles(credits), files.join(folder, "roles"))


def title_records(
    titles: DataFrame,
    ratings: DataFrame,
    episodes: DataFrame,
    aliases: DataFrame,
    credits: DataFrame,
    people: DataFrame,
) -> DataFrame:
    """Build one nested record per title with its rating, series, regions and credits.

    Credits are deduplicated. ``ordering`` may be passed as a string, so that credits differing
    only in a malformed value stay distinct. Record size grows with the number of credits; if that
    can be very large, pass empty credits and publish ``paginate_title_credits`` output separately.
    """
    parents = titles.selectExpr(
        "tconst AS parentTconst", "primaryTitle AS series_title"
    )
    series = skew_join(episodes, parents, "parentTconst").select(
        "tconst", "series_title"
    )
    regions = aliases.groupBy(F.col("titleId").alias("tconst")).agg(
        F.sort_array(F.collect_set("region")).alias("regions")
    )

    credit_lists = _collect_credits(
        _join_person_names(credits, people), estimate_num_partitions(credits), "tconst"
    )
    records = titles
    for related_df in (ratings, series, regions, credit_lists):
        records = records.join(related_df, "tconst", "left")
    return records.select(
        "tconst",
        "primaryTitle",
        "startYear",
        "averageRating",
        "series_title",
        F.coalesce("regions", F.array()).alias("regions"),
        F.coalesce("credits", F.array()).alias("credits"),
    )


def paginate_title_credits(
    titles: DataFrame, credits: DataFrame, people: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return the ``credits`` arrays of ``title_records``, split into pages numbered from 1.

    No single row or task holds all credits of a very large title. Titles without credits get no
    page. Row numbers are computed only for titles that may need multiple pages.
    """
    credits = credits.filter(F.col("tconst").isNotNull())
    num_partitions = estimate_num_partitions(credits)
    credit_counts = credits.groupBy("tconst").count()
    large_titles = ScratchTable(
        credit_counts.filter(F.col("count") > page_size).select("tconst")
    )
    single_page_credits = _join_person_names(
        skew_join(credits, large_titles.rows, "tconst", "left_anti"), people
    )
    single_pages = (
        _collect_credits(single_page_credits, num_partitions, "tconst")
        .join(
            titles.select("tconst").repartition(num_partitions, "tconst"),
            "tconst",
            "left_semi",
        )
        .selectExpr("tconst", "1L AS page", "credits")
    )
    if not large_titles.count:
        return single_pages

    matched_titles = large_titles.rows.join(titles, "tconst", "left_semi")
    multi_page_credits = _join_person_names(
        skew_join(credits, matched_titles, "tconst", "left_semi"), people
    )
    with_sort_key = multi_page_credits.withColumn(
        "order", F.struct(*_credit_sort_keys())
    )
    numbered = with_window_measures(
        with_sort_key, ["tconst"], ["order"], place=position()
    )
    paginated = numbered.withColumn("page", F.ceil(F.col("place") / page_size))
    num_page_partitions = max(
        num_partitions, get_shuffle_partitions(credits.sparkSession)
    )
    return single_pages.union(
        _collect_credits(paginated, num_page_partitions, "tconst", "page")
    )


def _join_person_names(credits: DataFrame, people: DataFrame) -> DataFrame:
    credits = credits.select("tconst", *_CREDIT_COLUMNS)
    names = people.select("nconst", "primaryName")
    return CREDITS.typed(
        KeyPartitioner(credits, ["nconst"]).join(credits, names, "left", distinct=True)
    )


def _credit_sort_keys() -> list[Column | str]:
    return [key for name in _CREDIT_COLUMNS for key in (F.col(name).isNull(), name)]


def _collect_credits(credits: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    sorted_credits = F.sort_array(
        F.collect_list(F.struct(*_credit_sort_keys(), "primaryName"))
    )
    credit_structs = F.transform(
        sorted_credits,
        lambda credit: F.struct(
            *(credit[name] for name in [*_CREDIT_COLUMNS, "primaryName"])
        ),
    )
    # Partial aggregation does not shrink collect_list data, so it is cheaper to shuffle raw rows.
    return (
        credits.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(credit_structs.alias("credits"))
    )


def build_search_index(
    titles: DataFrame, aliases: DataFrame, ratings: DataFrame, path: str
) -> DataFrame:
    """Write an inverted index of primary titles and aliases.

    It has one row per distinct ``word`` and ``tconst``, with the title's vote count. Files are
    sorted by word so that lookups can skip most Parquet pages.
    """
    names = titles.select("tconst", "primaryTitle").union(
        aliases.select("titleId", "title")
    )
    votes = titles.join(ratings, "tconst", "left").select("tconst", "numVotes")
    index = (
        skew_join(names, votes, "tconst")
        .select(F.explode(words("primaryTitle")).alias("word"), *votes.columns)
        .distinct()
    )
    return overwrite_parquet(index.sortWithinPartitions("word"), path)


def summarize_index(index: DataFrame, n: int = 5) -> DataFrame:
    """Return each indexed word's title count and its top ``n`` titles by votes."""
    ranked = top_n_per_group(
        index, ["word"], [F.desc_nulls_last("numVotes"), "tconst"], n
    )
    sorted_title_ids = F.sort_array(F.collect_list(F.struct("row_num", "tconst")))[
        "tconst"
    ]
    top_titles = ranked.groupBy("word").agg(sorted_title_ids.alias("top_titles"))
    return (
        index.groupBy("word").agg(F.count("*").alias("titles")).join(top_titles, "word")
    )


def search_titles(index: DataFrame, query: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by votes whose names contain every word of ``query``."""
    query_terms = index.sparkSession.range(1).select(words(F.lit(query))).first()[0]
    match_counts = (
        index.filter(F.col("word").isin(query_terms))
        .groupBy("tconst", "numVotes")
        .count()
    )
    full_matches = match_counts.filter(F.col("count") == len(query_terms)).drop("count")
    return top_k(full_matches, [F.desc_nulls_last("numVotes"), "tconst"], n)
