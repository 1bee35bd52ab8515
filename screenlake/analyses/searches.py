"""Large-scale batch keyword search over an inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.text import words
from screenlake.operators.joins import fan_out_join, skew_join
from screenlake.operators.ranking import top_n_per_group
from screenlake.sources.scratch import materialize

_WORD_PAIR_COLUMNS = ["first", "second"]


def run_batch_search(
    searches: DataFrame, index: DataFrame, titles: DataFrame, n: int = 10
) -> DataFrame:
    """Return each search's ``n`` most-voted titles matching all its words, and the match count.

    ``index`` has one row per (``word``, ``tconst``), with ``numVotes``. Searches with the same
    words are deduplicated and evaluated once. Candidates are retrieved by each search's two rarest
    words, so a common word such as "the" is only checked against those candidates.
    """
    queries = searches.select(
        "searchId", F.sort_array(words("searchText")).alias("words")
    )
    query_hash = F.unhex(F.sha2(F.array_join("words", " "), 256))
    queries = materialize(
        queries.filter(F.size("words") > 0).withColumn("question", query_hash)
    )
    plans = materialize(
        _order_words_by_rarity(queries.drop("searchId").distinct(), index)
    )

    pairs = materialize(plans.select(_WORD_PAIR_COLUMNS).distinct())
    candidates = fan_out_join(
        materialize(_match_word_pairs(pairs, index)), plans, _WORD_PAIR_COLUMNS
    )
    matches = materialize(
        _filter_by_remaining_words(
            materialize(candidates.drop(*_WORD_PAIR_COLUMNS)), index
        )
    )

    top_matches = top_n_per_group(
        matches, ["question"], [F.desc_nulls_last("numVotes"), "tconst"], n
    )
    match_counts = matches.groupBy("question").agg(F.count("*").alias("matches"))
    results = skew_join(top_matches.join(match_counts, "question"), titles, "tconst")
    return skew_join(queries, results, "question").select(
        "searchId", "row_num", "tconst", "primaryTitle", "numVotes", "matches"
    )


def _order_words_by_rarity(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Split each query's words into ``first``, ``second`` and ``other`` by ascending frequency.

    Queries with a word missing from the index are dropped. A single-word query uses that word as
    both ``first`` and ``second``.
    """
    query_words = queries.selectExpr(
        "question", "size(words) AS size", "explode(words) AS word"
    )
    return (
        skew_join(query_words, index.groupBy("word").count(), "word")
        .groupBy("question", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
        .filter("size(words) = size")
        .selectExpr(
            "question",
            "words[0] AS first",
            "coalesce(get(words, 1), words[0]) AS second",
            "slice(words, 3, size) AS other",
        )
    )


def _match_word_pairs(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the titles that contain both words of each pair.

    Each title matching a first word is joined to the smaller of two sets: the second words paired
    with that word, or the title's own words. This limits join fan-out from both frequently
    searched words and long title names.
    """
    postings = index.selectExpr("word AS second", "tconst")
    pair_counts = pairs.groupBy("first").agg(F.count("*").alias("partners"))
    first_matches = skew_join(
        index.withColumnRenamed("word", "first"), pair_counts, "first"
    )
    first_matches = materialize(
        skew_join(first_matches, postings.groupBy("tconst").count(), "tconst")
    )
    by_pair = skew_join(first_matches.filter("partners <= count"), pairs, "first")
    by_title = skew_join(first_matches.filter("partners > count"), postings, "tconst")
    return (
        by_pair.join(postings, postings.columns, "left_semi")
        .unionByName(skew_join(by_title, pairs, _WORD_PAIR_COLUMNS, "left_semi"))
        .select(*_WORD_PAIR_COLUMNS, "tconst", "numVotes")
    )


def _filter_by_remaining_words(candidates: DataFrame, index: DataFrame) -> DataFrame:
    required_words = candidates.select(
        "question", "tconst", F.explode("other").alias("word")
    )
    missing_words = skew_join(required_words, index, ["word", "tconst"], "left_anti")
    return candidates.drop("other").join(
        missing_words, ["question", "tconst"], "left_anti"
    )
