"""Analyses of character names, which acting credits store as JSON arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.standard import played_roles
from screenlake.functions.lists import is_json_string_array, json_strings
from screenlake.operators.ranking import top_k


def _parse_character_roles(credits: DataFrame) -> DataFrame:
    name = F.explode(json_strings("characters")).alias("character_name")
    return (
        played_roles(credits)
        .select("tconst", "nconst", name)
        .filter("character_name <> ''")
    )


def character_roles(credits: DataFrame) -> DataFrame:
    """Return distinct (title, performer, character) rows, with JSON escapes decoded."""
    return _parse_character_roles(credits).distinct()


def malformed_character_lists(credits: DataFrame) -> DataFrame:
    """Return acting credits that yield no roles as ``characters`` is not a JSON string array."""
    return played_roles(credits).filter(~is_json_string_array("characters"))


def most_played_characters(credits: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` characters by distinct performer count."""
    counts = (
        _parse_character_roles(credits)
        .groupBy("character_name")
        .agg(
            F.count_distinct("nconst").alias("performers"),
            F.count_distinct("tconst").alias("titles"),
        )
    )
    return top_k(counts, [F.desc("performers"), "character_name"], k)
