"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from screenlake import Catalog
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import with_window_measures, position
from screenlake.registry import QUERIES
from screenlake.sources.catalog import parquet_path
from screenlake.sources.schemas import CREDITS, PEOPLE, TITLES


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("titles_in_region", "EqualTo(region,UA)", "title region"),
        (
            "long_titles",
            "EqualTo(titleType,movie)",
            "titleType primaryTitle runtimeMinutes",
        ),
        (
            "cast_roles",
            "In(category, [actor,actress])",
            "tconst nconst category characters",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_folder, name, pushed, columns
):
    plan = get_physical_plan(QUERIES[name](spark, small_folder))
    schema = ",".join(f"{column}:string" for column in columns.split())
    assert re.search(
        rf"PushedFilters: .*{re.escape(pushed)}.*ReadSchema: struct<{schema}>", plan
    )


def test_numeric_filters_are_pushed_down_to_typed_tables(spark, small_folder, tmp_path):
    Catalog.open(spark, small_folder).people().write.parquet(
        str(tmp_path / "name_basics.parquet")
    )
    plan = get_physical_plan(QUERIES["people_born_between"](spark, str(tmp_path)))
    assert "GreaterThanOrEqual(birthYear,1801)" in plan


def test_user_sql_filters_are_pushed_down_to_converted_catalog(
    spark, small_folder, tmp_path
):
    for table in (PEOPLE, CREDITS, TITLES):
        typed_df = table.typed_for_storage(Catalog.open(spark, small_folder).raw(table))
        typed_df.write.parquet(parquet_path(tmp_path, table))
    pushed = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(QUERIES["sql_over_views"](spark, str(tmp_path))),
        )
    )
    assert "In(category, [actor,actress])" in pushed and "(birthYear,1801)" in pushed


def test_person_careers_scans_credits_once(spark, small_folder):
    assert (
        get_physical_plan(QUERIES["person_careers"](spark, small_folder)).count(
            "title_principals"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["top_titles_by_decade", "top_titles_by_genre", "weekly_trending_titles"]
)
def test_top_n_queries_limit_each_group_before_shuffle(spark, small_folder, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, small_folder)),
    )


@pytest.mark.parametrize(
    "name", ["adult_titles_by_region", "series_by_episodes", "weighted_top_movies"]
)
def test_top_k_queries_avoid_global_sort(spark, small_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, small_folder))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cast_roles",
        "genre_pairs",
        "region_profiles",
        "series_on_air",
        "person_careers",
        "director_favourite_performers",
        "likely_duplicate_people",
        "approx_region_overlap",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(spark, small_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, small_folder))
    assert not re.search("Cartesian|Broadcast|Python", plan)


@pytest.fixture
def hot_rows(spark):
    key = "if(id % 3 = 0, 0, id div 10) AS key"
    return spark.range(300_000, numPartitions=12).selectExpr(
        key, "id", "md5(string(id)) AS text"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(hot_rows, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        }
    )
    joined_df = skew_join(hot_rows, hot_rows.groupBy("key").count(), "key")
    result = joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    result.collect()
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.usefixtures("many_partitions")
def test_window_splits_hot_key_across_tasks(hot_rows, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    ranked_df = with_window_measures(hot_rows, ["key"], ["id"], place=position())
    assert ranked_df.filter("key = 0 AND id > 9 AND place <> id div 3 + 7").isEmpty()
    # Each window task wrote one file, so rows per file equal rows per task.
    written_df = hot_rows.sparkSession.read.parquet(*ranked_df.inputFiles())
    assert (
        written_df.groupBy("_metadata.file_name")
        .count()
        .filter("count > 50000")
        .isEmpty()
    )
