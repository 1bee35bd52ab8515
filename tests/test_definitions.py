"""Check that each query matches its SQL definition on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from screenlake.definitions import list_defined_queries, load_query_definition
from screenlake.registry import QUERIES
from tests.comparing import assert_matches_sql

DEFINITIONS = {
    name: load_query_definition(package, name)
    for package in ("analyses", "quality", "plans", "graph", "recipes")
    for name in list_defined_queries(package)
}
DEFINITIONS["people_born_between_sql"] = DEFINITIONS["people_born_between"]
DEFINITIONS["cast_roles_sql"] = DEFINITIONS["cast_roles"]

# Each dataset runs with a different Spark configuration, which must not affect the results.
SETTINGS = {
    "medium_folder": {"spark.sql.ansi.enabled": "false"},
    "awkward_folder": {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    "empty_folder": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Compare each query with its SQL definition and return the completed futures by name.

    The comparisons run concurrently because each one uses only a few cores.
    """
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        sql = DEFINITIONS[name]
        assert_matches_sql(
            QUERIES[name](spark, data_dir), sql, data_dir, ordered="\nORDER BY" in sql
        )

    for key, value in SETTINGS[request.param].items():
        spark.conf.set(key, value)
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_query, name) for name in DEFINITIONS}
    for key in SETTINGS[request.param]:
        spark.conf.unset(key)
    return futures


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_queries_without_sql_definition_return_no_rows_for_empty_tables(
    spark, empty_folder
):
    queries_without_sql = [name for name in QUERIES if name not in DEFINITIONS]
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda name: QUERIES[name](spark, empty_folder).count(), queries_without_sql
        )
    assert dict(zip(queries_without_sql, row_counts)) == dict.fromkeys(
        queries_without_sql, 0
    )
