"""Shuffle tests for loading and reading the star schema."""

import re

from screenlake.plans import queries
from tests.test_plans import get_physical_plan


def test_credit_key_lookups_are_explicitly_partitioned(spark, awkward_folder):
    plan = get_physical_plan(queries.build_star_schema(spark, awkward_folder))
    assert not re.search(
        r"hashpartitioning\(.*(title|person)_id.*ENSURE_REQUIREMENTS", plan
    )
