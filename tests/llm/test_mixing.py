import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from screenlake.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    allocate_pool_words,
    allocate_source_targets,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import make_df


def test_small_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 40, "c": 500, None: 500, "unweighted": 70}
    targets = allocate_source_targets(
        sizes, {"a": 5, "b": 2, "c": 1, None: 2}, 400, max_repeats=2
    )
    assert targets == {"a": 20, "b": 80, "c": 100, None: 200, "unweighted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    source_sets = [pool for count in (1, 2, 3) for pool in combinations("abc", count)]
    pool_sizes = {pool: rng.choice([1, 2, 4]) for pool in rng.sample(source_sets, 4)}
    quotas = {source: rng.randint(0, 7) for source in "abc"}

    def is_feasible(usage: dict) -> bool:
        subsets = (
            subset
            for count in range(1, 5)
            for subset in combinations(pool_sizes, count)
        )
        return all(
            sum(map(usage.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
            for subset in subsets
        )

    def compute_objective(usage: dict) -> tuple:
        cost = sum(
            ((i + 1) / pool_sizes[pool]) ** 2
            for pool in pool_sizes
            for i in range(usage[pool])
        )
        return sum(usage.values()), -cost

    candidates = product(*(range(2 * size + 1) for size in pool_sizes.values()))
    optimum = max(
        map(
            compute_objective,
            filter(
                is_feasible, (dict(zip(pool_sizes, counts)) for counts in candidates)
            ),
        )
    )
    flows = allocate_pool_words(pool_sizes, quotas, max_repeats=2)
    assert compute_objective(sum(flows.values(), Counter())) == optimum
    for source, flow in flows.items():
        assert flow.total() <= quotas[source] and all(source in pool for pool in flow)


def test_shared_documents_are_allocated_to_undersupplied_source(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["web"] * 600 + ["web,code"] * 200 + ["code"] * 200 + [None]
    docs_df = make_df(
        spark, "documents", [(n, "w " * 10, None, s) for n, s in enumerate(sources)]
    )

    def sample_mix(df, seed: int):
        weights = {"web": 1, "code": 2}
        mix_plan = plan_mix(df, weights, F.split("source", ","), 900 / 1001, seed=seed)
        return apply_mix_plan(mix_plan).select("source", "drawn_for", "copy", "doc_id")

    sampled_rows = collect_rows(sample_mix(docs_df, 0))
    assert Counter(row[:3] for row in sampled_rows) == {
        ("web", "web", 0): 300,
        ("web,code", "code", 0): 200,
        ("web,code", "code", 1): 100,
        ("code", "code", 0): 200,
        ("code", "code", 1): 100,
    }
    assert_rows(sample_mix(docs_df.repartition(3), 0), sampled_rows)
    assert set(collect_rows(sample_mix(docs_df, 1))) != set(sampled_rows)


def test_raises_when_max_pools_is_exceeded(spark):
    docs_df = make_df(spark, "documents", [(n, "word", None, str(n)) for n in range(5)])
    with pytest.raises(ValueError, match="max_pools"):
        plan_mix(docs_df, [1], max_pools=4)
