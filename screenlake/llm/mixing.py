"""Weighted mixing of data sources, where a document may belong to several sources.

Documents with the same set of sources form a pool. A minimum-cost flow allocates each pool's words
to its sources, and seeded sampling selects the documents that fill those allocations.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.llm.frames import with_lookup_columns, deduplicate_by_key, text_or_empty
from screenlake.operators.ordered import SlicedWindowFunction, with_window_measures
from screenlake.sources.scratch import materialize

SourceName = str | None
Pool = tuple[SourceName, ...]

# Number of times the per-word cost increases during each epoch (one full pass over a pool).
_COST_STEPS = 8
_PLAN_SCHEMA = (
    "pool array<string>, pool_size long, "
    "quotas array<struct<source: string, source_size: long, target: double>>, "
    "stretches array<struct<source: string, start: long, end: long>>"
)


def allocate_source_targets(
    sizes: Mapping[SourceName, int],
    weights: Mapping[SourceName, float],
    budget: float,
    max_repeats: int,
) -> dict[SourceName, float]:
    """Split ``budget`` by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def allocate_pool_words(
    pools: Mapping[Pool, int], quotas: Mapping[SourceName, int], max_repeats: int
) -> dict[SourceName, Counter[Pool]]:
    """Compute how many words each source gets from each pool, as a min-cost max-flow.

    The per-word cost increases with pool usage, so unused text is selected first and repeats are
    spread evenly. Only the arcs into pools have a cost. Successive shortest paths therefore reduces
    to opening those arcs in order of increasing cost and augmenting along any path, and the flow
    is optimal for every such convex cost.
    """
    flows: dict[SourceName, Counter[Pool]] = defaultdict(Counter)
    demand = dict(quotas)
    used = Counter()
    dead_ends = set()
    for step in range(1, max_repeats * _COST_STEPS + 1):
        for pool, size in pools.items():
            while (residual := size * step // _COST_STEPS - used[pool]) and (
                path := _find_augmenting_path(pool, flows, demand, dead_ends)
            ):
                path_pools, path_sources = path[::2], path[1::2]
                reverse_arcs = list(zip(path_sources, path_pools[1:]))
                bottleneck = min(
                    residual,
                    demand[path_sources[-1]],
                    *(flows[s][p] for s, p in reverse_arcs),
                )
                for source, path_pool in zip(path_sources, path_pools):
                    flows[source][path_pool] += bottleneck
                for source, path_pool in reverse_arcs:
                    flows[source][path_pool] -= bottleneck
                used[pool] += bottleneck
                demand[path_sources[-1]] -= bottleneck
    return flows


def _find_augmenting_path(
    start: Pool,
    flows: Mapping[SourceName, Counter[Pool]],
    demand: Mapping[SourceName, int],
    dead_ends: set,
) -> list | None:
    """Find a path of alternating pools and sources from ``start`` to a source with unmet demand.

    Each pool after the first has flow to the preceding source that can be rerouted to the next one.
    Nodes visited by a failed search can never reach unmet demand again, so they are added to
    ``dead_ends``.
    """
    visited, queue = {start}, deque([[start]])
    while queue:
        path = queue.popleft()
        for source in path[-1]:
            if demand[source]:
                return [*path, source]
        for source in path[-1]:
            if source not in visited and source not in dead_ends:
                next_pools = [
                    pool
                    for pool, flow in flows[source].items()
                    if flow and pool not in visited
                ]
                visited.update([source, *next_pools])
                queue.extend([*path, source, pool] for pool in next_pools)
    dead_ends.update(visited)
    return None


def _source_sort_key(source: SourceName) -> tuple[bool, str]:
    return source is None, source or ""


def _build_plan_rows(
    pools: dict[Pool, int],
    weights: Mapping[SourceName, float] | Sequence[float],
    budget_share: float,
    max_repeats: int,
) -> list[tuple]:
    """Build a ``_PLAN_SCHEMA`` row per pool, giving each source a word range across the epochs."""
    sizes: Counter[SourceName] = Counter()
    for pool, size in pools.items():
        sizes.update(dict.fromkeys(pool, size))
    if not isinstance(weights, Mapping):
        weights = dict(zip(sorted(sizes, key=_source_sort_key), cycle(weights)))
    targets = allocate_source_targets(
        sizes, weights, budget_share * sum(pools.values()), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = allocate_pool_words(pools, quotas, max_repeats)

    rows = []
    for pool, size in pools.items():
        ends = list(accumulate(flows[source][pool] for source in pool))
        pool_quotas = [(source, sizes[source], targets[source]) for source in pool]
        rows.append((list(pool), size, pool_quotas, list(zip(pool, [0, *ends], ends))))
    return rows


def _word_offset_measure() -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda window: F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        across=lambda size, window: F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_sum, offset: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(offset, F.lit(0)),
    )


def _assign_draws(max_repeats: int) -> Column:
    """Assign a document, in each epoch, to the source whose word range contains its midpoint."""

    def sources_for_epoch(epoch: Column) -> Column:
        midpoint = (
            epoch * F.col("pool_size") + F.col("before") + F.shiftright("size", 1)
        )
        matches = F.filter(
            "stretches", lambda span: midpoint.between(span["start"], span["end"] - 1)
        )
        return matches["source"]

    epochs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    return F.when(
        F.col("size") > 0, F.flatten(F.transform(epochs, sources_for_epoch))
    ).otherwise(F.array())


def plan_mix(
    docs: DataFrame,
    weights: Mapping[SourceName, float] | Sequence[float],
    memberships: Column | None = None,
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    max_pools: int = 200_000,
) -> DataFrame:
    """Add ``size`` (word count), the ``quotas`` of the document's sources, ``draws`` and ``taken``.

    ``memberships`` is an array of sources and defaults to just ``source``; null is a valid source.
    ``weights`` is either a mapping from source to weight, or a list cycled over the sources in code
    point order, nulls last. The budget is ``budget_share`` times the total word count, split by
    ``allocate_source_targets``. If sources overlap too much to meet every target, the plan selects
    as many words as possible.

    ``draws`` lists one source for each time the document is sampled, up to ``max_repeats`` times,
    and ``taken`` is the resulting word count. Documents are never split, so a source can miss its
    target by up to one document per pool. The mix is deterministic for a given ``seed``.

    Documents with no words or no sources are never sampled. Rows are deduplicated by ``doc_id``,
    keeping the greatest text; rows with a null id get nulls. Only pool sizes are collected to the
    driver, and more than ``max_pools`` pools raises ``ValueError``.
    """
    docs = deduplicate_by_key(docs)
    sources = (F.array("source") if memberships is None else memberships).cast(
        "array<string>"
    )
    doc_sizes = materialize(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id",
            F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))).alias(
                "pool"
            ),
            F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("size"),
        )
    )
    pool_sizes = (
        doc_sizes.groupBy("pool").agg(F.sum("size")).limit(max_pools + 1).collect()
    )
    if len(pool_sizes) > max_pools:
        raise ValueError(
            f"more than {max_pools} combinations of sources; raise max_pools"
        )
    pool_sizes.sort(key=lambda row: list(map(_source_sort_key, row.pool)))
    plan = _build_plan_rows(
        {tuple(pool): size for pool, size in pool_sizes},
        weights,
        budget_share,
        max_repeats,
    )

    with_sort_key = doc_sizes.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id"))
    with_offsets = with_window_measures(
        with_sort_key, ["pool"], ["ticket", "doc_id"], before=_word_offset_measure()
    )
    assignments = (
        with_offsets.join(
            F.broadcast(docs.sparkSession.createDataFrame(plan, _PLAN_SCHEMA)), "pool"
        )
        .select("doc_id", "size", "quotas", _assign_draws(max_repeats).alias("draws"))
        .withColumn("taken", F.col("size") * F.size("draws"))
    )
    output_cols = assignments.columns[1:]
    return with_lookup_columns(
        docs,
        F.col("doc_id"),
        assignments,
        lambda row: {name: row[name] for name in output_cols},
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` to one row per draw, adding ``copy`` and ``drawn_for``."""
    docs = plan_df.drop("copy", "drawn_for")
    exploded = docs.select("*", F.posexplode("draws").alias("copy", "drawn_for"))
    return exploded.drop("quotas", "draws", "taken")
