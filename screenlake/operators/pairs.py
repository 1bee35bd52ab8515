"""Candidate pair generation and set similarity joins that avoid a full cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.operators.joins import fan_out_join, skew_join, union_all
from screenlake.operators.ranking import top_n_per_group
from screenlake.sources.scratch import materialize

MEMBERS_PER_TILE = 512

# Items with at most this many owners produce few enough pairs to self-join directly.
MAX_RARE_ITEM_OWNERS = 32

# Caps the deferred-item array carried on each owner's rows. Further items are joined as usual.
_MAX_DEFERRED_ITEMS = 16

_OWNER_COLUMNS = ["owner", "size", "is_busy", "held"]


def generate_candidate_pairs(
    members: DataFrame, keys: Sequence[str], id_col: str, tile: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Self-join on ``keys``, returning the keys and each pair of rows as structs ``a`` and ``b``.

    ``a`` has the lower ``id_col``. Every pair is generated, so callers should choose selective
    blocking keys under which a match is a result or a likely one. Rows of a hot key are hashed
    into blocks of about ``tile`` rows, and each pair of blocks gets its own join key, which spreads
    the output evenly across tasks. With no keys, all pairs are returned.
    """
    num_blocks = F.when(F.count("*") > 1, F.ceil(F.count("*") / tile).cast("int"))
    block_counts = (
        members.groupBy(*keys).agg(num_blocks.alias("_blocks")).filter("_blocks > 0")
    )
    if keys:
        with_block_counts = skew_join(members, block_counts, keys, "left")
    else:
        with_block_counts = members.withColumn("_blocks", block_counts.scalar())
    # Rows with a unique key have a null block count, so the explode drops them.
    salted = with_block_counts.select(
        *keys,
        F.struct(*(name for name in members.columns if name not in keys)).alias(
            "_member"
        ),
        F.pmod(F.hash(id_col), "_blocks").alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"),
    ).select(
        *keys,
        F.least("_own", "_other"),
        F.greatest("_own", "_other"),
        "_own",
        "_member",
    )

    left = salted.toDF(*keys, "_low", "_high", "_block_a", "a")
    right = salted.toDF(*keys, "_low", "_high", "_block_b", "b")
    # Force a sort-merge join: the planner underestimates exploded rows and might broadcast them.
    return (
        left.join(right.hint("merge"), [*keys, "_low", "_high"])
        .filter("_block_a <> _block_b OR _low = _high")
        .filter(F.col("a")[id_col] < F.col("b")[id_col])
        .select(*keys, "a", "b")
    )


def set_similarity_join(
    memberships: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int,
    min_jaccard: float = 0.0,
    max_rare_owners: int = MAX_RARE_ITEM_OWNERS,
) -> DataFrame:
    """Find exactly the pairs of owners whose item sets meet the overlap and Jaccard thresholds.

    ``memberships`` must contain distinct (owner, item) rows and is scanned several times. Returns
    owners ``a`` and ``b`` with ``a < b``, the number of ``shared`` items, their ``jaccard``
    similarity, ``size_a`` and ``size_b``.

    Rare items are self-joined directly. A common item, such as a huge cast or a prolific person,
    generates no candidates by itself if two items must be shared: owners with few common items are
    joined on pairs of them instead. Owners with many (``is_busy``) use prefix filtering
    (Chaudhuri, Ganti and Kaushik, ICDE 2006). If a set must share ``t`` items, one of them lies
    outside its ``t - 1`` most common, so those are deferred and checked only during verification.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")

    def jaccard(overlap: Column) -> Column:
        return overlap / (F.col("size_a") + F.col("size_b") - overlap)

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (jaccard(overlap) >= min_jaccard)

    owner_items = memberships.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    )
    common_items = materialize(
        owner_items.groupBy("item").count().filter(F.col("count") > max_rare_owners)
    )
    common_memberships = skew_join(owner_items, common_items, "item")
    owners = _summarize_owners(owner_items, common_memberships, min_shared, min_jaccard)
    with_item_counts = skew_join(owner_items, common_items, "item", "left")
    entries = materialize(
        skew_join(with_item_counts, owners, "owner").select(
            "item", F.col("count").isNotNull().alias("is_common"), *owners.columns
        )
    )

    pair_cols = [
        F.col(f"{side}.{field}").alias(side if field == "owner" else f"{field}_{side}")
        for side in "ab"
        for field in _OWNER_COLUMNS
    ]
    deferred_sql = "if(is_busy_a AND is_busy_b, array_union({0}), array_intersect({0}))"
    max_overlap = F.expr(
        f"least(count + size({deferred_sql.format('held_a, held_b')}), size_a, size_b)"
    )
    candidates = (
        _meetings(entries).groupBy(*pair_cols).agg(F.sum("counted").alias("count"))
    )
    overlaps = _add_deferred_overlap(
        candidates.filter(meets_thresholds(max_overlap)), common_memberships
    )
    return overlaps.filter(meets_thresholds(F.col("shared"))).select(
        "a",
        "b",
        "shared",
        jaccard(F.col("shared")).alias("jaccard"),
        "size_a",
        "size_b",
    )


def _summarize_owners(
    owner_items: DataFrame,
    common_memberships: DataFrame,
    min_shared: int,
    min_jaccard: float,
) -> DataFrame:
    """Return the set ``size`` and deferred items of each ``owner`` with enough items to match.

    ``held`` lists the deferred items by descending frequency. Unless the owner ``is_busy``, it
    contains all their common items, of which ``must_share`` are needed for a match on these alone.
    """
    top_items = (
        top_n_per_group(
            common_memberships,
            ["owner"],
            [F.desc("count"), "item"],
            _MAX_DEFERRED_ITEMS + 1,
        )
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("row_num", "item")))["item"].alias(
                "commonest"
            )
        )
    )
    items = F.coalesce("commonest", F.array())
    # The epsilon stops floating-point error from raising the required overlap by one.
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_jaccard * (1 - 1e-12))
    )
    is_busy = (F.size(items) > _MAX_DEFERRED_ITEMS) | (min_overlap == 1)
    max_deferred = F.least(
        F.when(is_busy, min_overlap - 1), F.lit(_MAX_DEFERRED_ITEMS)
    ).cast("int")
    return (
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
        .join(top_items, "owner", "left")
        .withColumns({"is_busy": is_busy, "held": F.slice(items, 1, max_deferred)})
        .select(*_OWNER_COLUMNS, min_overlap.alias("must_share"))
    )


def _meetings(entries: DataFrame) -> DataFrame:
    """Generate candidate owner pairs ``a < b``, with ``counted`` = 1 per single-item match."""
    owner_struct = F.struct(*_OWNER_COLUMNS)

    def select_side(condition: str, name: str) -> DataFrame:
        return entries.filter(condition).select("item", owner_struct.alias(name))

    rare_matches = (
        select_side("NOT is_common", "a")
        .join(select_side("NOT is_common", "b"), "item")
        .filter("a < b")
    )

    prefix_filter = "is_common AND NOT (is_busy AND array_contains(held, item))"
    prefix_entries = materialize(select_side(f"is_busy AND {prefix_filter}", "a"))
    prefix_matches = (
        fan_out_join(prefix_entries, select_side(prefix_filter, "b"), ["item"])
        .filter("NOT b.is_busy OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )

    # Of t shared items, the two least common lie outside an owner's t - 2 most common.
    preceding_items_sql = "filter(held, (x, i) -> i + 2 BETWEEN must_share AND array_position(held, item))"
    item_pairs = materialize(
        entries.filter("is_common AND NOT is_busy").selectExpr(
            "item", f"explode({preceding_items_sql}) AS other_item", *_OWNER_COLUMNS
        )
    )
    item_pair_matches = generate_candidate_pairs(
        item_pairs, ["item", "other_item"], "owner"
    )
    return union_all(
        pairs.select("a", "b", F.lit(increment).alias("counted"))
        for pairs, increment in (
            (rare_matches, 1),
            (prefix_matches, 1),
            (item_pair_matches, 0),
        )
    )


def _add_deferred_overlap(
    candidates: DataFrame, common_memberships: DataFrame
) -> DataFrame:
    """Compute each pair's ``shared`` total by adding its deferred items to ``count``.

    Items deferred by both owners always count. If both are ``is_busy``, an item deferred by only
    one also counts when the other has it.
    """
    symmetric_diff_sql = (
        "concat(array_except(held_a, held_b), array_except(held_b, held_a))"
    )
    probe_items_sql = f"if(is_busy_a AND is_busy_b, {symmetric_diff_sql}, NULL)"
    probes = candidates.selectExpr(
        "*", f"explode_outer({probe_items_sql}) AS item"
    ).selectExpr(
        "a",
        "b",
        "size_a",
        "size_b",
        "count + size(array_intersect(held_a, held_b)) AS known",
        "if(array_contains(held_a, item), b, a) AS owner",
        "item",
    )
    return (
        skew_join(probes, common_memberships, ["owner", "item"], "left")
        .groupBy("a", "b", "size_a", "size_b", "known")
        .agg((F.col("known") + F.count("count")).alias("shared"))
    )
