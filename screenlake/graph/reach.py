"""Connected components and shortest paths over shared titles, without a per-title self-join."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.people import title_person_pairs
from screenlake.graph.network import Network
from screenlake.operators.joins import skew_join, union_all
from screenlake.operators.ranking import top_k
from screenlake.sources.scratch import ScratchTable, materialize


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Return each person's connected component, labelled by its lowest ``nconst``."""
    links = materialize(title_person_pairs(credits))
    # Linking a title's people to one representative gives the same components as all pairs would.
    representatives = links.groupBy("tconst").agg(F.min("nconst").alias("head"))
    labels = label_connected_components(
        skew_join(links, representatives, "tconst").select("nconst", "head")
    )
    people = materialize(
        links.select("nconst")
        .distinct()
        .join(labels.toDF("nconst", "label"), "nconst", "left")
        .withColumn("label", F.coalesce("label", "nconst"))
    )
    components = people.groupBy("label").agg(
        F.min("nconst").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(people, components, "label").drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a ``label`` that identifies its connected component.

    Each iteration merges nodes that are near the same low-hash node, then repeats on the contracted
    graph with a new hash seed. This randomised contraction takes a logarithmic number of
    iterations even on a long path graph (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = edges.toDF("a", "b")
    labels = edges.toDF("node", "label").filter(F.lit(False))
    contractions, previous_table = [], None
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        table = ScratchTable(canonical_edges.distinct())
        if previous_table:
            previous_table.discard()
        if not table.count:
            break
        contractions.append(
            materialize(_label_by_two_hop_min_hash(table.rows, iteration))
        )
        edges = relabel(table.rows, ["a", "b"], contractions[-1])
        previous_table = table

    for contraction in reversed(contractions):
        joined = skew_join(contraction, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _label_by_two_hop_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour or that neighbour's, whichever hashes lower.

    The second hop merges a hub and all its leaves in one iteration, regardless of the hub's hash.
    """
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
        .groupBy("node")
        .agg(F.expr(f"min_by(near, xxhash64({seed}, near)) AS near"))
    )
    return skew_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near", "left"
    ).selectExpr(
        "node",
        f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS label",
    )


def relabel(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``columns`` using ``mapping``, whose columns are old and new ID."""
    for column in columns:
        joined = skew_join(df, mapping.toDF(column, "_new_name"), column, "left")
        df = joined.withColumn(column, F.col("_new_name")).select(*df.columns)
    return df


def degrees_of_separation(credits: DataFrame, source: str | None = None) -> DataFrame:
    """Compute each person's distance from ``source`` by breadth-first search over shared titles.

    ``source`` defaults to the person with the most titles. ``via_nconst`` is the lowest ``nconst``
    among the person's collaborators who are one hop closer. Both ``distance`` and ``via_nconst``
    are null for unreachable people.
    """
    links = materialize(title_person_pairs(credits))
    people = links.groupBy("nconst").count()
    if source is None:
        source_df = top_k(people, [F.desc("count"), "nconst"], 1)
    else:
        source_df = people.filter(F.col("nconst") == source)
    frontier = ScratchTable(
        source_df.selectExpr("nconst", "0 AS distance", "string(NULL) AS via_nconst")
    )
    levels = [frontier.rows]
    with Network(links) as network:
        while frontier.count:
            frontier_titles = (
                network.to_titles(frontier.rows.select("nconst"))
                .groupBy("tconst")
                .agg(F.min("nconst").alias("via_nconst"))
            )
            neighbours = network.to_people(frontier_titles).withColumn(
                "distance", F.lit(len(levels))
            )
            # The graph is undirected, so any already visited neighbour is in the last two levels.
            min_distances = (
                union_all([neighbours.drop("tconst"), *levels[-2:]])
                .groupBy("nconst")
                .agg(
                    F.min("distance").alias("distance"),
                    F.min("via_nconst").alias("via_nconst"),
                )
            )
            frontier = ScratchTable(
                min_distances.filter(F.col("distance") == len(levels))
            )
            levels.append(frontier.rows)
    return people.select("nconst").join(union_all(levels), "nconst", "left")
