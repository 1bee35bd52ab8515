"""Find near-duplicate embeddings with an exact metric range join over Voronoi cells.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell
is that of its nearest pivot. If two vectors within the radius have different home cells, the
triangle inequality puts one of them within half the radius of the boundary between those cells, so
only such vectors are replicated to the other cell, as visitors. Each cell is joined independently,
in tiles of bounded size.

Pruning effectiveness depends on the data. Clustered vectors are rarely replicated, while uniformly
distributed high-dimensional vectors are replicated to a large share of the cells, a cost that no
exact method avoids.
"""

import math
from collections import defaultdict
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from screenlake.llm.components import find_local_components, find_connected_components
from screenlake.llm.frames import with_lookup_columns, digest, deduplicate_by_key
from screenlake.operators.joins import skew_join
from screenlake.operators.sampling import bounded_sample
from screenlake.session import get_shuffle_partitions
from screenlake.sources.scratch import ScratchTable, materialize

# Safety margin on every distance bound, well above double-precision rounding error.
_TOLERANCE = 1e-6
_VECTOR_BATCH_SIZE = 512
_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_VECTOR_SPACE_KEYS, "cell"]


class _Zone(IntEnum):
    """Distance band from a cell's pivot: core (within 0.5 radii), near (within 1.5) or far."""

    CORE = 0
    NEAR = 1
    FAR = 2
    NEAR_VISITOR = 3
    FAR_VISITOR = 4


def _must_compare(low: _Zone, high: _Zone) -> bool:
    """Return whether two zones need a pairwise comparison.

    By the triangle inequality, core vectors always match each other and never match far vectors.
    """
    if low == _Zone.CORE:
        return high in (_Zone.NEAR, _Zone.NEAR_VISITOR)
    return low < _Zone.NEAR_VISITOR


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(float)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _choose_pivots(sample: pa.ChunkedArray, radius: float) -> dict[int, np.ndarray]:
    """Greedily select pivots more than ``radius`` apart for each dimensionality, densest first.

    This puts a tight cluster entirely in the core zone of one cell, where it needs no comparisons.
    """
    pivots = defaultdict(list)
    lengths = pc.list_value_length(sample).to_numpy()
    for dimensions in np.unique(lengths).tolist():
        points = np.unique(
            _normalize_rows(sample.filter(lengths == dimensions)), axis=0
        )
        is_neighbour = np.array(
            [_cosine_to_euclidean(points @ point) <= radius + 0.01 for point in points]
        )
        is_eligible = np.ones(len(points), bool)
        for candidate in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            if is_eligible[candidate]:
                pivots[dimensions].append(points[candidate])
                is_eligible &= ~is_neighbour[candidate]
    return {dimensions: np.array(selected) for dimensions, selected in pivots.items()}


def _locate_points(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[tuple]]:
    """Return each point's ``(cell, zone)`` assignments, for its home cell and any replicas."""
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    is_home = np.arange(len(pivots)) == home_cells[:, None]
    pivot_distances = np.where(
        is_home, 1, _cosine_to_euclidean(pivots[home_cells] @ pivots.T)
    )
    boundary_distances = (cosines[is_home][:, None] - cosines) / pivot_distances

    distances = _cosine_to_euclidean(cosines)
    zones = np.where(is_home, _Zone.NEAR, _Zone.NEAR_VISITOR)
    zones += distances > 1.5 * radius + _TOLERANCE
    zones[is_home & (distances < radius / 2 - _TOLERANCE)] = _Zone.CORE
    return [
        list(zip(np.flatnonzero(cell_mask).tolist(), point_zones[cell_mask].tolist()))
        for cell_mask, point_zones in zip(
            boundary_distances <= radius / 2 + _TOLERANCE, zones
        )
    ]


def _assign_cells(
    points: ScratchTable, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Return one row per point and assigned ``cell`` (home or replica), with its ``zone``."""
    sample_size = min(16 * math.ceil(points.count / cell_size), max_pivots)
    sample = bounded_sample(points.rows.select("embedding"), sample_size).toArrow()
    broadcast_pivots = points.rows.sparkSession.sparkContext.broadcast(
        _choose_pivots(sample[0], radius)
    )
    return_type = DataType.fromDDL("array<struct<cell: int, zone: int>>")
    arrow_type = to_arrow_type(return_type)

    def locate_batch(vectors: pa.Array, cell_counts: pa.Array) -> pa.Array:
        shapes = np.stack(
            [pc.list_value_length(vectors).to_numpy(), cell_counts.to_numpy()], axis=1
        )
        cells_by_row = {}
        for dimensions, num_cells in np.unique(shapes, axis=0):
            pivots = broadcast_pivots.value.get(dimensions, np.eye(1, dimensions))[
                :num_cells
            ]
            rows = np.flatnonzero((shapes == (dimensions, num_cells)).all(axis=1))
            for chunk in np.array_split(
                rows, math.ceil(len(rows) / _VECTOR_BATCH_SIZE)
            ):
                cells_by_row.update(
                    zip(
                        chunk,
                        _locate_points(
                            _normalize_rows(vectors.take(chunk)), pivots, radius
                        ),
                    )
                )
        return pa.array([cells_by_row[row] for row in range(len(vectors))], arrow_type)

    cell_counts = points.rows.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    located = materialize(
        skew_join(points.rows, cell_counts, _VECTOR_SPACE_KEYS).withColumn(
            "stays", F.arrow_udf(locate_batch, return_type)("embedding", "cells")
        )
    )
    home_assignments = F.filter(
        "stays", lambda assignment: assignment["zone"] < _Zone.NEAR_VISITOR.value
    )
    assignments = located.withColumn("home", home_assignments[0]["cell"]).select(
        "*", F.inline("stays")
    )
    assigned_cells = F.when(F.col("cell") == F.col("home"), F.col("stays.cell"))
    return assignments.withColumn("entered", assigned_cells).drop("stays")


def _build_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each cell's zones into blocks and replicate rows to each block pair to join."""
    blocks_per_zone = [
        F.ceil(F.count_if(F.col("zone") == zone.value) / block_size) for zone in _Zone
    ]
    block_counts = assignments.groupBy(*_CELL_KEYS).agg(
        F.array(*blocks_per_zone).alias("blocks")
    )
    zones_to_compare = F.lit(
        [
            [other.value for other in _Zone if _must_compare(*sorted([zone, other]))]
            for zone in _Zone
        ]
    )
    return (
        skew_join(assignments, block_counts, _CELL_KEYS)
        .withColumn("partner", F.explode(zones_to_compare[F.col("zone")]))
        .where("blocks[partner] > 0")
        .withColumn("part", F.explode(F.expr("sequence(0, blocks[partner] - 1)")))
        .withColumn(
            "own",
            F.expr("shiftleft(bigint(zone), 32) + pmod(hash(vec_id), blocks[zone])"),
        )
        .withColumn("other", F.expr("shiftleft(bigint(partner), 32) + part"))
        .selectExpr(
            *_CELL_KEYS,
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own <= other AS is_low",
            "own >= other AS is_high",
            "vec_id",
            "copies",
            "embedding",
            "home",
            "entered",
        )
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and component root (minimum id) within the tile."""
    low = tile.filter(tile["is_low"])
    high = tile.filter(tile["is_high"])
    ids = [side["vec_id"].to_numpy() for side in (low, high)]
    adjacency = np.zeros((len(low), len(high)), bool)
    if adjacency.size:
        adjacency = (
            _normalize_rows(low["embedding"]) @ _normalize_rows(high["embedding"]).T
            >= threshold
        )
    if len(low) == len(high) == len(tile):
        adjacency &= ids[0][:, None] < ids[1]

    # Vectors replicated to each other's cells are compared twice; count them in the lower cell id.
    home_cells = high["home"].to_numpy()
    cell = tile["cell"][0].as_py()
    for row in np.flatnonzero(adjacency[:, home_cells < cell].any(axis=1)):
        adjacency[row] &= (home_cells >= cell) | ~np.isin(
            home_cells, low["entered"][row].as_py()
        )

    rows, columns = np.nonzero(adjacency)
    nodes, roots = find_local_components(ids[0][rows], ids[1][columns])
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        link_counts,
        np.searchsorted(nodes, ids[0][rows]),
        high["copies"].to_numpy()[columns],
    )
    np.add.at(
        link_counts,
        np.searchsorted(nodes, ids[1][columns]),
        low["copies"].to_numpy()[rows],
    )
    return pa.table({"vec_id": nodes, "root": roots, "links": link_counts})


def _deduplicate_vectors(vectors: DataFrame) -> tuple[ScratchTable, DataFrame]:
    """Drop invalid vectors and remove exact duplicates within each label.

    Return the distinct vectors with their number of ``copies``, and a mapping from each ``vec_id``
    to its canonical id (``original``).
    """
    has_invalid_value = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).where(
        F.expr(
            "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        )
        & ~has_invalid_value
    )
    digests = materialize(
        valid_vectors.select(
            "vec_id", digest(F.to_json(F.struct("label", "embedding"))).alias("digest")
        )
    )
    canonical_ids = digests.groupBy("digest").agg(
        F.min("vec_id").alias("original"), F.count("*").alias("copies")
    )
    id_mapping = materialize(skew_join(digests, canonical_ids, "digest").drop("digest"))
    points = valid_vectors.join(
        id_mapping.where("vec_id = original").drop("original"), "vec_id"
    )
    return (
        ScratchTable(points.withColumn("dimensions", F.size("embedding"))),
        id_mapping,
    )


def link_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_size: int = 1024,
    max_pivots: int = 4096,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of vec_id, label and embedding.

    Two vectors are linked if they have the same label and their double-precision cosine similarity
    is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and
    ``kept`` flags that vector. Pivots are selected from a sample of at most ``max_pivots`` vectors,
    about one per ``cell_size`` vectors of a label. Neither setting affects the result, and matching
    pairs are aggregated within each task rather than shuffled.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null label. Vectors of different lengths are never linked. Rows are deduplicated by
    ``vec_id``, keeping the greatest embedding. Rows with a null id have no links and are kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    points, id_mapping = _deduplicate_vectors(vectors)
    assignments = _assign_cells(
        points, math.sqrt(2 - 2 * threshold), cell_size, max_pivots
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    tile_key = [*_CELL_KEYS, "low", "high"]
    tile_links = (
        _build_tiles(assignments, cell_size)
        .repartition(get_shuffle_partitions(vectors.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(join_tile, "vec_id long, root long, links long")
    )
    core_points = assignments.where(F.col("zone") == _Zone.CORE.value).select(
        *_CELL_KEYS, "vec_id", "copies"
    )
    cliques = core_points.groupBy(*_CELL_KEYS).agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("all")
    )
    clique_links = skew_join(core_points, cliques, _CELL_KEYS).selectExpr(
        "vec_id", "root", "all - copies AS links"
    )
    all_links = materialize(tile_links.union(clique_links))

    components = find_connected_components(
        all_links.where("vec_id <> root").select("vec_id", "root")
    )
    link_counts = all_links.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    canonical_results = link_counts.join(components, "node", "left").withColumnRenamed(
        "node", "original"
    )
    results = skew_join(id_mapping, canonical_results, "original", "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, original) AS component",
    )

    def build_output_columns(row: Column) -> dict[str, Column]:
        component = F.coalesce(row["component"], "vec_id")
        return {
            "n_links": F.coalesce(row["n_links"], F.lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(F.col("vec_id")),
        }

    return with_lookup_columns(vectors, F.col("vec_id"), results, build_output_columns)
