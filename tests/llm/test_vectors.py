import numpy as np
import pytest

from screenlake.llm import vectors
from screenlake.llm.vectors import link_near_vectors
from tests.comparing import assert_rows
from tests.llm import by_definition
from tests.llm.corpora import make_df

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "cell_size"),
    [(3, 0.99, 16), (6, 0.93, 40), (4, 0.2, 100)],
)
def test_links_across_cell_boundaries_are_counted_once(
    spark, dimensions, threshold, cell_size
):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(500, dimensions))
    points[:150] = points[0] + 0.15 * points[:150]
    points[150:170] = points[170]
    rows = [
        (n, p.tolist(), int(n % 5 == 0))
        for n, p in enumerate(points.astype(np.float32))
    ]
    linked_df = link_near_vectors(
        make_df(spark, "embeddings", rows), threshold, cell_size
    )
    assert_rows(
        linked_df.select(COLUMNS), by_definition.near_vector_report(rows, threshold)
    )


def test_dense_cluster_skips_pairwise_comparison(spark):
    size = 30_000
    cluster_df = spark.range(size).selectExpr(
        "id AS vec_id",
        "array(1.0, sin(id) / 50, cos(3 * id) / 50) AS embedding",
        "1 AS label",
    )
    points_df, _ = vectors._deduplicate_vectors(cluster_df)
    assert vectors._build_tiles(
        vectors._assign_cells(points_df, 0.37, 1024, 4096), 1024
    ).isEmpty()
    summary_df = link_near_vectors(cluster_df).groupBy(COLUMNS[1:]).count()
    assert_rows(summary_df, [(size - 1, 0, True, 1), (size - 1, 0, False, size - 1)])
