import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakeprep.llm.linking import link_within_groups
from lakeprep.sources.rows import from_rows


def link_points(spark, points: list[int], block_members: int) -> tuple[list, int]:
    """Link points at most 1 apart in one group; return the edges and total payloads loaded."""
    n_loaded = spark.sparkContext.accumulator(0)

    def build_matcher(payloads: list[str]):
        n_loaded.add(len(payloads))
        positions = np.array(payloads).astype(int)
        return lambda i: np.abs(positions - positions[i]) <= 1

    payloads = from_rows(
        spark, "id bigint, payload string", enumerate(map(str, points))
    )
    memberships = payloads.select(
        lit(0).cast("bigint").alias("group"), "id", lit(1 / block_members).alias("load")
    )
    return (
        link_within_groups(memberships, payloads, build_matcher).collect(),
        n_loaded.value,
    )


def components(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def test_cost_stays_linear_when_isolated_points_have_lowest_ids(spark):
    points = [100, 200, 300] + [0] * 4000
    edges, n_loaded = link_points(spark, points, block_members=50)
    assert components(len(points), edges) == [0, 1, 2] + [3] * 4000
    assert n_loaded < 5 * len(points)


@pytest.mark.parametrize("block_members", [3, 40])
def test_blocking_preserves_components_for_chains_and_dense_clusters(
    spark, block_members
):
    rng = random.Random(block_members)
    points = [0] * 60 + [50] * 60 + [rng.randrange(200) for _ in range(150)]
    rng.shuffle(points)
    pairs = combinations(range(len(points)), 2)
    expected_edges = [(a, b) for a, b in pairs if abs(points[a] - points[b]) <= 1]
    edges, _ = link_points(spark, points, block_members)
    assert components(len(points), edges) == components(len(points), expected_edges)
