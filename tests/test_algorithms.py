"""Test the distributed algorithms against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import coalesce, col, when

from lakeprep.operators import components
from lakeprep.operators.compare import checksum, diff_rows
from lakeprep.operators.fuzzy import fuzzy_match_nearest
from lakeprep.operators.groups import (
    latest_per_key,
    sample_per_group,
    with_group_min_and_size,
)
from lakeprep.operators.pagerank import ConvergenceError, pagerank
from lakeprep.operators.quantiles import exact_medians
from lakeprep.operators.sketches import frequent_values
from lakeprep.operators.spatial import neighbours_within, weighted_kmeans
from lakeprep.sources.rows import from_rows
from lakeprep.storage import stage
from tests import brute_force
from tests.compare import assert_rows


def test_latest_per_key_breaks_ties_by_greatest_row(spark):
    rows = [(1, "z", "z", 1), (1, None, "z", 2), (1, "a", None, 2), (1, "a", "", 2)]
    rows += [
        (None, "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "", 1),
        (None, "📡", None, 1),
    ]
    df = from_rows(spark, "key int, a string, b string, version int", rows)
    assert_rows(
        latest_per_key(df, ["key"], ["version"]),
        [(1, "a", "", 2), (None, "📡", None, 1)],
    )


def test_group_min_and_size_are_added_to_every_row(spark):
    rows = [("hot", member) for member in range(5, 3005)] + [("cold", 4000), (None, 1)]
    expected = {"hot": (5, 3000), "cold": (4000, 1), None: (None, None)}
    assert_rows(
        with_group_min_and_size(
            from_rows(spark, "team string, member int", rows), "team", "member"
        ),
        [(*row, *expected[row[0]]) for row in rows],
    )


def test_sample_per_group_is_uniform_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(20_003, numPartitions=num_partitions).withColumn(
            "small", col("id") < 3
        )
        return sorted(sample_per_group(df, ["small"], 400, ["id"], seed).collect())

    sample = collect_sample(num_partitions=1, seed=1)
    assert (
        sample
        == collect_sample(num_partitions=7, seed=1)
        != collect_sample(num_partitions=1, seed=2)
    )
    assert Counter(row.small for row in sample) == {True: 3, False: 400}
    quartile_counts = Counter((row.id - 3) // 5000 for row in sample if not row.small)
    assert all(70 <= count <= 130 for count in quartile_counts.values())


def test_diff_rows_compares_multisets(spark):
    common_rows = [(None, math.nan), ("a", 0.0)]
    left_df = from_rows(
        spark,
        "text string, x double",
        [*common_rows, ("b", 1.0), ("b", 1.0), ("c", None)],
    )
    right_df = from_rows(
        spark, "text string, x double", [*common_rows, ("b", 1.0), ("C", None)]
    )
    assert_rows(
        diff_rows(left_df, right_df),
        [("b", 1.0, 2, 1), ("c", None, 1, 0), ("C", None, 0, 1)],
    )
    assert_rows(diff_rows(left_df, left_df.select("x", "text")), [])


def test_checksum_depends_on_null_position(spark):
    dfs = [from_rows(spark, "a int, b int", [row]) for row in ((1, None), (None, 1))]
    assert len({df.agg(checksum(df.columns)).first()[0] for df in dfs}) == 2


@pytest.mark.parametrize("bin_width", [0.01, 3, 1e6])
def test_exact_medians(spark, bin_width):
    rng = random.Random(2)
    groups = {
        key: [
            rng.choice([rng.uniform(-20, 20), 3.0]) for _ in range(rng.randint(1, 12))
        ]
        for key in [None, *range(150)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = from_rows(spark, "key int, x double", [*rows, (-1, None)])
    assert_rows(
        exact_medians(
            df.groupBy("key", "x").count().toDF("key", "value", "n"), ["key"], bin_width
        ),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    bucket = col("id") % 1000
    name = (
        when(bucket < 300, "hot").when(bucket < 310, "warm").when(bucket < 317, "tepid")
    )
    df = spark.range(300_000).select(
        coalesce(name, col("id").cast("string")).alias("name")
    )
    actual = {
        row.name: row for row in frequent_values(df, "name", share=0.01).collect()
    }
    assert actual.keys() == {"hot", "warm"}
    assert actual["hot"][1:] == (pytest.approx(90_000, abs=300), 300_000)
    assert actual["warm"][1:] == (pytest.approx(3_000, abs=300), 300_000)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_match_finds_nearest_entry_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_word():
        return "".join(rng.choices("abñ📡", k=rng.randrange(9)))

    probes = {(rng.randrange(40), generate_word()) for _ in range(1500)}
    entries = [(rng.randrange(40), generate_word(), code) for code in range(200)]
    expected = []
    for area, text in probes:
        candidates = [
            (brute_force.edit_distance(text, e[1]), e[2])
            for e in entries
            if e[0] == area
        ]
        distance, code = min(candidates, default=(math.inf, None))
        nearest = (code, distance) if distance <= max_distance else (None, None)
        expected.append((area, text, *nearest))
    matches_df = fuzzy_match_nearest(
        from_rows(spark, "area int, text string", probes),
        from_rows(spark, "area int, text string, code int", entries),
        "text",
        ["area"],
        max_distance,
    )
    assert_rows(matches_df, expected)


@pytest.mark.parametrize("radius_km", [0, 25, 3000])
def test_neighbours_within_handles_poles_and_antimeridian(spark, radius_km):
    rng = random.Random(3)
    points = [(rng.uniform(3, 4), rng.uniform(-77, -76)) for _ in range(80)]
    points += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.uniform(-0.2, 0.2), sign * rng.uniform(179.8, 180))
        for sign in [1, -1] * 15
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = from_rows(spark, "id int, latitude double, longitude double", rows)
    assert_rows(
        neighbours_within(df, "id", radius_km),
        [
            (a[0], b[0])
            for a in rows
            for b in rows
            if brute_force.haversine_km(a[1:], b[1:]) <= radius_km
        ],
    )


@pytest.mark.parametrize(
    ("n_points", "iterations"), [(0, 20), (3, 20), (200, 2), (200, 20)]
)
def test_weighted_kmeans(spark, n_points, iterations):
    rng = random.Random(4)
    coincident_points = [("a", 1.0, 1.0, 9), ("b", 1.0, 1.0, 9)]
    random_points = [
        (f"c{i}", 9 * rng.random(), 9 * rng.random(), rng.randint(1, 5))
        for i in range(200)
    ]
    points = (coincident_points + random_points)[:n_points]
    df = from_rows(
        spark, "code string, latitude double, longitude double, weight bigint", points
    )
    expected = brute_force.kmeans(points, 5, iterations)
    assert_rows(weighted_kmeans(df, "code", 5, iterations), expected)


def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    monkeypatch.setattr(components, "stage", stage_spy := mock.Mock(wraps=stage))
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(5000)]
    edges += [(-(2**63), 2**63 - leaf) for leaf in range(1, 2000)] + [(-5, -5)]
    edges += [
        (rng.randrange(10**4, 13_000), rng.randrange(10**4, 13_000))
        for _ in range(1500)
    ]
    labels_df = components.connected_components(
        from_rows(spark, "src bigint, dst bigint", edges)
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        brute_force.components(edges)
    )
    assert 2 < stage_spy.call_count <= 15


def test_pagerank_with_dangling_nodes_and_cycles(spark):
    rng = random.Random(6)
    weights = Counter((rng.randrange(12), rng.randrange(15)) for _ in range(60))
    weights |= {(100, 101): 1, (101, 100): 1, (102, 100): 5}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    df = from_rows(spark, "src bigint, dst bigint, weight bigint", edges)
    assert_rows(pagerank(df), brute_force.pagerank(edges, 0.85))
    with pytest.raises(ConvergenceError):
        pagerank(df, max_steps=7)
