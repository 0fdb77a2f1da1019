from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from lakeprep.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    fit_budget,
    plan_mix,
)
from lakeprep.llm.queries import source_mix
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_rows


def redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        shares = {
            src: remaining * weight / sum(weights.values())
            for src, weight in weights.items()
        }
        newly_capped = {
            src: 3 * sizes[src]
            for src, share in shares.items()
            if share > 3 * sizes[src]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            src: weight for src, weight in weights.items() if src not in newly_capped
        }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=5),
    st.integers(0, 400),
)
def test_fit_budget_minimizes_deviation_from_budget(histogram, budget):
    sizes, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    selected = fit_budget(sizes, counts, budget)
    assert ((0 <= selected) & (selected <= counts)).all()
    totals = (
        np.dot(choice, sizes) for choice in product(*(range(n + 1) for n in counts))
    )
    assert abs(selected @ sizes - budget) == min(
        abs(total - budget) for total in totals
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    sizes = np.arange(1, 3000)
    counts = 10**9 // np.arange(1, 3000)
    selected = fit_budget(sizes, counts, budget := int(sizes @ counts) // 3)
    assert selected @ sizes == budget
    assert selected / counts == pytest.approx(1 / 3, abs=1e-3)


def test_sample_sources_meet_targets(spark, data_dir):
    rows = read_rows(data_dir, "documents", "doc_id", "text", "source")
    mix = source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sorted(mix.doc_id) == sorted(row[0] for row in rows)
    assert dict(sources.target) == pytest.approx(redistributed_targets(rows))
    for source, sizes in mix.groupby("source")["size"]:
        target, actual = map(round, sources.loc[source])
        totals = {target - target % sizes.sum()}
        for size in sizes:
            totals |= {total + size for total in totals}
        assert abs(actual - target) == min(abs(total - target) for total in totals) < 5
    assert (mix.taken <= 3 * mix["size"]).all()


def test_handles_edge_case_rows_and_capped_sources(spark):
    rows = [(n, text, "📡") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", None)
    ] * 300
    rows += [
        (7, "w " * 100_000, "Ａ"),
        (8, None, ""),
        *((n, "a b c", "Z") for n in range(9000)),
    ]
    docs = make_documents(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [5, 2, 1]))
    targets = dict(plan.select("row.source", "target").collect())
    assert targets == pytest.approx(redistributed_targets(rows))
    mixed_df = apply_mix(plan)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.groupBy("source").count(), [("📡", 18), (None, 900), ("Z", 27_000)]
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(n_partitions, seed):
        source = when(col("id") < 5000, "hot").otherwise("unweighted").alias("source")
        docs = spark.range(6000, numPartitions=n_partitions).select("id", source)
        plan = plan_mix(
            docs.toDF("doc_id", "source"), weights, lit(7), share=0.25, seed=seed
        )
        return {row.doc_id for row in apply_mix(plan).collect()}

    weights = from_rows(spark, "source string, weight int", [("hot", 1), ("absent", 9)])
    baseline = sample_doc_ids(1, seed=0)
    assert len(baseline) == 1500 and max(baseline) < 5000
    assert baseline == sample_doc_ids(7, seed=0) != sample_doc_ids(1, seed=1)


def test_quota_can_select_subset_of_duplicate_rows(spark):
    docs = make_documents(spark, [(1, "a b", "s")] * 1000)
    mixed_df = apply_mix(
        plan_mix(docs, assign_round_robin_weights(docs, [1]), share=1.3)
    )
    assert mixed_df.count() == 1300


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert_rows(plan_mix(empty_df, assign_round_robin_weights(empty_df, [1])), [])
