import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakeprep.llm import linking
from lakeprep.llm.minhash import BBitMinHash
from lakeprep.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from lakeprep.llm.queries import near_duplicate_documents
from tests import brute_force
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, read_rows


def compare_all_pairs(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if 100 * min(len(set_a), len(set_b))
        >= threshold_pct * max(len(set_a), len(set_b), 1)
        and 100 * (overlap := len(set_a & set_b))
        >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    for members in brute_force.components(
        [*edges, *zip(shingles, shingles, strict=True)]
    ):
        yield from (
            (node, len(shingles[node]), min(members), node == min(members))
            for node in members
        )


def replace_random_words(rng, words, n_edits):
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_sample_document_components_match_brute_force(spark, data_dir):
    expected = list(
        compare_all_pairs(read_rows(data_dir, "documents", "doc_id", "text"), 85)
    )
    assert_rows(near_duplicate_documents(spark, data_dir), expected)


def test_preserves_components_when_groups_span_many_blocks(spark):
    rng = random.Random(0)
    base = random_words(rng, 150)
    chain = [random_words(rng, 100)]
    near_misses = [replace_random_words(rng, base, 3) for _ in range(60)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    distinct = [f"w{n}" for n in range(24)]
    texts = [
        *near_misses,
        *(replace_random_words(rng, words, 1) for words in near_misses[:30]),
        *chain,
    ]
    texts += [
        distinct,
        distinct[:21],
        [f"v{word}" for word in distinct],
        ["ONE"],
        ["É"],
        ["é"],
    ]
    texts += [
        [f"v{word}" for word in distinct[:20]],
        long_doc := random_words(rng, 100_000),
        long_doc[5000:],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    actual = find_near_duplicate_components(
        make_documents(spark, rows), BBitMinHash(0.85), block_documents=8
    )
    assert_rows(actual, compare_all_pairs(rows, 85))


def test_linking_cost_is_linear_for_near_duplicate_group(spark):
    def build_matcher(payloads):
        n_loaded.add(len(payloads))
        return lambda i: np.ones(len(payloads), bool)

    n_loaded = spark.sparkContext.accumulator(0)
    columns = {"group": lit(0).cast("long"), "load": lit(1 / 32), "payload": lit("")}
    members = spark.range(3200).withColumns(columns)
    edges = linking.link_within_groups(
        members.drop("payload"), members["id", "payload"], build_matcher
    )
    assert_rows(edges, [(member, 0) for member in range(1, 3200)])
    assert n_loaded.value < 3400


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = BBitMinHash(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for shingles in rng.integers(0, 2**64, (60, 400), np.uint64):
        subsets = [shingles[:180], shingles[20:200], shingles[90:270], shingles[200:]]
        signatures = [minhash.sketch(subset)["signature"] for subset in subsets]
        estimates.append(minhash.estimator(signatures)(0))
        assert len(signatures[0]) == minhash.n_hashes * bits // 8
        assert minhash.match_signatures(signatures)(0).tolist() == [
            True,
            True,
            False,
            False,
        ]
    assert np.mean(estimates, axis=0) == pytest.approx([1, 0.8, 1 / 3, 0], abs=0.02)


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(spark):
    expected = [
        (1, "a b c"),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (None, "a b c"),
        (5, "x"),
        (5, "y"),
    ]
    docs = make_documents(
        spark, [*expected, (2, "A  b\nc"), (1, "a b c"), (6, "y"), (6, "y")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df, make_documents(spark, expected).collect())


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_components(make_documents(spark, [])), [])
