"""Tests for toxicity scoring. The synthetic corpora use nonsense words as toxic terms."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lakeprep.llm.chain_crf import forward_backward
from lakeprep.llm.queries import document_toxicity
from lakeprep.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from lakeprep.sources.raw import read_raw
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    write_tables,
)


def create_labels_df(spark, rows):
    return with_conflicting_columns(from_rows(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = random_words(rng, 60)
        for toxic_term in ["zorkish", "vexq yuxw"] if doc_id % 6 == 0 else []:
            words.insert(rng.randrange(60), toxic_term)
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    labels += [
        (0, 1),
        (1, None),
        (None, 1),
        (-1, 1),
        *((doc_id, 0) for doc_id in range(300, 310)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 300)
    return train_toxicity(make_documents(spark, rows), create_labels_df(spark, labels))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force(coupling):
    scores = np.random.default_rng(0).normal(-3, 4, 11)
    bounds = np.array([0, 0, 7, 8, 11, 11])
    labellings = np.array(list(product([0, 1], repeat=11)))
    n_pairs = (labellings[:, 1:] & labellings[:, :-1]) @ ~np.isin(range(1, 11), bounds)
    weights = np.exp(labellings @ scores + coupling * n_pairs)
    marginals, expected_pairs, log_partition = forward_backward(
        scores, bounds, coupling
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum(), rel=1e-8)
    assert expected_pairs == pytest.approx(weights @ n_pairs / weights.sum(), rel=1e-8)
    assert log_partition == pytest.approx(np.log(weights.sum()), rel=1e-8)


def test_span_offsets_locate_toxic_terms(spark, model):
    filler = " ".join(random_words(random.Random(1), 200_000))
    rows = [(0, "📡 ba\n ZORKISH, do vexq  yuxw mi"), (1, f"{filler} zorkish")]
    short_doc, long_doc = (
        score_toxicity(make_documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [rows[0][1][start:end] for start, end in short_doc.spans] == [
        "ZORKISH,",
        "vexq  yuxw",
    ]
    assert short_doc.score > 0.9
    assert long_doc.spans == [(len(filler) + 1, len(filler) + 8)]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ba do"), (3, "one")]
    docs = make_documents(
        spark, [*clean_rows, (3, "zorkish vexq yuxw"), (None, "vexq yuxw zorkish")]
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert [0 < score < 0.1 for score in scores] == [True] * len(clean_rows) + [
        False
    ] * 2
    assert_rows(drop_toxic(docs, model), make_documents(spark, clean_rows).collect())
    assert_rows(score_toxicity(make_documents(spark, []), model), [])


@pytest.mark.parametrize("known", [[], [(1, 0)]], ids=["no labels", "only clean ones"])
def test_flags_nothing_without_toxic_training_examples(spark, known):
    docs = make_documents(spark, [(1, "zorkish ba"), (2, "unseen " * 500)])
    rows = score_toxicity(
        docs, train_toxicity(docs, create_labels_df(spark, known))
    ).collect()
    assert [(row.score <= 0.5, row.spans) for row in rows] == [(True, [])] * 2


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels = (
        read_raw(spark, data_dir, table) for table in ("documents", "labels")
    )
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    input_dir = write_tables(
        tmp_path, documents=docs, labels=labels.withColumn("toxic", flipped)
    )
    rows = document_toxicity(spark, input_dir).join(labels, "doc_id").toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert list(rows.predicted) == list(rows.score >= 0.7)
    positive_rates = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
