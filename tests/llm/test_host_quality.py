import random

import numpy as np
import pytest

from lakeprep.llm.host_quality import fit_beta_prior, evaluate_document_quality
from lakeprep.llm.queries import document_quality
from lakeprep.llm.sql import DOCUMENT_MEASURES_SQL
from lakeprep.sources.rows import from_rows
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, write_tables

GOOD_TEXT = " ".join(f"word{n}" for n in range(50))


def test_sample_metrics_match_sql_and_no_good_source_is_rejected(spark, data_dir):
    quality_df = document_quality(spark, data_dir)
    assert_matches_sql(
        quality_df.drop("kept", "host_failure_rate"), data_dir, DOCUMENT_MEASURES_SQL
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_edge_case_text_metrics_match_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "<|#", "📡", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(random_words(rng, 200_000)),
        "x " * 100_000,
    ]
    input_dir = write_tables(
        tmp_path, documents=make_documents(spark, enumerate(texts)).drop("words")
    )
    quality_df = document_quality(spark, input_dir).drop("kept", "host_failure_rate")
    assert_matches_sql(quality_df, input_dir, DOCUMENT_MEASURES_SQL)


def test_rejects_low_quality_host_but_keeps_host_with_few_documents(spark):
    host_counts = {f"sound{n}": (27, 3) for n in range(30)}
    host_counts |= {"junk": (4, 36), "unlucky": (1, 2), None: (1, 40)}
    rows = [
        (None, text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [GOOD_TEXT] * n_good + [None] * n_bad
    ]
    quality_df = evaluate_document_quality(make_documents(spark, rows))
    assert quality_df.count() == len(rows)
    assert_rows(
        quality_df.filter("kept").groupBy("host").count(),
        [(host, n_good) for host, (n_good, _) in host_counts.items() if host != "junk"],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(sizes, rng.binomial(sizes, rng.beta(3, 9, len(sizes))), strict=True)
    prior = fit_beta_prior(from_rows(spark, "n_docs long, n_failed long", counts))
    assert prior == pytest.approx((0.25, 12), rel=0.1)


@pytest.mark.parametrize(
    "rows", [[], [(1, GOOD_TEXT, "only")]], ids=["empty", "one host"]
)
def test_keeps_documents_when_too_few_hosts_to_fit_prior(spark, rows):
    assert_rows(
        evaluate_document_quality(make_documents(spark, rows)).select("kept"),
        [(True,)] * len(rows),
    )
