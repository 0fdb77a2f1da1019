"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import hashlib
import math
import random
import re
import string
from itertools import compress

import pytest
from pyspark.sql.functions import col, lit

from lakeprep.llm.queries import document_secrets
from lakeprep.llm.secret_scan import (
    bootstrap_samples,
    scan_secrets,
    train_character_models,
)
from lakeprep.sources.raw import read_raw
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """
    getElementsByTagName ArrayIndexOutOfBoundsException internationalization responsibilities
    MAX_CONNECTION_POOL_SIZE django_content_type_idx src/main/java/com/example
    load-balancer-health-2 useSyncExternalStore kubernetes-dashboard test_quarterly_payroll_v2
    4000123412341234 2024-01-15_backup ------------------ XMLHttpRequestUpload Donaudampfschifffahrt
""".split()


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return train_character_models(
        bootstrap_samples(read_raw(spark, data_dir, "documents"))
    )


def test_report_matches_regex_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        serialized = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        counts = (serialized.count(kind) for kind, *_ in RULES)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *counts, digest, not serialized))
    report = document_secrets(spark, data_dir)
    assert_rows(report.withColumn("spans", col("spans") == ""), expected)
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().toString()
    )


def test_patterns_match_reference_on_edge_case_and_random_texts(spark, models):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        " = ",
        "abc12",
        "AKIA",
        "Q7" * 8,
        "0f" * 11,
        *':"📡',
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "secret: token: abcdefgh",
        "📡 passwd='hunter22' " * 20_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    results = scan_secrets(make_documents(spark, rows), models).collect()
    regex_spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != "random"])
        for row in results
    ]
    assert regex_spans == [(doc_id, reference_spans(text)) for doc_id, text in rows]


def test_distinguishes_held_out_keys_from_identifiers(spark, models):
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        chars + digits for chars in (letters, letters + "+/", "ABCDEF", letters[:26])
    ]
    keys = [
        "".join(rng.choices(chars, k=rng.randint(20, 44))) for chars in alphabets * 50
    ]
    docs = make_documents(
        spark, enumerate(f"é {token}." for token in [*keys, *IDENTIFIERS])
    )
    doc_spans = [row.spans for row in scan_secrets(docs, models).collect()]
    detected = [
        ("random", 2, 2 + len(key)) in spans
        for key, spans in zip(keys, doc_spans, strict=False)
    ]
    assert sum(detected) >= 0.95 * len(keys)
    assert list(compress(IDENTIFIERS, doc_spans[len(keys) :])) == []


def test_log_likelihood_ratio_reflects_labelled_samples(spark):
    samples = [
        ("ab", True),
        ("ac", False),
        (None, True),
        ("zz", None),
        ("", False),
        ("a📡", True),
    ]
    char_models = train_character_models(
        from_rows(spark, "token string, is_random boolean", samples)
    )
    p_seen, p_unseen = (0.97 * (n + 1 / 66) / 2 + 0.03 / 66 for n in (1, 0))
    ratios = (
        char_models.log_likelihood_ratio(lit(token)) for token in ("abab", "ac", "zz")
    )
    expected = [2 * math.log(p_seen / p_unseen), math.log(p_unseen / p_seen), 0]
    assert list(spark.range(1).select(*ratios).first()) == pytest.approx(
        expected, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert_rows(
        scan_secrets(empty_df, train_character_models(bootstrap_samples(empty_df))), []
    )
