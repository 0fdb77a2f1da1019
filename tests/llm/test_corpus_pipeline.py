"""End-to-end pipeline tests on a corpus with injected defects. The toxic term is a made-up word."""

import random
from collections import Counter

import corpus_pipeline
from lakeprep.sources.raw import read_raw
from lakeprep.sources.rows import from_rows
from lakeprep.storage import stage
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, write_tables


def write_corpus(spark, output_dir, rows, labels, items):
    return write_tables(
        output_dir,
        documents=make_documents(spark, rows),
        labels=from_rows(spark, "doc_id long, toxic int", labels),
        benchmark=from_rows(spark, "item_id long, text string", items),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 80) + ["zorkish"] * 3 * (n < 30)) for n in range(200)
    ]
    texts += [
        texts[50],
        texts[51] + " more",
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 20_000)),
    ]
    rows = [(n, text, ["b", "a", None][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[70], (None, "no id", "a")]
    benchmark_item = " ".join(texts[60].split()[20:32])
    labels = [(n, int(n < 30)) for n in range(200)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs = raw_docs = read_raw(spark, corpus_dir, "documents")
    id_counts = [Counter(row[0] for row in rows)]
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        docs = stage(run_stage(spark, docs, corpus_dir), name)
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, non_toxic, deduplicated, decontaminated, mixed, written = id_counts
    assert raw - non_toxic == Counter(range(30))
    assert non_toxic - deduplicated == Counter([70, 200, 201])
    assert deduplicated - decontaminated == Counter([60])
    assert mixed.keys() < decontaminated.keys() and written == mixed
    word_counts = Counter()
    for doc_id, text, source in set(rows):
        word_counts[source] += mixed[doc_id] * len((text or "").encode().split())
    assert [
        round(8 * word_counts[source] / word_counts.total())
        for source in ("a", "b", None)
    ] == [5, 2, 1]


def test_handles_empty_tables(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])), []
    )
