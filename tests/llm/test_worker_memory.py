"""Tests for operator memory usage outside the JVM heap. All texts are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string, repeat

from lakeprep.llm import batches
from lakeprep.llm.chain_crf import ChainCrf
from lakeprep.llm.near_duplicates import drop_near_duplicates
from lakeprep.llm.queries import export_and_list_tokens
from lakeprep.llm.toxicity import ToxicityModel, drop_toxic
from lakeprep.sessions import copy_session

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
LENIENT_MODEL = ToxicityModel(ChainCrf({"": -9.0}, 0.0), (-3.0, 0.0, 0.0))
OPERATORS = {
    "toxicity": lambda docs: drop_toxic(docs, LENIENT_MODEL),
    "minhash": drop_near_duplicates,
    "token_files": export_and_list_tokens,
}


def get_anon_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@pytest.mark.parametrize("module", OPERATORS)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch, module):
    small_slices = batches.small_slices

    def check_size_and_slice(texts, *n_bytes):
        if texts.nbytes > 7 * 2**20:
            raise ValueError(f"A batch of {texts.nbytes} bytes")
        return small_slices(texts, *n_bytes)

    monkeypatch.setattr(f"lakeprep.llm.{module}.small_slices", check_size_and_slice)
    session = copy_session(spark, {"spark.sql.shuffle.partitions": 1})
    session.conf.unset(ARROW_BATCH_BYTES_CONF)
    text = repeat(format_string("internationally%d ", "doc_id"), 1000)
    docs = session.range(600, numPartitions=1).toDF("doc_id").withColumn("text", text)
    assert sorted(row.doc_id for row in OPERATORS[module](docs).collect()) == list(
        range(600)
    )


def test_preserves_user_configured_batch_limit(spark):
    session = copy_session(spark, {ARROW_BATCH_BYTES_CONF: "32m"})
    batches.limit_batch_bytes(session)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"


def test_task_releases_freed_memory_to_os():
    @batches.releases_memory
    def fragment_heap(sizes):
        # The retained buffers prevent the allocator from trimming its heap automatically.
        yield from [b"x" * size for size in sizes][::-100]

    baseline_rss_mb = get_anon_rss_mb()
    retained = list(fragment_heap([2**16] * 4000))
    assert len(retained) == 40 and get_anon_rss_mb() - baseline_rss_mb < 50
