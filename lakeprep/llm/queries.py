"""Jobs that run each operator on a directory of corpus tables and return a compact audit report.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    to_json,
)

from lakeprep.llm import pii, secret_scan, toxicity
from lakeprep.llm.decontamination import (
    find_contaminated_passages,
    measure_contamination,
)
from lakeprep.llm.host_quality import evaluate_document_quality
from lakeprep.llm.html_extraction import extract_main_text
from lakeprep.llm.minhash import BBitMinHash
from lakeprep.llm.mixing import assign_round_robin_weights, plan_mix, word_count
from lakeprep.llm.near_duplicates import find_near_duplicate_components
from lakeprep.llm.pii_examples import bootstrap_examples
from lakeprep.llm.spans import filter_spans_by_kind, format_spans
from lakeprep.llm.token_files import read_token_files, write_token_files
from lakeprep.sources.raw import read_raw
from lakeprep.storage import scratch_uri, stage

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def huffman_token_ids(
    spark: SparkSession, data_dir: str, *, uri: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids and return a per-document summary."""
    return export_and_list_tokens(read_raw(spark, data_dir, "documents"), uri)


def export_and_list_tokens(
    docs: DataFrame, uri: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    By default, files are written to a new directory on shared storage, and the tokenizer is loaded
    from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    uri = uri or scratch_uri(docs.sparkSession, "token_files")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    write_token_files(docs, uri, tokenizer_file, EOS_TOKEN_ID)
    return read_token_files(docs.sparkSession, uri).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    docs = read_raw(spark, data_dir, "documents")
    passages = find_contaminated_passages(docs, read_raw(spark, data_dir, "benchmark"))
    return measure_contamination(docs, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking tokens detected in each document."""
    docs = read_raw(spark, data_dir, "documents")
    models = secret_scan.train_character_models(secret_scan.bootstrap_samples(docs))
    kinds = secret_scan.PATTERN_KINDS
    return _build_span_report(
        secret_scan.scan_secrets(docs, models),
        filter_spans_by_kind("spans", kinds),
        kinds,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = extract_main_text(read_raw(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out set."""
    docs = read_raw(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("spans").alias("spans"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a third for evaluation."""
    train_labels = read_raw(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_raw(spark, data_dir, "documents"), train_labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.85 Jaccard threshold."""
    docs = read_raw(spark, data_dir, "documents")
    return find_near_duplicate_components(docs, BBitMinHash(threshold=0.85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix and return the number of words each document contributes."""
    docs = read_raw(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count().alias("size")), "document_sizes"
    )
    plan = plan_mix(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS), col("size")
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "row.source",
        "copies",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_raw(spark, data_dir, "documents")
    detections = pii.find_pii(docs, pii.train_pii(bootstrap_examples(docs)))
    return _build_span_report(detections, col("pattern_spans"), pii.PATTERN_KINDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text metrics and its source's failure rate."""
    return evaluate_document_quality(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


JOBS = (
    page_articles,
    document_quality,
    document_toxicity,
    document_secrets,
    document_personal_data,
    near_duplicate_documents,
    benchmark_contamination,
    source_mix,
    huffman_token_ids,
)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _build_span_report(
    detections: DataFrame, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Count and hash ``pattern_spans``, and list all detected spans, including the model's."""
    return detections.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(pattern_spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
