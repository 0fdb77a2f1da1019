"""Read and write a corpus as Huffman-coded token ids.

A dataset is a directory of three Parquet tables, so Spark can commit it to any storage backend:

``code``
    The code length of each token id in the corpus, which defines the canonical Huffman codebook.
``segments``
    Chunks of whole documents in ``doc_id`` order. Each stores its token ids as one bitstream, along
    with the starting bit offsets of its independently decodable blocks.
``shards``
    The global token offset of each segment file. This table is written last.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, broadcast, col, inline, spark_partition_id

from lakeprep.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    freeze_loaded_modules,
    iter_rows,
    limit_batch_bytes,
    releases_memory,
    small_slices,
)
from lakeprep.llm.expressions import text_or_empty
from lakeprep.llm.fitting import sample_by_key_hash
from lakeprep.llm.huffman import CanonicalCode, compute_code_lengths
from lakeprep.llm.lexicon import to_binary_array, get_bytes_and_offsets
from lakeprep.llm.tokenizing import VOCABULARY_BYTES, CorpusTokenizer
from lakeprep.sources.files import scan_parquet
from lakeprep.sources.rows import from_rows
from lakeprep.storage import draft_folder, join_uri

_CODEBOOK_SCHEMA = "id bigint, n_bits bigint"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_SEGMENTS_SCHEMA = """
    shard int, start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>,
    block_ids int, checkpoints array<bigint>, payload binary
"""
_STAGED_SEGMENTS_SCHEMA = """
    shard int, start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>,
    id_bytes int, payload binary, used_ids array<bigint>, counts array<bigint>
"""
# Number of sampled documents whose words are tokenized up front as a cache for the tasks.
_LEXICON_DOCUMENTS = 40_000
# Payloads are large and already compressed. Small row groups limit reader memory usage.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_token_files(
    docs: DataFrame,
    uri: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 18,
    ids_per_block: int = 256,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory at ``uri``.

    The dataset shares one codebook built from corpus-wide token frequencies. Null or empty text
    produces only ``end_id``. Rows are not deduplicated; those with the same ``doc_id`` are ordered
    by text, and a null ``doc_id`` sorts first. Other columns are ignored. Empty input produces a
    dataset with no documents.
    """
    spark = docs.sparkSession
    tokenizer = CorpusTokenizer(tokenizer_file)
    limit_batch_bytes(spark)
    with draft_folder(spark, "token_drafts") as staging_uri:
        segments = _build_staged_segments(docs, tokenizer, end_id)
        with _enable_shuffle_cleanup(spark):
            segments.write.options(**_SEGMENT_OPTIONS).parquet(staging_uri)
        staged_segments = scan_parquet(spark, staging_uri, _STAGED_SEGMENTS_SCHEMA)
        _write_with_shared_codebook(staged_segments, uri, max_code_bits, ids_per_block)
    _write_shard_offsets(spark, uri)


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """Decode a dataset into ``doc_id``, ``start`` (the document's global token offset) and ``ids``.

    Token ids are packed as little-endian uint32 values, ready for training without conversion.
    """
    limit_batch_bytes(spark)
    code_table = scan_parquet(spark, join_uri(uri, "code"), _CODEBOOK_SCHEMA).toArrow()
    used_ids, code_lengths = (column.to_numpy() for column in code_table.columns)

    @releases_memory
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_loaded_modules()
        codebook = CanonicalCode(used_ids, code_lengths)
        for row in iter_rows(batches, "payload"):
            ids = _decode_segment(row, codebook)
            offsets = lengths_to_offsets(row["n_tokens"])
            documents = {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": row["shard_start"] + row["start_in_shard"] + offsets[:-1],
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(documents)

    # Safe to broadcast: one row per file is smaller than the file listing held for scan planning.
    shards = broadcast(scan_parquet(spark, join_uri(uri, "shards"), _SHARDS_SCHEMA))
    segments = scan_parquet(spark, join_uri(uri, "segments"), _SEGMENTS_SCHEMA).join(
        shards, "shard"
    )
    return segments.mapInArrow(
        decode_batches, "doc_id bigint, start bigint, ids binary"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session already sets it.

    Otherwise, the shuffled text would remain on disk alongside the staged and final files.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _build_staged_segments(
    docs: DataFrame, tokenizer: CorpusTokenizer, end_id: int
) -> DataFrame:
    """Sort and tokenize documents, using Zstandard compression until token counts are known."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    frequent_words = tokenizer.lexicon(
        sample_by_key_hash(texts, "doc_id", _LEXICON_DOCUMENTS)
    )
    # Broadcast the tokenizer so each worker loads it once; a closure would rebuild it per task.
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, frequent_words))
    id_dtype = tokenizer.id_type
    schema = arrow_schema(_STAGED_SEGMENTS_SCHEMA)
    storage_dtype = np.promote_types(id_dtype, np.min_scalar_type(end_id))

    def iter_tokenized_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_tokenizer, lexicon = tokenizer_broadcast.value
        for batch in batches:
            for row_slice in small_slices(batch["text"], VOCABULARY_BYTES):
                ids = worker_tokenizer.tokenize(batch["text"][row_slice], lexicon)
                tokenized = batch[row_slice].append_column("ids", ids)
                yield from (
                    tokenized[chunk_slice]
                    for chunk_slice in small_slices(tokenized["text"])
                )

    @releases_memory
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_in_shard = 0
        for chunk in iter_tokenized_chunks(batches):
            data, offsets = get_bytes_and_offsets(chunk["ids"])
            lengths = np.diff(offsets) // id_dtype.itemsize
            ids = np.insert(
                data.view(id_dtype).astype(storage_dtype), np.cumsum(lengths), end_id
            )
            counts = np.bincount(ids)
            segment = {
                "shard": chunk["shard"][0].as_py(),
                "start_in_shard": start_in_shard,
                "n_ids": len(ids),
                "doc_ids": chunk["doc_id"].to_pylist(),
                "n_tokens": lengths.astype(np.int64) + 1,
                "id_bytes": ids.itemsize,
                "payload": pa.compress(ids, "zstd", asbytes=True),
                "used_ids": np.flatnonzero(counts),
                "counts": counts[counts > 0],
            }
            yield pa.RecordBatch.from_pylist([segment], schema)
            start_in_shard += len(ids)

    sorted_docs = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
        build_segments, _STAGED_SEGMENTS_SCHEMA
    )


def _write_with_shared_codebook(
    staged_segments: DataFrame, uri: str, max_code_bits: int, ids_per_block: int
) -> None:
    """Build a codebook from global token counts, then write it and the re-encoded segments.

    Collects at most one row per vocabulary id to the driver.
    """
    counts_by_id = staged_segments.select(
        inline(arrays_zip("used_ids", "counts"))
    ).groupBy("used_ids")
    used_ids, counts = (
        np.array(sorted(counts_by_id.sum("counts").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    code_lengths = compute_code_lengths(counts, max_code_bits)
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    @releases_memory
    def reencode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_loaded_modules()
        codebook = CanonicalCode(used_ids, code_lengths)
        for segment in iter_rows(batches, "payload"):
            segment |= _encode_segment(
                _decompress_staged_ids(segment), codebook, ids_per_block
            )
            yield pa.RecordBatch.from_pylist([segment], schema)

    code_table = from_rows(
        staged_segments.sparkSession,
        _CODEBOOK_SCHEMA,
        zip(used_ids, code_lengths, strict=True),
    )
    code_table.coalesce(1).write.parquet(join_uri(uri, "code"))
    segments = staged_segments.drop("used_ids", "counts").mapInArrow(
        reencode_batches, _SEGMENTS_SCHEMA
    )
    segments.write.options(**_SEGMENT_OPTIONS).parquet(join_uri(uri, "segments"))


def _decompress_staged_ids(segment: dict) -> np.ndarray:
    data = pa.decompress(
        segment["payload"], segment["n_ids"] * segment["id_bytes"], "zstd"
    )
    return np.frombuffer(data, f"u{segment['id_bytes']}")


def _encode_segment(
    ids: np.ndarray, codebook: CanonicalCode, ids_per_block: int
) -> dict:
    payload, offsets = codebook.encode(ids, ids_per_block)
    return {"block_ids": ids_per_block, "checkpoints": offsets, "payload": payload}


def _decode_segment(segment: dict, codebook: CanonicalCode) -> np.ndarray:
    return codebook.decode(
        *(segment[key] for key in ("payload", "checkpoints", "block_ids", "n_ids"))
    )


def _write_shard_offsets(spark: SparkSession, uri: str) -> None:
    segments = scan_parquet(spark, join_uri(uri, "segments"), _SEGMENTS_SCHEMA)
    shard_sizes = dict(sorted(segments.groupBy("shard").sum("n_ids").collect()))
    offsets = zip(
        shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False
    )
    from_rows(spark, _SHARDS_SCHEMA, offsets).coalesce(1).write.parquet(
        join_uri(uri, "shards")
    )
