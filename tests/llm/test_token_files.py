import os
import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeprep.llm.huffman import CanonicalCode, compute_code_lengths
from lakeprep.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME, huffman_token_ids
from lakeprep.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, read_rows


def tokenizer_file(name=TOKENIZER_FILENAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_tokenize(rows, name=TOKENIZER_FILENAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_total_bits = (candidates[(2.0**-candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min_total_bits


def test_codes_are_canonical():
    code = CanonicalCode(np.array([9, 4, 7, 5]), np.array([1, 3, 3, 2]))
    payload, checkpoints = code.encode(np.array([9, 5, 4, 7]), block_ids=2)
    assert payload[:2] == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("n_ids", [1, 7, 8, 5000])
def test_blocks_decode_independently(n_ids):
    ids = np.random.default_rng(0).zipf(1.3, n_ids) % 70_000
    unique_ids, counts = np.unique(ids, return_counts=True)
    code = CanonicalCode(unique_ids, compute_code_lengths(counts, max_bits=11))
    payload, checkpoints = code.encode(ids, block_ids=8)
    assert code.decode(payload, checkpoints, 8, n_ids).tolist() == ids.tolist()
    for checkpoint, block in zip(
        checkpoints, np.split(ids, range(8, n_ids, 8)), strict=True
    ):
        assert (
            code.decode(payload, [checkpoint], 8, len(block)).tolist() == block.tolist()
        )


def test_raises_on_insufficient_max_bits_or_unknown_id():
    with pytest.raises(ValueError, match="allow 5 codes"):
        compute_code_lengths(np.ones(5, int), max_bits=2)
    with pytest.raises(ValueError, match="no code"):
        CanonicalCode(np.array([1]), np.array([1])).encode(np.array([99]), 8)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("lakeprep.llm.token_files._LEXICON_DOCUMENTS", 4)
    long_text = " ".join(random_words(random.Random(0), 60_000))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, "It's <|endoftext|>a ́b,  OK\n"], start=-3
        )
    ]
    rows += [(None, "no id"), (2**62, "tie b"), (2**62, "tie a"), (2**62, "tie a")]
    uri = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, reversed(rows)), uri, tokenizer_file(name), EOS_TOKEN_ID
    )
    assert_rows(read_token_files(spark, uri), reference_tokenize(rows, name))


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(),
        EOS_TOKEN_ID,
    )
    assert_rows(read_token_files(spark, str(tmp_path / "tokens")), [])


def test_shards_share_huffman_code_built_from_global_counts(
    spark, data_dir, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = list(
        reference_tokenize(read_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert_rows(
        huffman_token_ids(spark, data_dir, uri=str(tmp_path / "tokens")),
        [
            (doc_id, start, len(ids) // 4, zlib.crc32(ids))
            for doc_id, start, ids in expected
        ],
    )
    assert len(pq.read_table(tmp_path / "tokens" / "shards")) == 8
    all_ids = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4")
    counts = np.unique(all_ids, return_counts=True)[1]
    n_bits = pq.read_table(tmp_path / "tokens" / "code")["n_bits"].to_numpy()
    assert n_bits.tolist() == compute_code_lengths(counts, 18).tolist()
    assert n_bits @ counts < 1.01 * -(counts @ np.log2(counts / counts.sum()))
