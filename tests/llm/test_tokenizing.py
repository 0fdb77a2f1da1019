"""Tests that tokenization fast paths preserve token IDs. All words are synthetic."""

import json
import random
import re
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeprep.llm.huffman import CanonicalCode, compute_code_lengths
from lakeprep.llm.lexicon import Lexicon, compute_word_keys
from lakeprep.llm.token_files import (
    _SHUFFLE_CLEANUP_KEY,
    read_token_files,
    write_token_files,
)
from lakeprep.llm.tokenizing import _PLAIN_WORD_PATTERN, CorpusTokenizer
from tests.llm.corpus import make_documents
from tests.llm.test_token_files import tokenizer_file


def make_lexicon(words, ids):
    keys = compute_word_keys(pa.array(words, pa.string()))
    return Lexicon(keys, pa.array(ids, pa.binary()), np.ones(len(words)))


def assert_library_ids(path, texts, lexicon_words=(), tokenizer=None):
    tokenizer, reference = tokenizer or CorpusTokenizer(path), Tokenizer.from_file(
        str(path)
    )

    def encode_reference(strings):
        encodings = (
            reference.encode(string, add_special_tokens=False) for string in strings
        )
        return [
            np.array(encoding.ids, tokenizer.id_type).tobytes()
            for encoding in encodings
        ]

    lexicon = make_lexicon(lexicon_words, encode_reference(lexicon_words))
    sliced = pa.array(["before", *texts])[1:]
    assert tokenizer.tokenize(sliced, lexicon).to_pylist() == encode_reference(texts)


def test_rare_word_variants_share_one_model_call():
    tokenizer = CorpusTokenizer(tokenizer_file())
    spy = tokenizer._tokenizer = Mock(wraps=tokenizer._tokenizer)
    texts = ["Zörbeau zörbeau, ZÖRBEAU. Listed,", "zörbeau7 listed"]
    assert_library_ids(tokenizer_file(), texts, ["listed"], tokenizer)
    assert spy.encode.call_count == 0
    assert spy.model.tokenize.call_count == len(["zörbeau", ",", ".", "7"])


def test_plain_character_tokenization_matches_reference():
    plain_chars = [
        c for c in map(chr, range(0x3000)) if re.fullmatch(_PLAIN_WORD_PATTERN, c)
    ]
    assert_library_ids(
        tokenizer_file(), [f"{c} a{c} {c}{c}b 1{c}2 .{c}, É{c}" for c in plain_chars]
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_text_tokenization_matches_reference(name):
    rng = random.Random(0)
    fragments = [
        *"aZé9_.<|'ßΣςİЙ×²”中😀́ \x00\x1c\t\n\r",
        *" " * 8,
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    lexicon_words = sorted({*texts[:50], *" ".join(texts[:500]).split(" ")})
    for batch in (texts, texts[495:505]):
        assert_library_ids(tokenizer_file(name), batch, lexicon_words)


@pytest.mark.parametrize("change", ["keeps case", "adds a plain token", "has wide ids"])
def test_respects_modified_tokenizer_config(tmp_path, change):
    config = json.loads(Path(tokenizer_file()).read_bytes())
    if change == "keeps case":
        config["normalizer"]["normalizers"].pop()
    elif change == "adds a plain token":
        added_tokens = config["added_tokens"]
        added_tokens.append(added_tokens[0] | {"id": 49408, "content": "<s>"})
    else:
        config["model"]["vocab"]["the</w>"] = 70_000
    (tmp_path / "changed.json").write_text(json.dumps(config))
    assert_library_ids(tmp_path / "changed.json", ["The<s>End of the", ""], ["of"])


def test_lexicon_lookup_has_no_false_matches():
    words = [f"{'x' * (i % 20)}{i}" for i in range(50_000)]
    lexicon = make_lexicon(words, [b""] * len(words))
    rows = lexicon.find(pa.array(words))
    hits = np.flatnonzero(rows >= 0)
    assert len(hits) > 0.95 * len(words) and rows[hits].tolist() == hits.tolist()
    unknown_words = [word + suffix for word in words for suffix in ("\x00", "x")]
    assert set(lexicon.find(pa.array(["", *unknown_words]))) == {-1}


@pytest.mark.parametrize("max_bits", [5, 19, 24])
def test_long_sequence_of_long_codes_round_trips(max_bits):
    code = CanonicalCode(
        np.arange(30), compute_code_lengths(2 ** np.arange(30), max_bits)
    )
    ids = np.random.default_rng(0).integers(30, size=40_000)
    assert code.decode(*code.encode(ids, 100), 100, len(ids)).tolist() == ids.tolist()


def test_preserves_out_of_vocabulary_eos_id_and_restores_spark_conf(spark, tmp_path):
    uri = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, [(1, "")]), uri, tokenizer_file(), end_id=70_000
    )
    assert read_token_files(spark, uri).first().ids == (70_000).to_bytes(4, "little")
    assert spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
