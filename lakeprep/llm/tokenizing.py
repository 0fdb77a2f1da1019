"""Token ids of a corpus, with the tokenizer called once per distinct word where that is exact."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer, models, normalizers

from lakeprep.llm.batches import (
    lengths_to_offsets,
    freeze_loaded_modules,
    releases_memory,
    small_slices,
)
from lakeprep.llm.lexicon import (
    Lexicon,
    to_binary_array,
    get_bytes_and_offsets,
    assign_hash_buckets,
    compute_word_keys,
)
from lakeprep.operators.joins import MAX_BROADCAST_BYTES
from lakeprep.storage import stage

# So much text shares one vocabulary.
VOCABULARY_BYTES = 6 * 2**20

_BYTES_PER_CALL = 4096
# A word's key, slots and offset in the lexicon.
_ENTRY_BYTES = 28
# Counted words are shuffled as so many lists per slice of text; a row per word costs far more.
_WORD_BUCKETS = 256
_WORD_COUNTS_SCHEMA = "bucket bigint, words array<string>, counts array<int>"
_WHITESPACE_PROBE_TEXT = " It's  two\tof 12 ,\r\nthe end\x0b.\x0c Né "

# Visible ASCII but for ' and |, and the Latin, Greek and Cyrillic letters that never compose and
# whose lower case is one letter.
_PLAIN_WORD_PATTERN = "^[!-&(-{}~À-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ]+$"
_PLAIN_RANGE = "".join(map(chr, range(0x500)))
_BYTE_TO_UNICODE = dict(
    zip(
        _PLAIN_RANGE.encode(),
        normalizers.ByteLevel().normalize_str(_PLAIN_RANGE),
        strict=True,
    )
)
# These steps of CLIP's tokenizers lower-case a plain word, cut it into runs of letters, runs of
# punctuation and single digits, and spell those in bytes.
_CLIP_PIPELINE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class CorpusTokenizer:
    """Tokenizes the texts of a corpus inside tasks.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library; only the submitting machine
    needs it. A tokenizer that drops white space is applied word by word, and any other to whole
    texts. Either way the ids are those of the whole text, without special tokens or truncation.
    They are passed as the bytes of ``id_type``, the smallest integers that hold the vocabulary.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        whole, words = (
            b"".join(self._encode(pa.array(strings)).to_pylist())
            for strings in ([_WHITESPACE_PROBE_TEXT], _WHITESPACE_PROBE_TEXT.split())
        )
        self._by_word = whole == words
        self._by_piece = _uses_clip_pipeline(self._tokenizer)

    def lexicon(self, texts: DataFrame) -> Lexicon:
        """Tokenize the most frequent words of ``text``, as many as may be broadcast.

        The lexicon only spares tasks from tokenizing these words again; no id depends on it.
        """
        count = releases_memory(partial(_count_words, self._by_word))
        counted = texts.select("text").mapInArrow(count, _WORD_COUNTS_SCHEMA)
        schema = "key binary, level tinyint, ids binary"
        entries = counted.groupBy("bucket").applyInArrow(
            lambda rows: self._entries(rows), schema
        )
        words = stage(entries, "tokenized_words")
        n_bytes = F.sum(octet_length("ids") + _ENTRY_BYTES)
        sizes = dict(
            sorted(words.groupBy("level").agg(n_bytes).collect(), reverse=True)
        )
        totals = zip(sizes, accumulate(sizes.values()), strict=True)
        fitting = [level for level, total in totals if total <= MAX_BROADCAST_BYTES]
        return Lexicon(
            *_collect_lexicon_arrays(words.filter(col("level").isin(fitting)))
        )

    def tokenize(self, texts: pa.Array, lexicon: Lexicon) -> pa.BinaryArray:
        """Return the ids of each non-null text, tokenizing the words that the lexicon lacks."""

        def encode(rare: pa.BinaryArray) -> pa.BinaryArray:
            return self._encode_words(
                pc.binary_slice(rare, 0, -1).cast(pa.string()), lexicon
            )

        # Every word keeps the blank that follows it, so that words are mere views of the texts.
        spaced = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_bounds = get_bytes_and_offsets(spaced)
        cuts = _offsets_after_whitespace(data) if self._by_word else text_bounds
        words = to_binary_array(data, cuts)
        ids = _lookup_or_encode(
            lexicon.ids, lexicon.find(words, padding=1), words, encode
        )
        return _concat_segments(ids, cuts.searchsorted(text_bounds))

    def _encode_words(
        self, words: pa.Array, lexicon: Lexicon | None = None
    ) -> pa.BinaryArray:
        """Tokenize each word. Plain ones are cut in bulk, which the tokenizer does slowly."""
        if not self._by_piece:
            return self._encode(words)
        plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, word_bounds = get_bytes_and_offsets(pc.utf8_lower(words.filter(plain)))
        cuts = _find_pretoken_offsets(data, word_bounds)
        pieces = to_binary_array(data, cuts)
        if lexicon is None:
            ids = self._encode_pieces(pieces)
        else:
            ids = _lookup_or_encode(
                lexicon.ids, lexicon.find(pieces), pieces, self._encode_pieces
            )
        rows = np.where(plain, np.cumsum(plain) - 1, -1)
        return _lookup_or_encode(
            _concat_segments(ids, cuts.searchsorted(word_bounds)),
            rows,
            words,
            self._encode,
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Apply the tokenizer's model to each piece of a plain word."""
        ids, lengths = [np.empty(0, self.id_type)], []
        for rows in small_slices(pieces, _BYTES_PER_CALL):
            few = b" ".join(pieces[rows].to_numpy(zero_copy_only=False))
            few_ids = []
            spelled = (
                few.decode("latin-1")
                .translate(_BYTE_TO_UNICODE)
                .split(_BYTE_TO_UNICODE[0x20])
            )
            for tokens in map(self._tokenizer.model.tokenize, spelled):
                few_ids += [token.id for token in tokens]
                lengths.append(len(tokens))
            ids.append(np.array(few_ids, self.id_type))
        return to_binary_array(np.concatenate(ids), lengths_to_offsets(lengths))

    def _encode(self, words: pa.Array) -> pa.BinaryArray:
        """Tokenize each string on its own, a few at a time, as encodings take much memory."""
        ids = [np.empty(0, self.id_type)]
        lengths = [np.empty(0, np.int64)]
        for rows in small_slices(words, _BYTES_PER_CALL):
            few = words[rows].to_pylist()
            encoding = self._tokenizer.encode(
                few, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(few))
            )
        return to_binary_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _entries(self, bucket: pa.Table) -> pa.Table:
        """Tokenize the words of a bucket. Each doubling of a word's count is one level."""
        counted = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in ("words", "counts")}
        )
        totals = counted.group_by("words", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        words = totals["words"].combine_chunks()
        keys = to_binary_array(
            compute_word_keys(words).ravel(), 2 * np.arange(len(words) + 1)
        )
        levels = np.log2(totals["counts_sum"].to_numpy() + 1).astype(np.int8)
        return pa.table(
            {"key": keys, "level": levels, "ids": self._encode_words(words)}
        )


def _count_words(
    by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count words into buckets. The forms of a word share a bucket, as they share most pieces."""
    freeze_loaded_modules()
    for batch in batches:
        for rows in small_slices(batch["text"], VOCABULARY_BYTES):
            texts = batch["text"][rows]
            words = pc.ascii_split_whitespace(texts).flatten() if by_word else texts
            words, counts = words.value_counts().flatten()
            stems = pc.ascii_lower(pc.ascii_trim(words, punctuation))
            buckets = assign_hash_buckets(compute_word_keys(stems), _WORD_BUCKETS)
            order = np.argsort(buckets)
            sizes = np.bincount(buckets)
            bounds = lengths_to_offsets(sizes[sizes > 0])
            lists = {
                "bucket": np.flatnonzero(sizes),
                "words": pa.ListArray.from_arrays(bounds, words.take(order)),
                "counts": pa.ListArray.from_arrays(
                    bounds, counts.take(order).cast(pa.int32())
                ),
            }
            yield pa.record_batch(lists)


def _collect_lexicon_arrays(
    entries: DataFrame,
) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """Return the keys, ids and levels of a lexicon, each in one piece of memory."""
    table = entries.toArrow()
    keys = np.frombuffer(
        b"".join(get_bytes_and_offsets(part)[0] for part in table["key"].chunks), "<u8"
    )
    return keys.reshape(-1, 2), table["ids"].combine_chunks(), table["level"].to_numpy()


def _uses_clip_pipeline(tokenizer: Tokenizer) -> bool:
    """Tell whether plain words reach the model by CLIP's steps, with no added token inside them."""
    steps = Tokenizer(models.BPE())
    steps.normalizer, steps.pre_tokenizer = (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    settings = json.loads(steps.to_str())
    return all(
        settings[name] == step for name, step in _CLIP_PIPELINE_CONFIG.items()
    ) and not any(
        re.match(_PLAIN_WORD_PATTERN, tokenizer.normalizer.normalize_str(added.content))
        for added in tokenizer.get_added_tokens_decoder().values()
    )


def _offsets_after_whitespace(data: np.ndarray) -> np.ndarray:
    """Return 0 and the position after each byte of ASCII white space."""
    blank = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    return np.flatnonzero(np.concatenate([[True], blank])).astype(np.int32)


def _find_pretoken_offsets(data: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Cut plain lower-case words into runs of letters, runs of punctuation and single digits."""
    letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    digit = (data >= ord("0")) & (data <= ord("9"))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (letter[:-1] != letter[1:]) | digit[:-1] | digit[1:]
    is_cut[word_bounds] = True
    return np.flatnonzero(is_cut)


def _lookup_or_encode(
    known: pa.BinaryArray,
    rows: np.ndarray,
    words: pa.Array,
    encode: Callable[[pa.Array], pa.BinaryArray],
) -> pa.BinaryArray:
    """Return each word's row of ``known``. Words whose row is -1 are encoded, each once."""
    missing = np.flatnonzero(rows < 0)
    distinct = words.take(missing).dictionary_encode()
    rows = rows.copy()
    if len(rows) < len(known) // 10:
        # Picking a few rows costs less than copying them all.
        known = known.take(rows.clip(0))
        rows = np.arange(len(rows))
    rows[missing] = distinct.indices.to_numpy() + len(known)
    return pa.concat_arrays([known, encode(distinct.dictionary)]).take(rows)


def _concat_segments(ids: pa.BinaryArray, bounds: np.ndarray) -> pa.BinaryArray:
    """Join each run ``ids[bounds[i]:bounds[i + 1]]`` into one value."""
    data, offsets = get_bytes_and_offsets(ids)
    return to_binary_array(data, offsets[bounds])
