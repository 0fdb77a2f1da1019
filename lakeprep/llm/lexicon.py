"""A hash-indexed cache of tokenized words that tasks can query without a full scan."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

_MAX_INLINE_BYTES = 15
_BYTE_MASKS = (255 * np.tri(16, k=-1, dtype=np.uint8)).view("<u8")
_MAX_PROBES = 4
# Sized so that a chunk's keys fit in the CPU cache.
_WORDS_PER_CHUNK = 2**15


class Lexicon:
    """A linear-probing hash table from words to token ``ids``, keyed by ``compute_word_keys``.

    Words with higher ``levels`` are inserted first. A word with no free slot within
    ``_MAX_PROBES`` probes is not indexed, so looking it up is a cache miss.
    """

    def __init__(self, keys: np.ndarray, ids: pa.BinaryArray, levels: np.ndarray):
        self.ids, self._keys = ids, keys
        self._rows = np.full(2 * len(keys) + _MAX_PROBES, -1, np.int32)
        insertion_order = np.argsort(levels)[::-1]
        for start in range(0, len(keys), _WORDS_PER_CHUNK):
            rows = insertion_order[start : start + _WORDS_PER_CHUNK][::-1]
            for probe in range(_MAX_PROBES):
                slots = self._slots(keys[rows]) + probe
                is_free = self._rows[slots] < 0
                self._rows[slots[is_free]] = rows[is_free]
                rows = rows[self._rows[slots] != rows]

    def find(self, words: pa.Array, padding: int = 0) -> np.ndarray:
        """Return each word's row in ``ids`` (-1 on a miss), ignoring its last ``padding`` bytes."""
        rows = np.full(len(words), -1, np.int32)
        if len(self.ids):
            for start in range(0, len(words), _WORDS_PER_CHUNK):
                chunk = slice(start, start + _WORDS_PER_CHUNK)
                rows[chunk] = self._search(compute_word_keys(words[chunk], padding))
        return rows

    def _search(self, keys: np.ndarray, probe: int = 0) -> np.ndarray:
        rows = self._rows[probe:].take(self._slots(keys))
        key_diff = self._keys.take(rows, axis=0) ^ keys
        collisions = np.flatnonzero(
            ((key_diff[:, 0] | key_diff[:, 1]) != 0) & (rows >= 0)
        )
        is_last = probe + 1 == _MAX_PROBES
        rows[collisions] = (
            -1 if is_last else self._search(keys.take(collisions, axis=0), probe + 1)
        )
        return rows

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return assign_hash_buckets(keys, 2 * len(self._keys))


def assign_hash_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash keys from ``compute_word_keys`` uniformly into the range ``[0, n_buckets)``."""
    hashes = keys[:, 0] * 0x9E3779B97F4A7C15
    hashes = (hashes ^ hashes >> 32 ^ keys[:, 1]) * 0xBF58476D1CE4E5B9
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def compute_word_keys(words: pa.Array, padding: int = 0) -> np.ndarray:
    """Return a key of two 64-bit integers for each word, ignoring its last ``padding`` bytes.

    The key holds the bytes and length of a short word, or a cryptographic digest of a long one.
    """
    data, offsets = get_bytes_and_offsets(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets) - padding
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 1, "V16", padded, strides=(1,))
    keys = windows[starts].view("<u8").reshape(-1, 2) & _BYTE_MASKS.take(
        lengths, axis=0, mode="clip"
    )
    key_bytes = keys.view(np.uint8)
    key_bytes[:, -1] = np.minimum(lengths, _MAX_INLINE_BYTES + 1)
    long_rows = np.flatnonzero(lengths > _MAX_INLINE_BYTES)
    digests = b"".join(
        blake2b(data[start : start + length], digest_size=_MAX_INLINE_BYTES).digest()
        for start, length in zip(
            starts[long_rows].tolist(), lengths[long_rows].tolist(), strict=True
        )
    )
    key_bytes[long_rows, :-1] = np.frombuffer(digests, np.uint8).reshape(
        -1, _MAX_INLINE_BYTES
    )
    return keys


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the bytes of non-null strings, and the strings' offsets into it."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the slices ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
