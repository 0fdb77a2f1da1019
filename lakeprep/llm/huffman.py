"""Length-limited canonical Huffman coding, vectorized over arrays of ids."""

import numpy as np

_MAX_TABLE_BITS = 24
# Sized so that a chunk's intermediate arrays fit in the CPU cache.
_IDS_PER_CHUNK = 2**14


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from counts, using package-merge."""
    n = len(counts)
    if not 1 <= max_bits <= _MAX_TABLE_BITS or n > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {_MAX_TABLE_BITS} and allow {n} codes"
        )
    if n < 2:
        return np.ones(n, np.int64)
    rarest_first = np.argsort(counts, kind="stable")
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        items = np.concatenate([counts[rarest_first], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_selected].sum()
        lengths[rarest_first[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical prefix code built from code lengths, with codes ordered by length, then by id.

    A payload holds the concatenated codes, most significant bit first, padded to whole 32-bit
    words. Checkpoints are the bit offsets of every ``block_ids``-th code. Decoding can start at
    any checkpoint.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self._table_bits = int(lengths.max(initial=1))
        entry_counts = 1 << (self._table_bits - lengths)
        self._table_ids = np.repeat(ids.astype("<u4"), entry_counts)
        self._table_lengths = np.repeat(lengths.astype(np.uint8), entry_counts)
        self._lengths = np.zeros(ids.max(initial=0) + 2, np.uint8)
        self._lengths[ids] = lengths
        table_offsets = (np.cumsum(entry_counts) - entry_counts).astype(np.uint64)
        self._left_aligned = np.zeros(len(self._lengths), np.uint64)
        self._left_aligned[ids] = table_offsets << (64 - self._table_bits)

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids and return the payload and its checkpoints."""
        words = np.zeros(len(ids) + 1, np.uint32)
        checkpoints = []
        n_bits = 0
        for start in range(0, len(ids), _IDS_PER_CHUNK):
            chunk = ids[start : start + _IDS_PER_CHUNK].astype(np.int64)
            lengths = self._lengths.take(chunk, mode="clip")
            if not lengths.all():
                raise ValueError(
                    "An id has no code; did the input change after it was counted?"
                )
            offsets = np.concatenate([[n_bits], lengths[:-1]]).cumsum()
            shifts = offsets.astype(np.uint8) & 31
            last_in_word = np.flatnonzero(
                np.concatenate([shifts[1:] < shifts[:-1], [True]])
            )
            # Codes that start in the same word have disjoint bits, so summing concatenates them.
            prefix_sums = (
                (self._left_aligned.take(chunk) >> shifts).cumsum().take(last_in_word)
            )
            word_pairs = np.diff(prefix_sums, prepend=np.uint64(0))
            first_word = offsets[0] >> 5
            last_word = offsets[-1] >> 5
            words[first_word : last_word + 1] |= (word_pairs >> 32).astype(np.uint32)
            words[first_word + 1 : last_word + 2] |= word_pairs.astype(np.uint32)
            checkpoints.append(offsets[-start % block_ids :: block_ids].copy())
            n_bits = offsets[-1] + lengths[-1]
        return words[: last_word + 2].astype(">u4").tobytes(), np.concatenate(
            checkpoints
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_ids: int, n_ids: int
    ) -> np.ndarray:
        """Decode the first ``n_ids`` ids of the blocks that start at ``checkpoints``.

        Decoding is vectorized across blocks and takes one table lookup per id.
        """
        padded = payload + bytes(4 * block_ids + 8)
        windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        # Windows are byte-aligned, so up to seven leading bits may already be consumed.
        ids_per_window = (64 - 7) // self._table_bits
        offsets = np.array(checkpoints, np.uint64)
        ids = np.empty((block_ids, len(offsets)), "<u4")
        for i, output_row in enumerate(ids[:n_ids]):
            if i % ids_per_window == 0:
                bit_buffers = windows[(offsets >> 3).view(np.int64)] << (offsets & 7)
            table_indices = (bit_buffers >> (64 - self._table_bits)).view(np.int64)
            self._table_ids.take(table_indices, out=output_row, mode="wrap")
            lengths = self._table_lengths.take(table_indices, mode="wrap").astype(
                np.uint64
            )
            bit_buffers <<= lengths
            offsets += lengths
        return ids.T.ravel()[:n_ids]
