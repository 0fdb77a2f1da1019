"""Word shingling and b-bit MinHash signatures."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lakeprep.llm.batches import lengths_to_offsets, small_slices, split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, bands array<bigint>, signature binary"
)
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class BBitMinHash:
    """Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

    A text is represented as a set of shingles: 64-bit hashes of ``shingle_words`` consecutive
    words, with ASCII letters lowercased. A shorter text is a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their sets is at least ``threshold``. A signature keeps
    the low ``bits`` of ``n_hashes`` MinHash values. The LSH bands and the cutoff for estimated
    similarity are derived so that each misses a pair exactly at the threshold with probability at
    most ``miss_probability``. More similar pairs are far less likely to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 320
    bits: int = 2
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.n_hashes % 64:
            raise ValueError(
                "threshold must be in (0, 1], and n_hashes a multiple of 64"
            )

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) that satisfies ``miss_probability``."""
        for rows in range(self.n_hashes, 0, -1):
            for bands in range(1, self.n_hashes // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_probability:
                    return bands, rows
        raise ValueError("Too few hashes for this threshold and miss probability")

    @cached_property
    def min_estimate(self) -> float:
        """The estimate cutoff that misses a pair at the threshold with at most ``miss_probability``."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        binomial_pmf = np.polynomial.polynomial.polypow(
            [1 - match_prob, match_prob], self.n_hashes
        )
        return self._corrected(
            np.cumsum(binomial_pmf).searchsorted(self.miss_probability)
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingles of each non-null text."""
        multipliers = _mix64(np.arange(1, self.shingle_words + 1, dtype=np.uint64)) | 1
        for chunk in small_slices(texts):
            words = split_words(texts[chunk])
            lowercased = (word.encode().lower() for word in words.spellings())
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64)[
                words.codes
            ]
            for start, end in pairwise(words.bounds.tolist()):
                if start == end:
                    yield hashes[:0]
                    continue
                shingles = np.sort(
                    np.convolve(hashes[start:end], multipliers[: end - start], "valid")
                )
                yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def sketch(self, shingles: np.ndarray) -> dict:
        """Return a shingle set's size, digest, LSH band keys and packed signature."""
        if not len(shingles):
            return {"n_shingles": 0}
        keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
            permuted = keys[start : start + _SHINGLES_PER_CHUNK] * self._permutations
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # A product's low bits are correlated across permutations; rehashing makes them independent.
        min_hashes = _mix64(self._permutations.astype(np.uint64) << 32 | min_hashes)
        banded = min_hashes[: math.prod(self.band_shape)].reshape(self.band_shape)
        bit_planes = min_hashes >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        return {
            "n_shingles": len(shingles),
            "set_digest": xxhash.xxh3_128_digest(shingles),
            "bands": banded.sum(axis=1).view(np.int64),
            "signature": np.packbits(bit_planes.astype(bool)).tobytes(),
        }

    def estimator(self, signatures: list[bytes]) -> Callable[[int], np.ndarray]:
        """Return a function that estimates one signature's similarity to all, by Hamming distance."""
        bit_planes = np.frombuffer(b"".join(signatures), np.uint64)
        bit_planes = (
            bit_planes.reshape(len(signatures), self.bits, -1).transpose(1, 2, 0).copy()
        )

        def estimate_similarities(i: int) -> np.ndarray:
            mismatches = np.bitwise_or.reduce(bit_planes ^ bit_planes[:, :, i, None])
            return self._corrected(
                self.n_hashes - np.bitwise_count(mismatches).sum(axis=0)
            )

        return estimate_similarities

    def match_signatures(self, signatures: list[bytes]) -> Callable[[int], np.ndarray]:
        """Return a matcher that flags near-duplicate candidates by their signatures."""
        estimate_similarities = self.estimator(signatures)
        return lambda i: estimate_similarities(i) >= self.min_estimate

    def match_texts(self, texts: list[str]) -> Callable[[int], np.ndarray]:
        """Return an exact Jaccard matcher on full shingle sets. Every text must contain a word."""
        shingle_sets = list(self.shingle_sets(pa.array(texts, pa.large_string())))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        threshold = Fraction(self.threshold).limit_denominator()
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def get_match_mask(i: int) -> np.ndarray:
            in_query = np.zeros(len(unique_shingles), bool)
            in_query[codes[offsets[i] : offsets[i + 1]]] = True
            n_common = np.add.reduceat(in_query[codes], offsets[:-1], dtype=np.int64)
            return (
                n_common * threshold.denominator
                >= (sizes + sizes[i] - n_common) * threshold.numerator
            )

        return get_match_mask

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        return _mix64(~np.arange(self.n_hashes, dtype=np.uint64)).astype(np.uint32) | 1

    def _corrected(self, n_matches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity, correcting for chance collisions in the low bits."""
        collision_prob = 1 / 2**self.bits
        return (n_matches / self.n_hashes - collision_prob) / (1 - collision_prob)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
