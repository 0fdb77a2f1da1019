"""Helpers for processing Arrow record batches in Python workers."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as an array of Python strings, indexed by ``codes``."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert Spark DDL to an Arrow schema for use in tasks, which have no session to parse it."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    Spark's default allows 10,000 rows or 64 MB, which each task copies several times off-heap.
    The setting is not restored, as Spark reads it only at execution time. It does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch-processing function to release freed memory to the OS when it finishes.

    Spark reuses Python workers across tasks, and the Arrow and NumPy allocators retain freed memory.
    A worker would otherwise stay at peak memory through later stages, even those without Python.
    During the task both use the system allocator, so that each can reuse memory the other freed.
    """

    @wraps(task)
    def wrapper(*args) -> Iterator:
        original_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from task(*args)
        finally:
            pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(ctypes.c_size_t(0))

    return wrapper


@cache
def freeze_loaded_modules() -> None:
    """Exclude all currently loaded objects from garbage collection, once per worker.

    Spark runs the garbage collector after every task, and scanning Arrow and pandas objects can cost
    as much as a short task. Call this at the start of a task whose closure holds no large objects.
    """
    gc.freeze()


def small_slices(texts: pa.Array, n_bytes: int = 2 * 2**20) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``n_bytes`` to limit memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // n_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_rows(batches: Iterable[pa.RecordBatch], largest_column: str) -> Iterator[dict]:
    """Yield rows as dicts, converting only one small slice to Python objects at a time."""
    for batch in batches:
        for row_slice in small_slices(batch[largest_column]):
            yield from batch[row_slice].to_pylist()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace, encoded so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - empty_idx.searchsorted(offsets),
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
