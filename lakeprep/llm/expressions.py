"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    zeroifnull,
)

# In Spark regexes, whitespace is the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return an array of the leftmost non-overlapping matches of a pattern."""
    return regexp_extract_all(text, lit(pattern), lit(0))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of a pattern."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark otherwise re-evaluates an expression inside a higher-order function's lambda for every
    array element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the cumulative sums of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def prefix_scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return let(numbers.cast("array<bigint>"), prefix_scan)
