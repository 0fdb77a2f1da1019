"""Column helpers for text spans, stored as arrays of ``(kind, start, end)`` structs.

Offsets are zero-based code point indices, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    concat_ws,
    exists,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lakeprep.llm.expressions import find_all, let, cumulative_sums

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_regex_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return spans for the leftmost non-overlapping ``pattern`` matches that satisfy ``predicate``.

    Spark does not expose the offsets of all matches, so they are computed as a cumulative sum of
    match and gap lengths. The pattern must not match the empty string.
    """

    def build_span(match: Column, end: Column) -> Column:
        return when(predicate(match), struct(lit(kind), end - length(match), end))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = array_compact(
            zip_with(matches, cumulative_sums(deltas), build_span)
        ).cast(SPANS_TYPE)
        return when(exists(matches, lambda match: predicate(match)), spans).otherwise(
            array()
        )

    return let(find_all(text, pattern), locate_matches)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
