"""Fuzzy string matching against a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)

from lakeprep.functions.names import column


def fuzzy_match_nearest(
    queries: DataFrame,
    lookup: DataFrame,
    text_col: str,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Join each distinct query to its closest lookup row by ``text_col``, adding ``edit_distance``.

    Both inputs must contain ``text_col`` and ``blocking_keys``, and the blocking keys must match
    exactly. The remaining lookup columns are appended and break ties in ascending order. They are
    null if there is no match within ``max_distance`` edits.

    The search is exact without a cross join: if a string is split into ``max_distance + 1``
    segments, at least one is unchanged by the edits, so an equi-join on segments finds every
    candidate (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    payload_cols = [
        name for name in lookup.columns if name not in (text_col, *blocking_keys)
    ]
    n_segments = max_distance + 1
    segment_index = lookup.select(
        *map(column, blocking_keys),
        column(text_col).alias("_text"),
        struct(*map(column, payload_cols)).alias("_entry"),
        length(column(text_col)).alias("_length"),
        explode(lit(list(range(n_segments)))).alias("_index"),
    ).withColumn("_piece", _extract_segment(col("_text"), n_segments, lit(0)))
    query_segments = (
        queries.select("*", inline(_segment_alignments(max_distance)))
        .withColumn("_length", length(column(text_col)) - col("_growth"))
        .withColumn(
            "_piece", _extract_segment(column(text_col), n_segments, col("_shift"))
        )
    )
    distance = col("edit_distance")
    best_match = F.min(when(distance <= max_distance, struct(distance, "_entry")))
    return (
        query_segments.join(
            segment_index, [*blocking_keys, "_length", "_index", "_piece"], "left"
        )
        .withColumn("edit_distance", levenshtein(column(text_col), "_text"))
        .groupBy(*map(column, queries.columns))
        .agg(best_match.alias("_nearest"))
        .select(
            *map(column, queries.columns), "_nearest._entry.*", "_nearest.edit_distance"
        )
    )


def _segment_alignments(max_distance: int) -> Column:
    """List candidate segment offsets in a query that is ``_growth`` longer than the lookup string.

    For segment ``i``, it is enough to allow at most ``i`` edits before it and the rest after it.
    """
    alignments = [
        struct(
            lit(index).alias("_index"),
            lit(prefix_delta).alias("_shift"),
            lit(prefix_delta + suffix_delta).alias("_growth"),
        )
        for index in range(max_distance + 1)
        for prefix_delta in range(-index, index + 1)
        for suffix_delta in range(index - max_distance, max_distance - index + 1)
    ]
    return array(*alignments)


def _extract_segment(text: Column, n_segments: int, shift: Column) -> Column:
    start = floor(col("_index") * col("_length") / n_segments).cast("int")
    end = floor((col("_index") + 1) * col("_length") / n_segments).cast("int")
    return substring(text, start + shift + 1, end - start)
