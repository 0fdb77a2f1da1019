"""Date parsing and timezone-independent timestamp arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    try_to_date,
    when,
    year,
)

DAY_FIRST = "d/M/yyyy"

# Validate the format first, because Spark's cast also accepts a bare year or trailing text.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_YEAR_FIRST_PATTERN = rf"\A *{_YEAR_PATTERN}-\d\d?-\d\d?(?:[ T]{_TIME_PATTERN})? *\z"
_DAY_FIRST_PATTERN = rf"\A *(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) *\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_LENIENT_TIME_PATTERN = r"\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)?"
_TIMESTAMP_PATTERN = (
    rf"\A *{_YEAR_PATTERN}(?:-\d\d?(?:-\d\d?(?:[ T]{_LENIENT_TIME_PATTERN})?)?)? *\z"
)
_ZONE_OFFSET_PATTERN = r"([+-]\d\d:\d\d) *\z"


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-M-d``, with an optional ``HH:mm:ss`` after a space or ``T``.

    ``formats`` are fallback Spark datetime patterns, tried in order. Surrounding spaces are
    ignored. Returns null for unparseable strings and invalid dates.
    """
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("date"))
    return coalesce(year_first, *(_parse_pattern(text, pattern) for pattern in formats))


def _parse_pattern(text: Column, pattern: str) -> Column:
    if pattern != DAY_FIRST:
        return try_to_date(trim(text), pattern)
    # Reordering is faster than the pattern parser, which throws internally on every mismatch.
    reordered = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_PATTERN), reordered.try_cast("date"))


def parse_timestamp_day(text: Column) -> Column:
    """Parse the date from a full or partial year-first timestamp, ignoring surrounding spaces.

    Seconds may be followed by a fraction and a time zone (``Z`` or an offset). Only timestamps with
    a time zone are converted to UTC. A bare year or year-month resolves to its first day.
    """
    offset = nullif(regexp_extract(text, _ZONE_OFFSET_PATTERN, 1), lit(""))
    offset_interval = coalesce(offset, lit("00:00")).try_cast("interval hour to minute")
    parsed_date = (text.try_cast("timestamp_ntz") - offset_interval).cast("date")
    return when(text.rlike(_TIMESTAMP_PATTERN), parsed_date)


def parse_iso_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date with no surrounding spaces; return null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_year_month(date: Column) -> Column:
    """Return the calendar month as the integer ``yyyyMM``."""
    return year(date) * 100 + month(date)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would apply the session's zone."""
    parts = (year(timestamp), month(timestamp), day(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds, with their fraction, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(19,6)").cast("double")
