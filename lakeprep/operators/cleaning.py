"""Column-level cleaning operators. All rows and any other columns are preserved."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, current_date, isnan, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeprep.functions.dates import parse_date, parse_timestamp_day
from lakeprep.functions.names import column
from lakeprep.functions.numbers import try_convert, parse_whole_part
from lakeprep.operators.columns import parse_data_type, require_field

LOAD_DATE_COLUMN = "f_actual"


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Malformed or overflowing values become null."""
    return _rewrite(
        df,
        types,
        lambda name, col, dtype: try_convert(col, dtype, parse_data_type(types[name])),
    )


def normalize_dates(
    df: DataFrame,
    names: Iterable[str],
    formats: Sequence[str] = (),
    any_timestamp: bool = False,
) -> DataFrame:
    """Convert string, date or timestamp columns to dates, discarding the time component.

    Strings must be year-first or match one of ``formats``; anything else becomes null. Set
    ``any_timestamp`` to also accept partial timestamps, fractional seconds and time zones.
    """

    def to_date(_: str, col: Column, dtype: DataType) -> Column:
        if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
            return col.cast("date")
        text = col.cast("string")
        parsed_date = parse_date(text, formats)
        return (
            coalesce(parsed_date, parse_timestamp_day(text))
            if any_timestamp
            else parsed_date
        )

    return _rewrite(df, names, to_date)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with each column's default. Empty strings are left unchanged."""
    return _rewrite(
        df, defaults, lambda name, col, _: coalesce(col, lit(defaults[name]))
    )


def to_int_with_default(df: DataFrame, name: str, default: int = 0) -> DataFrame:
    """Truncate a column to 32-bit integers, using ``default`` for missing values (null or NaN).

    Malformed or overflowing values become null instead, so invalid input can be distinguished
    from missing input.
    """

    def to_int(_: str, col: Column, dtype: DataType) -> Column:
        truncated = (
            parse_whole_part(col)
            if isinstance(dtype, StringType)
            else col.try_cast("int")
        )
        return when(is_missing(col, dtype), default).otherwise(truncated)

    return _rewrite(df, [name], to_int)


def stamp_load_date(
    df: DataFrame, name: str = LOAD_DATE_COLUMN, as_of: date | None = None
) -> DataFrame:
    """Add a load date column set to ``as_of``, or to the current date in the session time zone."""
    return df.withColumn(name, current_date() if as_of is None else lit(as_of))


def is_missing(col: Column, dtype: DataType) -> Column:
    """Return whether a value is null or, for floating-point columns, NaN."""
    if isinstance(dtype, FloatType | DoubleType):
        return col.isNull() | isnan(col)
    return col.isNull()


def _rewrite(
    df: DataFrame,
    names: Iterable[str],
    transform: Callable[[str, Column, DataType], Column],
) -> DataFrame:
    """Transform the named columns in one projection, preserving column order and name casing."""
    replacements = {}
    for name in names:
        field = require_field(df, name)
        replacements[field.name] = transform(name, column(field.name), field.dataType)
    return df.withColumns(replacements)
