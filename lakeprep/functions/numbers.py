"""Numeric parsing. Malformed or out-of-range values return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

# Validate the format, because Spark's casts also accept 'NaN', 'Infinity', '1d' and hexadecimal.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
_BARE_FRACTION_PATTERN = r"\A *[+-]?\.\d+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_number(text: Column) -> Column:
    """Check for a number with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double. Decimal commas are not supported: ``'3,45'`` returns null."""
    return when(is_number(text), finite_or_null(text.try_cast("double")))


def parse_whole_part(text: Column) -> Column:
    """Truncate a decimal string with no exponent to a 32-bit integer: ``'12.7'`` returns 12."""
    int_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_DECIMAL_PATTERN), int_part).when(
        text.rlike(_BARE_FRACTION_PATTERN), 0
    )


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value from ``source_type`` to ``target_type``, returning null if the cast fails."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_integer(value).try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DoubleType):
        return parse_double(value)
    return value.try_cast(target_type)


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def fits_int32(value: Column) -> Column:
    """Check that a number is within the 32-bit integer range."""
    return value.between(-(2**31), 2**31 - 1)


def sum_positive(amount: Column) -> Column:
    """Sum the finite, positive amounts in a group, returning 0 if there are none."""
    return F.sum(when(is_finite(amount) & (amount > 0), amount).otherwise(0.0))
