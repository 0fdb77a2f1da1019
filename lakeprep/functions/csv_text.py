"""Column expressions for parsing RFC 4180 CSV text.

``from_csv`` binds by position to one fixed schema and cannot count fields, so files whose
headers vary are split with regular expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Field values treated as missing (exact match): the empty string and pandas' default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An escaped quote ("") matches as two adjacent quoted segments, and a quote in an unquoted field is
# a literal. All quantifiers are possessive to avoid backtracking and stack overflow on long fields.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_CLOSED_FIELD = r'(?:"[^"]*+")*+(?!")[^,\n]*+'


def is_single_record(text: Column) -> Column:
    """Check that every quoted field is closed and no line break occurs outside quotes."""
    return text.rlike(rf"\A\ufeff?+{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def first_record(body: Column) -> Column:
    """Return a file's first record, or null if it has none."""
    return nullif(regexp_extract(body, _RECORD, 1), lit(""))


def split_records(body: Column) -> Column:
    """Return the records after the header, without the BOM, line terminators or empty lines."""
    return F.slice(regexp_extract_all(body, lit(_RECORD), 1), 2, 2**31 - 2)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match one of the missing-value ``tokens`` with null."""
    return when(~text.isin(*tokens), text)
