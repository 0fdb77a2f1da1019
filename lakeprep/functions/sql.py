"""DuckDB equivalents of the parsing rules, used by the reference SQL in tests."""

from lakeprep.functions.csv_text import MISSING_TOKENS

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def year_first_date_sql(text: str) -> str:
    """Return SQL that parses ``yyyy-M-d`` with an optional time."""
    pattern = r"\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    parsed = f"try_strptime(regexp_extract({text}, '[0-9-]+'), '%Y-%m-%d')::DATE"
    return f"CASE WHEN {_full_match_sql(text, pattern)} AND year({parsed}) > 0 THEN {parsed} END"


def date_sql(text: str) -> str:
    """Return SQL that parses a year-first or day-first date."""
    parsed = f"try_strptime(trim({text}, ' '), '%d/%m/%Y')::DATE"
    is_day_first = _full_match_sql(text, r"\d\d?/\d\d?/\d{4}")
    return f"if({is_day_first} AND year({parsed}) > 0, {parsed}, {year_first_date_sql(text)})"


def iso_date_sql(text: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date."""
    is_iso_date = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d')"
    return f"CASE WHEN {is_iso_date} THEN {year_first_date_sql(text)} END"


def integer_sql(text: str) -> str:
    """Return SQL that parses a 64-bit integer."""
    is_integer = _full_match_sql(text, r"[+-]?\d+")
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS BIGINT) END"


def double_sql(text: str) -> str:
    """Return SQL that parses a finite double."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {_full_match_sql(text, NUMBER_PATTERN)} AND isfinite({value}) THEN {value} END"


def whole_part_sql(text: str) -> str:
    """Return SQL that truncates a decimal string with no exponent to a 32-bit integer."""
    is_decimal = _full_match_sql(text, r"[+-]?(\d+\.?\d*|\.\d+)")
    int_part = rf"regexp_replace({text}, '^ *([+-]?)(\d*).*', '\10\2')"
    return f"CASE WHEN {is_decimal} THEN try_cast({int_part} AS INTEGER) END"


def null_if_missing_sql(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def normalize_text_sql(text: str) -> str:
    """Return SQL that uppercases text and strips accents and extra spaces."""
    return f"trim(regexp_replace(upper(strip_accents({text})), ' +', ' ', 'g'), ' ')"


def positive_sum_sql(amount: str) -> str:
    """Return SQL that sums the finite, positive amounts."""
    return f"coalesce(sum({amount}) FILTER (isfinite({amount}) AND {amount} > 0), 0)"


def _full_match_sql(text: str, pattern: str) -> str:
    return f"regexp_full_match({text}, ' *{pattern} *')"
