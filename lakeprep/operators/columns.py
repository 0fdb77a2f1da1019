"""Schema operators for renaming, selecting and casting columns.

Column names are treated literally, so they may contain dots and spaces.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct
from pyspark.sql.types import DataType, StructField, StructType

from lakeprep.functions.names import column, normalize_name
from lakeprep.functions.numbers import try_convert


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and uppercase column names, replacing each inner space with an underscore.

    Raises ``ValueError`` if the normalized names collide, rather than failing later at write time.
    """
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide once normalized: {duplicates}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(column, names))


def filter_equals(df: DataFrame, name: str, value: object) -> DataFrame:
    """Filter to rows where the column equals ``value`` exactly. Nulls never match."""
    return df.filter(column(name) == lit(value))


def apply_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Conform a DataFrame to the target schema without dropping rows.

    Columns are matched by name, ignoring case and position. Extra columns are dropped; missing
    columns and values that cannot be cast to the target type become null.
    """
    return df.select(
        *(
            _cast_to_field(df, field).alias(field.name)
            for field in parse_data_type(schema)
        )
    )


def cast_failure_counts(df: DataFrame, schema: StructType | str) -> list[Column]:
    """Return one aggregate per column that counts the values :func:`apply_schema` cannot cast."""
    return [
        count_if(
            column(source.name).isNotNull() & _cast_to_field(df, field).isNull()
        ).alias(field.name)
        for field in parse_data_type(schema)
        if (source := find_field(df, field.name))
    ]


def _cast_to_field(df: DataFrame, field: StructField) -> Column:
    source = find_field(df, field.name)
    if source is None:
        return lit(None).cast(field.dataType)
    return try_convert(column(source.name), source.dataType, field.dataType)


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns used by downstream filters, evaluating them only once per row.

    Predicate pushdown inlines a ``withColumn`` expression into every filter that references it.
    Emitting the columns from a generator prevents this.
    """
    computed_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(computed_struct)))


def find_field(df: DataFrame, name: str) -> StructField | None:
    """Find a schema field by case-insensitive name. Raises ``ValueError`` if it is ambiguous."""
    matches = [field for field in df.schema if field.name.lower() == name.lower()]
    if len(matches) > 1:
        raise ValueError(
            f"Column {name!r} is ambiguous: {[field.name for field in matches]}"
        )
    return matches[0] if matches else None


def require_field(df: DataFrame, name: str) -> StructField:
    """Like :func:`find_field`, but raises ``ValueError`` if the column is missing."""
    field = find_field(df, name)
    if field is None:
        raise ValueError(f"Column {name!r} is missing from {df.columns}")
    return field


def parse_data_type(dtype: DataType | str) -> DataType:
    """Parse a DDL string into a type or schema. ``DataType`` instances are returned unchanged."""
    return DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
