"""Operators for profiling and previewing DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from lakeprep.functions.names import column
from lakeprep.operators.cleaning import is_missing


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one pass: position, name, type, non-null count and row count.

    NaN counts as missing; empty strings and structs of nulls do not.
    """
    missing_counts = [
        count_if(is_missing(column(field.name), field.dataType)) for field in df.schema
    ]
    counts = df.agg(count("*").alias("n_rows"), array(*missing_counts).alias("missing"))
    types = [field.dataType.simpleString().lower() for field in df.schema]
    index = col("index")
    return counts.select(
        "n_rows", posexplode("missing").alias("index", "n_missing")
    ).select(
        (index + 1).alias("position"),
        lit(df.columns)[index].alias("column_name"),
        lit(types)[index].alias("data_type"),
        (col("n_rows") - col("n_missing")).alias("n_non_null"),
        "n_rows",
    )


def preview(
    df: DataFrame,
    n: int = 10,
    order_by: Column | str | list[Column | str] | None = None,
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` or, if unset, any ``n`` without a full scan."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n)
