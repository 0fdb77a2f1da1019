"""Read and parse landed CSV downloads, each with its own header.

A download is an HTTP response keyed by ``file_id``. Parsing does not require a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from lakeprep.functions.csv_text import (
    first_record,
    null_if_missing,
    split_fields,
    split_records,
    unquote,
)
from lakeprep.functions.labels import first_matching_label
from lakeprep.functions.names import column, normalized_name
from lakeprep.functions.numbers import try_convert
from lakeprep.operators.columns import parse_data_type, with_computed
from lakeprep.sources.raw import read_raw
from lakeprep.sources.responses import repartition_if_small, is_successful


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed downloads of the installations export."""
    return repartition_if_small(
        read_raw(spark, data_dir, "installation_files"), "file_id"
    )


def with_headers(downloads: DataFrame, skip: Column | None = None) -> DataFrame:
    """Add each download's original ``header``, normalized column ``names`` and ``skip_reason``.

    The reason is ``http_error``, ``empty``, ``name_collision``, the value of the custom ``skip``
    expression, or null for a valid download.
    """
    header = transform(split_fields(col("header")), unquote)
    skip_reason = first_matching_label(
        {
            "http_error": ~is_successful(),
            "empty": col("names").isNull(),
            "name_collision": size(array_distinct("names")) < size("names"),
        }
    )
    return (
        downloads.withColumn("header", when(is_successful(), first_record(col("body"))))
        .withColumn("header", header)
        .withColumn("names", transform("header", normalized_name))
        .withColumn(
            "skip_reason", skip_reason if skip is None else coalesce(skip_reason, skip)
        )
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_headers` into one row per ``record``, with its ``fields``.

    A record with more fields than its header gets the ``skip_reason`` ``surplus_fields``. A
    download that is skipped or has no records produces a single row with a null record.
    """
    records = when(col("skip_reason").isNull(), split_records(col("body")))
    extra_fields_reason = when(
        array_size("fields") > array_size("names"), "surplus_fields"
    )
    return (
        files.select("*", posexplode_outer(records).alias("record_index", "record"))
        .drop("body")
        .transform(with_computed, {"fields": split_fields(col("record"))})
        .withColumn("skip_reason", coalesce("skip_reason", extra_fields_reason))
    )


def parse_downloads(
    downloads: DataFrame, schema: StructType | str, skip: Column | None = None
) -> DataFrame:
    """Parse downloads into ``file_id`` and the columns of ``schema``, matched by normalized name.

    Missing fields, missing-value tokens and values that cannot be cast become null. Each skipped
    download or record produces a row with its ``skip_reason``. Skipped records also include their
    record number in ``skip_record_no`` and their raw text in ``skip_text``.
    """
    schema = parse_data_type(schema)
    positions = transform(
        lit(schema.names), lambda name: array_position("names", name) - 1
    )
    files = with_headers(downloads, skip).withColumn(
        "positions", positions.cast("array<int>")
    )
    is_skipped = col("skip_reason").isNotNull()
    records = explode_records(files).filter(col("record").isNotNull() | is_skipped)
    raw_df = records.select(
        "file_id",
        *(
            unquote(get("fields", get("positions", index))).alias(name)
            for index, name in enumerate(schema.names)
        ),
        "skip_reason",
        when(is_skipped, col("record_index") + 1).alias("skip_record_no"),
        when(is_skipped, col("record")).alias("skip_text"),
    )
    cleaned_df = raw_df.withColumns(
        {name: null_if_missing(column(name)) for name in schema.names}
    )
    return cleaned_df.withColumns(
        {
            field.name: try_convert(column(field.name), StringType(), field.dataType)
            for field in schema
        }
    )
