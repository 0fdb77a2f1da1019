"""Parallel parsing of multiline CSV files, whose quoted fields contain line breaks.

Spark reads a multiline file in one task, because a task starting mid-file cannot tell whether it is
inside quotes. This module reads the lines in parallel instead. A multiline record starts and ends
on a line with an odd number of quotes, so a running count of those lines gives record boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    rtrim,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from lakeprep.functions.csv_text import is_single_record, split_fields, unquote
from lakeprep.operators.columns import with_computed
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

_SPLIT_KEYS = ["task", "file", "file_block_start"]


def parse_lines(
    text_df: DataFrame, columns: Sequence[str], files: DataFrame
) -> DataFrame:
    """Parse a text scan, split on line feeds only, into CSV records, excluding header rows.

    ``files`` lists the ``file_path`` of every file in the scan. The job fails on a header that
    differs from ``columns``, extra fields or unbalanced quotes.
    """
    records = with_computed(
        _assemble_records(text_df, files), {"fields": split_fields(col("record"))}
    )
    fields = [unquote(get("fields", index)) for index in range(len(columns))]
    error_location = concat(lit(" in "), "file_path")
    header_mismatch = col("is_header") & ~array(*fields).eqNullSafe(lit(list(columns)))
    is_data = (
        when(col("unbalanced"), _raise_error("Unbalanced quotes", error_location))
        .when(header_mismatch, _raise_error("Another header", error_location))
        .when(size("fields") > len(columns), extra_fields_error(col("record")))
        .otherwise(~col("is_header"))
    )
    return records.filter(is_data).select(*fields).toDF(*columns)


def extra_fields_error(record: Column) -> Column:
    """Return an expression that fails the job for a record with more fields than its header."""
    return _raise_error(
        "Surplus fields in the CSV record that starts with ", left(record, lit(80))
    )


def _raise_error(message: str, detail: Column) -> Column:
    return raise_error(concat_ws("", lit(message), detail))


def _assemble_records(text_df: DataFrame, files: DataFrame) -> DataFrame:
    # Use a numeric file ID when sorting lines, since a path can be longer than the line itself.
    file_id = monotonically_increasing_id().alias("file")
    staged_files = stage(files.select("file_path", file_id), "csv_files")
    file_lookup = broadcast_if_small(staged_files)
    lines = _shuffled_lines(text_df, file_lookup)
    value = col("value")
    is_nonempty = ~value.isin("", "\r")
    # An inner join would push a null filter below the shuffle and prevent exchange reuse.
    splits = (
        _describe_splits(lines, is_nonempty)
        .join(file_lookup, "file", "left")
        .drop(*_SPLIT_KEYS)
    )
    # There is about one split per file or task, so broadcast them only if the file lookup is.
    if file_lookup is not staged_files:
        splits = broadcast(splits)
    with_counts = _with_running_totals(
        lines, splits, {"odd_in_split": F.sum("odd")}
    ).withColumns(
        {
            "n_odd": col("odd_before") + col("odd_in_split"),
            "is_header": col("line").eqNullSafe(col("header_line")),
        }
    )
    is_multiline = (col("odd") == 1) | (col("n_odd") % 2 == 1)
    fragments = sort_array(collect_list(struct("file_block_start", "line", value)))
    multiline_records = (
        with_counts.filter(is_multiline)
        .groupBy("file_path", ceil(col("n_odd") / 2))
        .agg(
            array_join(fragments["value"], "\n").alias("value"),
            F.max("is_header").alias("first"),
        )
        .select("file_path", value, "first", ~is_single_record(value))
    )
    single_line_records = with_counts.filter(~is_multiline & is_nonempty).select(
        "file_path", value, "is_header", lit(False).alias("unbalanced")
    )
    return single_line_records.union(multiline_records).withColumn(
        "record", rtrim(value, lit("\r"))
    )


def _shuffled_lines(text_df: DataFrame, file_lookup: DataFrame) -> DataFrame:
    """Assign line IDs and shuffle, so that downstream steps using all columns share one scan.

    Each scan partition maps to its own shuffle partition, regardless of input size. Hash
    partitioning would cause skew by assigning several splits to one task.
    """
    value = col("value")
    n_quotes = octet_length(value) - octet_length(replace(value, lit('"')))
    lines = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        value,
        (n_quotes % 2).alias("odd"),
        monotonically_increasing_id().alias("line"),
        spark_partition_id().alias("task"),
    )
    return (
        lines.join(file_lookup, "file_path")
        .drop("file_path")
        .repartitionById(max(lines.rdd.getNumPartitions(), 1), "task")
    )


def _describe_splits(lines: DataFrame, is_nonempty: Column) -> DataFrame:
    """Return each split's first line ID, count of preceding odd-quote lines and header line ID."""
    running_total = F.sum(F.sum("odd")).over(
        Window.partitionBy("file").orderBy("file_block_start")
    )
    is_header_candidate = is_nonempty & (col("file_block_start") == 0)
    return lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("line").alias("split"),
        (running_total - F.sum("odd")).alias("odd_before"),
        F.min(when(is_header_candidate, col("line"))).alias("header_line"),
    )


def _with_running_totals(
    lines: DataFrame, splits: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute running ``aggregates`` within each split and join the split's metadata."""
    window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_aggs = {"split": F.min("line"), **aggregates}
    with_totals = lines.withColumns(
        {name: agg.over(window) for name, agg in window_aggs.items()}
    )
    return with_totals.join(splits, "split")
