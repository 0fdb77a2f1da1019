"""Idempotent micro-batch writes that are safe to retry after a failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from lakeprep.functions.names import column
from lakeprep.operators.columns import parse_data_type, select_columns
from lakeprep.operators.joins import join_null_safe
from lakeprep.sinks.files import (
    rebalance_partitions,
    overwrite_partitions,
    write_parquet,
)
from lakeprep.sinks.merge import Upsert, stage_rows
from lakeprep.sources.files import scan_parquet, scan_parquet_or_empty
from lakeprep.storage import exists, join_uri, stage


def batch_uri(uri: str, batch_id: int) -> str:
    """Return the URI of a batch's partition directory."""
    return join_uri(uri, f"batch={batch_id}")


def read_batches(spark: SparkSession, uri: str, schema: StructType | str) -> DataFrame:
    """Read all stored batches, with the batch ID in the ``batch`` column."""
    schema_with_batch = StructType(
        [*parse_data_type(schema), StructField("batch", LongType())]
    )
    return scan_parquet_or_empty(spark, uri, schema_with_batch)


def write_batch(
    rows: DataFrame, uri: str, batch_id: int, partition_by: Sequence[str]
) -> DataFrame:
    """Write a batch to its directory, overwriting any earlier attempt, and read it back."""
    write_parquet(rows, batch_uri(uri, batch_id), partition_by=partition_by)
    return scan_parquet(rows.sparkSession, batch_uri(uri, batch_id), rows.schema)


def upsert_batch(
    upsert: Upsert, batch_df: DataFrame, uri: str, staging_uri: str, batch_id: int
) -> DataFrame:
    """Upsert a batch into the plain Parquet dataset at ``uri``; return the changed partitions.

    Partition overwrites are not atomic in Spark, so the merged rows are first written in full
    under ``staging_uri``. A retry after that point repeats only the overwrite.
    """
    spark = batch_df.sparkSession
    partition_by = [upsert.partition]
    if batch_id == 0:
        write_parquet(upsert.winners(batch_df), uri, partition_by=partition_by)
        return scan_parquet(spark, uri, batch_df.schema)
    # Consume the batch even if it is already merged: a stateful query commits state as it is read.
    staged = stage_rows(batch_df, upsert.partition)
    merged_uri, marker_uri = (
        join_uri(batch_uri(staging_uri, batch_id), name)
        for name in ("rows", "complete")
    )
    if not exists(spark, marker_uri):
        merged_df, _ = upsert.merge(
            scan_parquet_or_empty(spark, uri, batch_df.schema), staged
        )
        write_parquet(merged_df, merged_uri, partition_by=partition_by)
        write_parquet(spark.range(1, numPartitions=1), marker_uri)
    changed_df = scan_parquet(spark, merged_uri, batch_df.schema)
    overwrite_partitions(changed_df, uri, partition_by)
    return changed_df


def append_deduplicated(
    rows: DataFrame,
    uri: str,
    batch_id: int,
    keys: Sequence[str],
    partition: str | None = None,
) -> DataFrame:
    """Append and return the distinct ``rows`` whose ``keys`` are not in any earlier batch.

    Rows are deduplicated against the output dataset. Unlike ``dropDuplicates`` state, this retains
    keys indefinitely without holding them on the executors. The scan is filtered to the batch's
    keys. If given, ``partition`` must be non-null and functionally dependent on the keys; only the
    partitions present in the batch are then scanned.
    """
    new_df, partition_by = rows.distinct(), [partition] if partition else []
    if batch_id > 0:
        existing_df = read_batches(rows.sparkSession, uri, rows.schema).filter(
            col("batch") < batch_id
        )
        if partition:
            new_df, partition_values = stage_rows(new_df, partition)
            existing_df = existing_df.filter(column(partition).isin(partition_values))
        else:
            new_df = stage(new_df, "batch")
        existing_keys, incoming_keys = (
            select_columns(df, *keys) for df in (existing_df, new_df)
        )
        duplicate_keys = join_null_safe(existing_keys, incoming_keys, keys, "semi")
        new_df = join_null_safe(new_df, duplicate_keys, keys, "anti")
    return write_batch(
        rebalance_partitions(new_df, partition_by), uri, batch_id, partition_by
    )
