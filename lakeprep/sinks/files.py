"""Parquet writers. Executors write directly to the destination, one or more files per task."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from lakeprep.functions.names import column
from lakeprep.sources.files import list_files, scan_parquet
from lakeprep.storage import join_uri

log = logging.getLogger(__name__)


def write_parquet(
    df: DataFrame, uri: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` under ``uri``; ``overwrite`` replaces the whole dataset."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(str(uri))


def overwrite_partitions(df: DataFrame, uri: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, after all new files have been written.

    ``df`` may read from the dataset being overwritten.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(str(uri))


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid writing one file per task per partition.

    Unlike ``repartition``, this lets adaptive query execution split skewed partitions across tasks.
    """
    return df.hint("rebalance", *map(column, partition_by)) if partition_by else df


def publish_files(
    df: DataFrame, zone_uri: str, prefix: str, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` under ``zone_uri/prefix``, log each file there and return the file manifest.

    ``overwrite`` removes all previously published files, so reruns do not duplicate rows;
    ``append`` keeps them.
    """
    uri = join_uri(zone_uri, prefix)
    observation = Observation()
    write_parquet(df.observe(observation, count("*").alias("n_rows")), uri, mode)
    manifest = file_manifest(df.sparkSession, uri)
    if observation.get["n_rows"] == 0:
        log.warning("No rows, and so no data files, to publish under %s", uri)
    elif log.isEnabledFor(logging.INFO):
        for (path,) in manifest.select("file_path").toLocalIterator():
            log.info("Published %s", path)
    return manifest


def file_manifest(spark: SparkSession, uri: str) -> DataFrame:
    """List a dataset's files with ``file_path``, ``file_name``, ``file_size`` and ``n_rows``.

    Row counts come from the Parquet footers, so no column data is decoded.
    """
    rows = scan_parquet(spark, uri, StructType()).select("_metadata.file_path")
    row_counts = rows.groupBy("file_path").agg(count("*").alias("n_rows"))
    files = list_files(spark, uri).select("file_path", "file_name", "file_size")
    return files.join(row_counts, "file_path", "left").fillna({"n_rows": 0})


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Aggregate a manifest into one row, with a ``status`` of ``published`` or ``no_data``."""
    totals = manifest.agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("file_size").alias("total_bytes"),
    ).fillna(0)
    status = when(col("n_rows") > 0, "published").otherwise("no_data")
    return totals.select(status.alias("status"), "*")
