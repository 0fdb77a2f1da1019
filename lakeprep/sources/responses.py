"""Helpers for landed HTTP responses (an ID, ``fetched_at``, ``http_status`` and full ``body``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, xxhash64

from lakeprep.sources.files import list_files

HTTP_OK = 200


def is_successful() -> Column:
    """Return a predicate that matches HTTP 200 responses."""
    return col("http_status") == HTTP_OK


def body_digest() -> Column:
    """Return the SHA-256 digest used to compare response bodies."""
    return sha2("body", 256)


def files_as_responses(spark: SparkSession, uri: str, id_column: str) -> DataFrame:
    """Read UTF-8 files under ``uri`` as HTTP 200 responses, with their mtime as ``fetched_at``."""
    return list_files(spark, uri).select(
        xxhash64("file_path").alias(id_column),
        col("modified_at").cast("timestamp_ntz").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def repartition_if_small(responses: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small input across all cores, since parsing costs more than reading.

    Inputs with more partitions than cores are returned unchanged to avoid a large shuffle.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() > parallelism:
        return responses
    return responses.repartition(parallelism, id_column)
