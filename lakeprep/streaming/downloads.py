"""Streaming ingestion of landed CSV downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.plans.landed import EXPORT_SCHEMA
from lakeprep.sinks.landing import land, loaded_rows
from lakeprep.sources.downloads import parse_downloads
from lakeprep.sources.responses import body_digest, repartition_if_small, is_successful
from lakeprep.streaming.batches import append_deduplicated, batch_uri, read_batches
from lakeprep.streaming.runner import run_available_now, stream_raw

RECORDS_PREFIX = "installation_records_stream"
DIGESTS_PREFIX = "download_digests"


def load_new_downloads(downloads: DataFrame, lake: Lakehouse) -> None:
    """Append records from streamed downloads to bronze, deduplicating downloads by body.

    A digest table tracks the first occurrence of each body, so bodies are joined only against the
    small set of duplicate file IDs. Duplicates are quarantined as ``repeated_download``, alongside
    failed downloads.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_digest = batch_df.filter(is_successful()).groupBy(
            body_digest().alias("digest")
        )
        new_digests = append_deduplicated(
            by_digest.agg(F.min("file_id").alias("file_id")),
            lake.uri("staging", DIGESTS_PREFIX),
            batch_id,
            keys=["digest"],
        )
        duplicates = batch_df.filter(is_successful()).join(
            new_digests, "file_id", "anti"
        )
        skip_reasons = duplicates.select(
            "file_id", lit("repeated_download").alias("repeated")
        )
        flagged_df = repartition_if_small(batch_df, "file_id").join(
            broadcast_if_small(skip_reasons), "file_id", "left"
        )
        parsed = parse_downloads(flagged_df, EXPORT_SCHEMA, skip=col("repeated"))
        land(parsed, batch_uri(lake.uri("bronze", RECORDS_PREFIX), batch_id))

    run_available_now(
        downloads.writeStream.foreachBatch(process_batch), lake, RECORDS_PREFIX
    )


def stream_csv_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Incrementally load CSV downloads into bronze, skipping duplicate files."""
    lake = lake or Lakehouse.scratch(spark)
    load_new_downloads(
        stream_raw(spark, data_dir, "installation_files", batch_bytes), lake
    )
    uri = lake.uri("bronze", RECORDS_PREFIX)
    return loaded_rows(
        read_batches(spark, uri, f"{EXPORT_SCHEMA}, outcome string")
    ).drop("batch")
