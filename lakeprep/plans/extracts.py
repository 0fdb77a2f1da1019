"""Raw installation extracts, stored as files in the bronze zone."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from lakeprep.concurrency import run_concurrently
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import LOAD_DATE_COLUMN
from lakeprep.plans.orders import received_before
from lakeprep.sinks.files import publish_files, summarize_manifest
from lakeprep.sources.files import scan_parquet
from lakeprep.sources.raw import read_raw

HISTORY_PREFIX = "installation_extracts"


def publish_with_manifest(
    df: DataFrame, lake: Lakehouse, zone: str, prefix: str
) -> DataFrame:
    """Overwrite a prefix, store its manifest under ``manifests`` and return a one-row summary."""
    manifest = publish_files(df, lake.uri(zone), prefix)
    summary = summarize_manifest(lake.store_manifest(manifest, zone, prefix))
    return summary.select(
        lit(zone).alias("zone_name"), lit(prefix).alias("prefix"), "*"
    )


def append_extract(installations: DataFrame, lake: Lakehouse, run_date: date) -> None:
    """Append all rows received before ``run_date`` to the extract history.

    Each run overwrites only its own load date partition, so earlier extracts are untouched and
    reruns are idempotent.
    """
    extract = installations.filter(received_before(run_date))
    publish_files(
        extract, lake.uri("bronze"), f"{HISTORY_PREFIX}/{LOAD_DATE_COLUMN}={run_date}"
    )


def summarize_extracts(lake: Lakehouse) -> DataFrame:
    """Return the row count, order count and latest received timestamp for each load date."""
    history = scan_parquet(lake.spark, lake.uri("bronze", HISTORY_PREFIX))
    return history.groupBy(LOAD_DATE_COLUMN).agg(
        count("*").alias("n_rows"),
        count_distinct("id_orden").alias("n_orders"),
        F.max("recibido_en").alias("last_received"),
    )


def publish_raw_installations(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the raw installations to bronze with a manifest, replacing any earlier copy."""
    lake = lake or Lakehouse.scratch(spark)
    installations = read_raw(spark, data_dir, "installations")
    return publish_with_manifest(installations, lake, "bronze", "installations")


def bronze_append_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Append one extract per run date to the bronze history, and summarize all extracts.

    If ``run_dates`` is empty, today's date is used.
    """
    lake = lake or Lakehouse.scratch(spark)
    installations = read_raw(spark, data_dir, "installations")
    days = sorted(set(run_dates)) or [date.today()]
    run_concurrently(
        spark, [partial(append_extract, installations, lake, day) for day in days]
    )
    return summarize_extracts(lake)
