"""End-to-end installations load from landed CSV downloads and municipality register pages."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from lakeprep.concurrency import run_concurrently
from lakeprep.defaults import DEPARTMENT
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.installations import load_installations
from lakeprep.plans.municipalities import latest_town_records
from lakeprep.sinks.landing import land, loaded_rows
from lakeprep.sources.downloads import parse_downloads, read_downloads
from lakeprep.sources.pages import parse_pages, read_pages
from lakeprep.storage import stage

log = logging.getLogger(__name__)

EXPORT_SCHEMA = """
    ID_ORDEN bigint, ID_CLIENTE bigint, DEPARTAMENTO string, CIUDAD string, PRODUCTO string,
    SERIAL string, FECHA_INSTALACION string, FECHA_TERMINACION string, OBSERVACIONES string
"""


def load_landed_files(
    downloads: DataFrame,
    pages: DataFrame,
    lake: Lakehouse,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Parse landed downloads and pages once each, and run the installations load on them.

    The department's raw records and all skipped records are written to the ``staging`` zone.
    """
    parsed_df = parse_downloads(downloads, EXPORT_SCHEMA)
    filtered_df = parsed_df.filter(
        (col("DEPARTAMENTO") == department) | col("skip_reason").isNotNull()
    )
    land_records = partial(
        land, filtered_df, lake.uri("staging", "installation_records")
    )
    landed_df, towns = run_concurrently(
        lake.spark, [land_records, partial(_stage_latest_towns, pages)]
    )
    records = loaded_rows(landed_df).drop("file_id")
    return load_installations(records, towns, lake, department, run_date)


def _stage_latest_towns(pages: DataFrame) -> DataFrame:
    """Stage the latest record for each town so that the pages are parsed only once."""
    observation = Observation()
    parsed_df = parse_pages(pages).observe(
        observation, count("skip_reason").alias("n_skipped")
    )
    towns = stage(latest_town_records(parsed_df), "towns")
    if n_skipped := observation.get.get("n_skipped"):
        log.warning("Skipped %d pages of the register", n_skipped)
    return towns


def ingest_installation_csv(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the landed CSV downloads into bronze, quarantining invalid records."""
    lake = lake or Lakehouse.scratch(spark)
    parsed_df = parse_downloads(read_downloads(spark, data_dir), EXPORT_SCHEMA)
    return loaded_rows(land(parsed_df, lake.uri("bronze", "installation_records")))


def landed_files_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Run the installations job end to end, from landed CSV and JSON to bronze files and gold."""
    return load_landed_files(
        read_downloads(spark, data_dir),
        read_pages(spark, data_dir),
        lake or Lakehouse.scratch(spark),
        department,
        run_date,
    )
