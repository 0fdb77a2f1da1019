"""Scheduler entry point for running the installations, taxi and sales loads."""

import hashlib
import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeprep.concurrency import run_concurrently
from lakeprep.defaults import DEPARTMENT
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.compare import checksum
from lakeprep.plans import installations, sales, taxi
from lakeprep.sinks.tables import set_table_run_id, get_table_run_id
from lakeprep.sources.files import list_files
from lakeprep.sources.raw import raw_uri, read_raw

log = logging.getLogger(__name__)

INPUTS = ("installations", "municipalities", "taxi_trips", "sales_raw")


def run_all_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    department: str = DEPARTMENT,
    run_date: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Run the installations, taxi and sales loads, and report source and published row counts.

    Nothing is written unless every input exists. Each completed load tags its table with a run ID
    hashed from the run parameters and input file metadata. A rerun therefore executes only loads
    that are incomplete or whose inputs have changed; ``force`` reruns them all.
    """
    lake, run_date = lake or Lakehouse.scratch(spark), run_date or date.today()
    inputs = {name: read_raw(spark, data_dir, name) for name in INPUTS}
    geocode = partial(
        installations.installations_to_gold, department=department, run_date=run_date
    )
    loads = [
        (installations.GOLD_TABLE, geocode, ["installations", "municipalities"]),
        (taxi.GOLD_TABLE, taxi.taxi_bronze_to_gold, ["taxi_trips"]),
        (sales.RAW_TABLE, sales.sales_raw_load, ["sales_raw"]),
    ]

    def run_load(
        table: str, load: Callable[..., DataFrame], sources: list[str]
    ) -> DataFrame:
        fingerprints = [
            _input_fingerprint(spark, raw_uri(data_dir, source)) for source in sources
        ]
        parameters = "\n".join(
            map(str, (data_dir, lake.root, department, run_date, *fingerprints))
        )
        run_id = hashlib.sha256(parameters.encode()).hexdigest()
        if force or get_table_run_id(spark, lake.qualify(table)) != run_id:
            load(spark, data_dir, lake=lake)
            set_table_run_id(spark, lake.qualify(table), run_id)
        else:
            log.info("%s was already published by this run", table)
        return _build_load_report(table, inputs[sources[0]], lake.read_table(table))

    reports = run_concurrently(spark, [partial(run_load, *load) for load in loads])
    return reduce(DataFrame.unionByName, reports).withColumn("run_date", lit(run_date))


def _input_fingerprint(spark: SparkSession, uri: str) -> tuple:
    """Return a fingerprint that changes when an input file is added, removed or rewritten."""
    metadata_checksum = checksum(["file_path", "file_size", "modified_at"])
    return tuple(list_files(spark, uri).agg(count("*"), metadata_checksum).first())


def _build_load_report(
    table: str, source_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    return published_df.agg(count("*").alias("n_rows")).select(
        lit(table).alias("table_name"),
        source_df.agg(count("*")).scalar().alias("n_source_rows"),
        "n_rows",
    )
