"""Load files from caller-specified paths. Relative paths are resolved against ``data_dir``."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeprep.concurrency import run_concurrently
from lakeprep.defaults import DEPARTMENT
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.installations import load_installations
from lakeprep.sources.files import ingest_csv, ingest_json_records, scan_parquet
from lakeprep.sources.raw import SCHEMAS
from lakeprep.storage import resolve_uri

RAW_TO_STAGING = tuple(f"{table}.parquet=staging.{table}" for table in SCHEMAS)


def load_plain_files(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str,
    register: str,
    lake: Lakehouse | None = None,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Run the installations load on a plain CSV export and a JSON register.

    Each path can be a file or a directory. Each JSON file must contain an array of objects.
    """
    towns = ingest_json_records(
        spark, resolve_uri(data_dir, register), SCHEMAS["municipalities"]
    )
    raw_df = ingest_csv(spark, resolve_uri(data_dir, export), SCHEMAS["installations"])
    return load_installations(
        raw_df, towns, lake or Lakehouse.scratch(spark), department, run_date
    )


def promote_named_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    datasets: Sequence[str] = RAW_TO_STAGING,
) -> DataFrame:
    """Copy Parquet datasets unchanged into tables, and report each table's schema and row count.

    Each entry in ``datasets`` has the form ``location=namespace.table``. Nothing is written unless
    every location exists and all table names are unique.
    """
    lake, sources = lake or Lakehouse.scratch(spark), {}
    for dataset in datasets:
        location, _, table = dataset.rpartition("=")
        if not location or "." not in table or table.lower() in map(str.lower, sources):
            raise ValueError(
                f"Expected location=namespace.table, once per table: {dataset}"
            )
        sources[table] = scan_parquet(spark, resolve_uri(data_dir, location))

    def promote(table: str) -> DataFrame:
        published_df = lake.publish_table(sources[table], table)
        schema = ",".join(f"{name}:{dtype}" for name, dtype in published_df.dtypes)
        return published_df.agg(
            lit(table).alias("table_name"),
            lit(schema).alias("table_schema"),
            count("*").alias("n_rows"),
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, [partial(promote, t) for t in sources])
    )
