"""Clean and geocode installations, add the load date, and publish to bronze and gold."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, url_encode, when

from lakeprep.concurrency import run_concurrently
from lakeprep.defaults import DEPARTMENT
from lakeprep.functions.dates import DAY_FIRST
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import (
    fill_missing,
    normalize_dates,
    stamp_load_date,
    to_int_with_default,
)
from lakeprep.operators.columns import filter_equals, normalize_columns
from lakeprep.plans.geocoding import match_towns
from lakeprep.plans.municipalities import prepare_municipalities
from lakeprep.plans.promotion import promote_to_table
from lakeprep.sinks.files import publish_files
from lakeprep.sources.raw import read_installations_and_towns

log = logging.getLogger(__name__)

BRONZE_PREFIX = "clientes_inst"
GOLD_TABLE = "gold.clientes_inst"
NATIONAL_TABLE = "gold.clientes_inst_nacional"
UNSPECIFIED_PRODUCT = "NO_ESPECIFICA"
DATE_COLUMNS = ("fecha_instalacion", "fecha_terminacion")
DATE_FORMATS = (DAY_FIRST,)
DEPARTMENT_FOLDER = "DEPARTAMENTO_FOLDER"


def clean_installations(
    df: DataFrame, department: str | None, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Normalize the column names, dates, product and serial number of raw installations.

    Rows are filtered to ``department`` unless it is ``None``.
    """
    normalized_df = normalize_columns(df)
    if department is not None:
        normalized_df = filter_equals(normalized_df, "DEPARTAMENTO", department)
    return (
        normalized_df.transform(normalize_dates, DATE_COLUMNS, date_formats)
        .transform(fill_missing, {"PRODUCTO": UNSPECIFIED_PRODUCT})
        .transform(to_int_with_default, "SERIAL")
    )


def geocode_installations(
    installations: DataFrame,
    register: DataFrame,
    department: str | None,
    run_date: date | None,
) -> DataFrame:
    """Return the cleaned installations that match a town, with its coordinates and the run date.

    ``installations`` can be a batch or streaming DataFrame.
    """
    geocoded_df = match_towns(
        clean_installations(installations, department),
        prepare_municipalities(register, department),
        ["LATITUD", "LONGITUD"],
    )
    return stamp_load_date(geocoded_df, as_of=run_date)


def load_installations(
    installations: DataFrame,
    register: DataFrame,
    lake: Lakehouse,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Publish one department's geocoded installations, and return the published gold table.

    Gold is loaded from the bronze files, so the join runs once and both outputs share the same run
    date (today by default). Both are fully overwritten, so a failed load is safe to rerun.
    """
    geocoded_df = geocode_installations(installations, register, department, run_date)
    manifest = publish_files(geocoded_df, lake.uri("bronze"), BRONZE_PREFIX)
    store_manifest = partial(lake.store_manifest, manifest, "bronze", BRONZE_PREFIX)
    promote = partial(
        promote_to_table, lake, lake.uri("bronze", BRONZE_PREFIX), GOLD_TABLE
    )
    _, gold_df = run_concurrently(lake.spark, [store_manifest, promote])
    return gold_df


def installations_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Clean and geocode one department's installations, and publish them to bronze and gold."""
    lake = lake or Lakehouse.scratch(spark)
    installations, register = read_installations_and_towns(spark, data_dir)
    return load_installations(installations, register, lake, department, run_date)


def geocode_all_departments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish all geocoded installations as one national table, partitioned by department.

    If a department name in the register is not a valid partition value (e.g. an empty string), the
    table is partitioned by an extra ``DEPARTAMENTO_FOLDER`` column instead, and the original names
    are stored in the data files.
    """
    lake = lake or Lakehouse.scratch(spark)
    installations, register = read_installations_and_towns(spark, data_dir)
    df = geocode_installations(
        installations, register, department=None, run_date=run_date
    )
    if register.filter(
        _safe_partition_value(col("nom_dpto")) != col("nom_dpto")
    ).isEmpty():
        return lake.publish_table(df, NATIONAL_TABLE, ["DEPARTAMENTO"])
    log.warning(
        "A department cannot name a folder; partitioning by %s", DEPARTMENT_FOLDER
    )
    df = df.withColumn(DEPARTMENT_FOLDER, _safe_partition_value(col("DEPARTAMENTO")))
    return lake.publish_table(df, NATIONAL_TABLE, [DEPARTMENT_FOLDER]).drop(
        DEPARTMENT_FOLDER
    )


def _safe_partition_value(value: Column) -> Column:
    """Return the value if it round-trips through a partition path, otherwise its SHA-256 hash."""
    reads_as_null = value.isin("", "__HIVE_DEFAULT_PARTITION__")
    is_unwritable = (length(url_encode(value)) > 200) | value.contains("\0")
    return when(reads_as_null | is_unwritable, sha2(value, 256)).otherwise(value)
