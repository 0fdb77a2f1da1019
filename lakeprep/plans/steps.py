"""Individual load steps, each run in isolation on a raw table.

Each step shows the effect of one transformation on real data. Use them to debug an unexpected
value in gold or to test a change before adding it to a load.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeprep.defaults import DEPARTMENT
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import (
    cast_columns,
    fill_missing,
    normalize_dates,
    stamp_load_date,
    to_int_with_default,
)
from lakeprep.operators.columns import (
    apply_schema,
    drop_columns,
    filter_equals,
    normalize_columns,
    select_columns,
)
from lakeprep.operators.inspection import preview, profile_columns
from lakeprep.plans.geocoding import PLACE_KEYS, match_towns
from lakeprep.plans.installations import (
    DATE_COLUMNS,
    DATE_FORMATS,
    UNSPECIFIED_PRODUCT,
    clean_installations,
)
from lakeprep.plans.municipalities import prepare_municipalities
from lakeprep.plans.promotion import load_raw_table, promote_to_table
from lakeprep.plans.sales import DECLARED_SCHEMA
from lakeprep.sinks.files import write_parquet
from lakeprep.sources.files import scan_parquet
from lakeprep.sources.raw import SCHEMAS, raw_uri, read_raw


def raw_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi trips with the schema stored in their Parquet files."""
    return scan_parquet(spark, raw_uri(data_dir, "taxi_trips"))


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the declared schema to the raw sales records."""
    return apply_schema(read_raw(spark, data_dir, "sales_raw"), DECLARED_SCHEMA)


def renamed_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the installation column names to match the gold table."""
    return normalize_columns(read_raw(spark, data_dir, "installations"))


def installations_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text notes column from the installations."""
    return drop_columns(read_raw(spark, data_dir, "installations"), "observaciones")


def installation_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order ID and the geocoding join keys from the installations."""
    return select_columns(
        read_raw(spark, data_dir, "installations"), "id_orden", *PLACE_KEYS
    )


def department_installations(
    spark: SparkSession, data_dir: str, *, department: str = DEPARTMENT
) -> DataFrame:
    """Filter the raw installations to one department."""
    return filter_equals(
        read_raw(spark, data_dir, "installations"), "departamento", department
    )


def installations_with_numeric_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast serials to double, keeping values in scientific notation or too large for an int."""
    return cast_columns(
        read_raw(spark, data_dir, "installations"), {"serial": "double"}
    )


def installations_with_int_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse serials as integers, as the load does: 0 if missing, null if unparseable."""
    return to_int_with_default(read_raw(spark, data_dir, "installations"), "serial")


def installations_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both installation date columns, accepting year-first and day-first formats."""
    return normalize_dates(
        read_raw(spark, data_dir, "installations"), DATE_COLUMNS, DATE_FORMATS
    )


def installations_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing products in the installations with ``UNSPECIFIED_PRODUCT``."""
    installations = read_raw(spark, data_dir, "installations")
    return fill_missing(installations, {"producto": UNSPECIFIED_PRODUCT})


def stamped_installations(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Add the run date column to the raw installations."""
    return stamp_load_date(read_raw(spark, data_dir, "installations"), as_of=run_date)


def installations_with_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw installations to the register to add town codes and raw coordinates."""
    return match_towns(
        read_raw(spark, data_dir, "installations"),
        read_raw(spark, data_dir, "municipalities"),
        ["cod_mpio", "latitud", "longitud"],
    )


def cleaned_installations(
    spark: SparkSession, data_dir: str, *, department: str = DEPARTMENT
) -> DataFrame:
    """Clean one department's installations, before any geocoding."""
    return clean_installations(read_raw(spark, data_dir, "installations"), department)


def prepared_municipalities(
    spark: SparkSession, data_dir: str, *, department: str = DEPARTMENT
) -> DataFrame:
    """Prepare the municipality dimension for one department."""
    return prepare_municipalities(
        read_raw(spark, data_dir, "municipalities"), department
    )


def profile_cleaned_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-null count of each installations column after cleaning."""
    return profile_columns(
        clean_installations(read_raw(spark, data_dir, "installations"), None)
    )


def preview_latest_installations(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ``n`` most recently received installations."""
    df = read_raw(spark, data_dir, "installations")
    return preview(df, n, [df[name].desc() for name in ("recibido_en", *df.columns)])


def sales_to_bronze(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the raw sales records to the bronze layer as Parquet and read them back."""
    uri = (lake or Lakehouse.scratch(spark)).uri("bronze", "sales")
    write_parquet(read_raw(spark, data_dir, "sales_raw"), uri)
    return scan_parquet(spark, uri)


def promote_raw_installations(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Copy the raw installations into the table ``raw.installations``, for use from SQL."""
    lake = lake or Lakehouse.scratch(spark)
    return promote_to_table(
        lake, raw_uri(data_dir, "installations"), "raw.installations"
    )


def load_raw_taxi_trips(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the taxi trips into the table ``raw.taxi_trips`` using their declared schema."""
    lake = lake or Lakehouse.scratch(spark)
    trips = read_raw(spark, data_dir, "taxi_trips")
    return load_raw_table(trips, SCHEMAS["taxi_trips"], lake, "raw.taxi_trips")
