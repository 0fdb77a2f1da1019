"""Data quality audits of the municipality register and its raw JSON pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode_outer,
)

from lakeprep.plans.geocoding import PLACE_KEYS, REGISTER_PLACE_KEYS, with_place_counts
from lakeprep.plans.municipalities import has_valid_coordinates, with_coordinates
from lakeprep.sources.pages import parse_pages, read_pages
from lakeprep.sources.raw import read_installations_and_towns
from lakeprep.storage import stage


def profile_record_keys(parsed_pages: DataFrame) -> DataFrame:
    """Count the records in which each top-level key is populated, null or absent."""
    entries = parsed_pages.filter(col("record").isNotNull()).select(
        "fetched_at", posexplode_outer("record").alias("entry_no", "key_name", "value")
    )
    # Count each record once, at its first entry. An empty record yields one row with a null key.
    is_first_entry = coalesce("entry_no", lit(0)) == 0
    key_counts = entries.groupBy("key_name").agg(
        count("*").alias("n_present"),
        count("value").alias("n_filled"),
        count_if(is_first_entry).alias("n_opened"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    staged_counts = stage(key_counts, "key_counts")
    n_records = staged_counts.agg(F.sum("n_opened")).scalar()
    return staged_counts.filter(col("key_name").isNotNull()).select(
        "key_name",
        "n_filled",
        (col("n_present") - col("n_filled")).alias("n_null"),
        (n_records - col("n_present")).alias("n_absent"),
        "first_seen",
        "last_seen",
    )


def find_invalid_towns(installations: DataFrame, register: DataFrame) -> DataFrame:
    """Return towns with a missing or duplicate name or invalid coordinates.

    Each row includes the number of installations affected.
    """
    name_counts = register.groupBy(*REGISTER_PLACE_KEYS).agg(
        count("*").alias("n_namesakes")
    )
    error_flags = {
        "no_name": col("nom_dpto").isNull() | col("nom_mpio").isNull(),
        "repeated_name": coalesce("n_namesakes", lit(0)) > 1,
        "bad_coordinates": ~has_valid_coordinates(),
    }
    invalid_towns = (
        with_coordinates(register)
        .join(name_counts, list(REGISTER_PLACE_KEYS), "left")
        .withColumns(error_flags)
        .filter(greatest(*error_flags))
        .select("cod_mpio", *REGISTER_PLACE_KEYS, *error_flags)
    )
    return with_place_counts(
        invalid_towns, _count_installations_by_place(installations)
    )


def coordinate_repairs(installations: DataFrame, register: DataFrame) -> DataFrame:
    """Return replacement coordinates for towns with invalid coordinates but a valid GeoJSON point."""
    point = col("geo_municipio.coordinates")
    repairs = (
        with_coordinates(register)
        .filter(~has_valid_coordinates())
        .withColumns({"latitud": get(point, 1), "longitud": get(point, 0)})
        .filter(has_valid_coordinates())
        .select("cod_mpio", *REGISTER_PLACE_KEYS, "latitud", "longitud")
    )
    return with_place_counts(repairs, _count_installations_by_place(installations))


def _count_installations_by_place(installations: DataFrame) -> DataFrame:
    return installations.groupBy(*PLACE_KEYS).agg(count("*").alias("n_installations"))


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each top-level JSON key is missing and when it was first and last seen."""
    return profile_record_keys(parse_pages(read_pages(spark, data_dir)))


def municipality_register_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register entries that cause join fan-out or leave installations without coordinates."""
    return find_invalid_towns(*read_installations_and_towns(spark, data_dir))


def municipality_coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid coordinates from the register's GeoJSON points and count the affected rows."""
    return coordinate_repairs(*read_installations_and_towns(spark, data_dir))
