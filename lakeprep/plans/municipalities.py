"""Build and update the town dimension from the municipality register."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lakeprep.functions.labels import first_matching_label
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import cast_columns
from lakeprep.operators.columns import drop_columns, filter_equals, normalize_columns
from lakeprep.operators.groups import latest_per_key
from lakeprep.sinks.landing import land, loaded_rows
from lakeprep.sources.pages import parse_pages, read_pages
from lakeprep.sources.raw import read_raw

DIMENSION_TABLE = "gold.municipalities"
ATTRIBUTES = ("nom_mpio", "cod_dpto", "nom_dpto", "tipo", "latitud", "longitud")
VERSIONED_ATTRIBUTES = ("nom_mpio", "latitud", "longitud")


def prepare_municipalities(df: DataFrame, department: str | None) -> DataFrame:
    """Convert the raw register to a dimension with uppercase column names and numeric coordinates.

    Towns are filtered to ``department`` unless it is ``None``.
    """
    towns = with_coordinates(
        drop_columns(normalize_columns(df), "TIPO", "GEO_MUNICIPIO")
    )
    return towns if department is None else filter_equals(towns, "NOM_DPTO", department)


def with_coordinates(register: DataFrame) -> DataFrame:
    """Cast ``latitud`` and ``longitud`` to double. Non-numeric values become null."""
    return cast_columns(register, {"latitud": "double", "longitud": "double"})


def has_valid_coordinates() -> Column:
    """Return a predicate for numeric latitude and longitude being in range. Never null."""
    in_range = col("latitud").between(-90, 90) & col("longitud").between(-180, 180)
    return coalesce(in_range, lit(False))


def extract_town_records(parsed_pages: DataFrame) -> DataFrame:
    """Return records with a non-null town code, along with their fetch time, page and position."""
    return parsed_pages.select(
        *_record_values("cod_mpio", *ATTRIBUTES), "fetched_at", "page_id", "position"
    ).filter(col("cod_mpio").isNotNull())


def latest_town_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest record for each town by fetch time, then page, then position."""
    order_by = ["fetched_at", "page_id", "position"]
    return latest_per_key(
        extract_town_records(parsed_pages), ["cod_mpio"], order_by
    ).drop("page_id", "position")


def build_initial_dimension(register: DataFrame) -> DataFrame:
    """Build the initial dimension from the register, before any pages are merged."""
    return register.select(
        "cod_mpio",
        *ATTRIBUTES,
        lit("unchanged").alias("merge_action"),
        lit(None).cast("timestamp_ntz").alias("as_of"),
    )


def upsert_town_records(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each town's latest record, replacing all attributes and setting ``merge_action``.

    Records older than the stored ``as_of`` are ignored, so late pages cannot overwrite newer data.
    """
    target_df = dimension.select(
        "cod_mpio", struct(*ATTRIBUTES).alias("stored"), "as_of"
    )
    source_df = updates.select(
        "cod_mpio", struct(*ATTRIBUTES).alias("fetched"), "fetched_at"
    )
    as_of = greatest("as_of", "fetched_at")
    merged = when(col("fetched_at") == as_of, col("fetched")).otherwise(col("stored"))
    action = first_matching_label(
        {"inserted": col("stored").isNull(), "updated": col("merged") != col("stored")},
        otherwise="unchanged",
    )
    return (
        target_df.join(source_df, "cod_mpio", "full")
        .withColumn("merged", merged)
        .select(
            "cod_mpio", "merged.*", action.alias("merge_action"), as_of.alias("as_of")
        )
    )


def town_versions(parsed_pages: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each town's name and coordinates, with validity periods.

    Consecutive duplicates are collapsed within each day first, so the window over a town's full
    history processes only its changes plus one row per day, regardless of fetch frequency.
    """
    records = extract_town_records(parsed_pages).select(
        "cod_mpio",
        col("fetched_at").alias("valid_from"),
        "page_id",
        "position",
        struct(*VERSIONED_ATTRIBUTES).alias("state"),
    )
    deduplicated_df = latest_per_key(
        records, ["cod_mpio", "valid_from"], ["page_id", "position"]
    )
    dated_df = deduplicated_df.withColumns(
        {"day": col("valid_from").cast("date"), "n_sightings": lit(1)}
    )
    versions = _merge_consecutive_states(
        _merge_consecutive_states(dated_df, ["cod_mpio", "day"]), ["cod_mpio"]
    )
    window = Window.partitionBy("cod_mpio").orderBy("version_no")
    return versions.select(
        "cod_mpio",
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "n_sightings",
    )


def _merge_consecutive_states(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive rows with the same ``state`` into versions numbered from 1."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    state_changed = ~col("state").eqNullSafe(lag("state").over(window))
    return (
        df.withColumn("starts_run", state_changed)
        .withColumn("version_no", count_if("starts_run").over(window))
        .groupBy(*keys, "version_no", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_sightings").alias("n_sightings"),
        )
    )


def _record_values(*keys: str) -> list[Column]:
    return [col("record")[key].alias(key) for key in keys]


def ingest_municipality_json(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest records from the landed register pages into bronze, quarantining invalid pages."""
    lake = lake or Lakehouse.scratch(spark)
    point = from_json(
        col("record")["geo_municipio"], "type string, coordinates array<double>"
    )
    records = (
        parse_pages(read_pages(spark, data_dir))
        .withColumn("point", point)
        .select(
            "page_id",
            *_record_values("cod_mpio", *ATTRIBUTES, "altitud"),
            col("point.type").alias("geo_type"),
            get("point.coordinates", 0).alias("geo_longitude"),
            get("point.coordinates", 1).alias("geo_latitude"),
            "skip_reason",
        )
    )
    return loaded_rows(land(records, lake.uri("bronze", "municipality_records")))


def municipality_register_upsert(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the town dimension from the register, then upsert the latest landed records."""
    lake = lake or Lakehouse.scratch(spark)
    register = read_raw(spark, data_dir, "municipalities")
    updates = latest_town_records(parse_pages(read_pages(spark, data_dir)))
    dimension = lake.publish_table(build_initial_dimension(register), DIMENSION_TABLE)
    return lake.publish_table(upsert_town_records(dimension, updates), DIMENSION_TABLE)


def municipality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each town's history of names and coordinates from repeated fetches of the register."""
    return town_versions(parse_pages(read_pages(spark, data_dir)))
