"""Audits of the geocoding join, which silently drops unmatched rows and fans out on duplicate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    trim,
    upper,
    when,
)

from lakeprep.functions.labels import first_matching_label
from lakeprep.operators.fuzzy import fuzzy_match_nearest
from lakeprep.operators.joins import enrich_join
from lakeprep.plans.geocoding import PLACE_KEYS, REGISTER_PLACE_KEYS, match_towns
from lakeprep.sources.raw import read_installations_and_towns


def reconcile(installations: DataFrame, register: DataFrame) -> DataFrame:
    """Count the rows that geocoding would drop, match, duplicate and publish per department."""
    place_counts = installations.groupBy(*PLACE_KEYS).agg(count("*").alias("n_rows"))
    town_counts = register.groupBy(*REGISTER_PLACE_KEYS).agg(
        count("*").alias("n_towns")
    )
    joined = enrich_join(
        place_counts, town_counts, PLACE_KEYS, REGISTER_PLACE_KEYS, ["n_towns"], "left"
    )
    has_city = col("ciudad").isNotNull()
    n_towns = coalesce("n_towns", lit(0))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    return joined.groupBy("departamento").agg(
        F.sum("n_rows").alias("n_read"),
        count_rows_where(~has_city).alias("n_no_city"),
        count_rows_where(has_city & (n_towns == 0)).alias("n_unmatched"),
        count_rows_where(n_towns > 0).alias("n_matched"),
        count_rows_where(n_towns > 1).alias("n_multiplied"),
        F.sum(col("n_rows") * n_towns).alias("n_published"),
    )


def unmatched_places(installations: DataFrame, register: DataFrame) -> DataFrame:
    """Return the places that match no town, with the reason and affected row and customer counts."""
    places = (
        match_towns(installations, register, how="anti")
        .groupBy(*PLACE_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id_cliente").alias("n_customers"),
            F.max("recibido_en").alias("last_received"),
        )
    )
    for place_key, register_key in zip(PLACE_KEYS, REGISTER_PLACE_KEYS, strict=True):
        known_names = register.select(register_key).distinct()
        places = places.join(known_names, col(place_key) == col(register_key), "left")
    reason = first_matching_label(
        {
            "missing": col("departamento").isNull() | col("ciudad").isNull(),
            "unknown_department": col("nom_dpto").isNull(),
            "other_department": col("nom_mpio").isNotNull(),
        },
        otherwise="unknown_city",
    )
    return places.select(
        *PLACE_KEYS, reason.alias("reason"), "n_rows", "n_customers", "last_received"
    )


def suggest_towns(
    installations: DataFrame, register: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy-match each unmatched place to the closest town name in its department.

    Matching ignores case and leading or trailing spaces.
    """

    def normalize_keys(department_column: str, town_column: str) -> list[Column]:
        return [
            upper(trim(department_column)).alias("area"),
            upper(trim(town_column)).alias("name"),
        ]

    place_counts = (
        installations.dropna(subset=PLACE_KEYS)
        .groupBy(*PLACE_KEYS)
        .agg(count("*").alias("n_rows"))
    )
    unmatched = match_towns(place_counts, register, how="anti").select(
        "*", *normalize_keys(*PLACE_KEYS)
    )
    towns = register.select(
        "cod_mpio", "nom_mpio", *normalize_keys(*REGISTER_PLACE_KEYS)
    ).dropna()
    return fuzzy_match_nearest(unmatched, towns, "name", ["area"], max_distance).drop(
        "area", "name"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts before and after the geocoding join for each department."""
    return reconcile(*read_installations_and_towns(spark, data_dir))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the place names whose installations are dropped by the geocoding join."""
    return unmatched_places(*read_installations_and_towns(spark, data_dir))


def city_name_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest register name for each misspelled city, to recover dropped rows."""
    return suggest_towns(*read_installations_and_towns(spark, data_dir), max_distance)
