"""Geocode installations by matching their department and city to the municipality register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from lakeprep.functions.labels import first_matching_label
from lakeprep.functions.names import fold_name
from lakeprep.operators.columns import normalize_columns
from lakeprep.operators.joins import broadcast_if_small, enrich_join
from lakeprep.plans.municipalities import with_coordinates
from lakeprep.sources.raw import read_installations_and_towns

PLACE_KEYS = ("departamento", "ciudad")
REGISTER_PLACE_KEYS = ("nom_dpto", "nom_mpio")
_NORMALIZED_PLACE_KEYS = ("_folded_department", "_folded_town")


def match_towns(
    installations: DataFrame,
    towns: DataFrame,
    columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join installations to towns on exact department and city names.

    The town lookup is broadcast if it is small enough, avoiding skew from high-volume cities.
    """
    lookup = broadcast_if_small(towns.select(*REGISTER_PLACE_KEYS, *columns))
    return enrich_join(
        installations, lookup, PLACE_KEYS, REGISTER_PLACE_KEYS, columns, how
    )


def with_place_counts(towns: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join towns to ``counts`` on department and city, filling missing counts with zero."""
    measures = [name for name in counts.columns if name not in PLACE_KEYS]
    return enrich_join(
        towns, counts, REGISTER_PLACE_KEYS, PLACE_KEYS, measures, "left"
    ).fillna(0, measures)


def match_towns_normalized(installations: DataFrame, register: DataFrame) -> DataFrame:
    """Add the matching town's code and coordinates to each row, ignoring case, accents and spacing.

    No rows are dropped or duplicated. Exact matches take precedence over normalized matches, with
    ties broken by the lowest code. ``match_kind`` is ``exact``, ``folded`` (normalized) or
    ``none``. For performance, names are normalized only for rows without an exact match.
    """
    towns = with_coordinates(register)
    best_match = F.min(struct("cod_mpio", "latitud", "longitud"))
    exact_lookup = towns.groupBy(*REGISTER_PLACE_KEYS).agg(best_match.alias("exact"))
    normalized_lookup = broadcast_if_small(
        towns.groupBy(*(fold_name(col(name)) for name in REGISTER_PLACE_KEYS))
        .agg(best_match)
        .toDF(*_NORMALIZED_PLACE_KEYS, "folded")
    )
    keyed_df = match_towns(installations, exact_lookup, ["exact"], "left").withColumns(
        {
            key: when(col("exact").isNull(), fold_name(col(name)))
            for key, name in zip(_NORMALIZED_PLACE_KEYS, PLACE_KEYS, strict=True)
        }
    )
    town = coalesce("exact", "folded")
    match_kind = first_matching_label(
        {kind: col(kind).isNotNull() for kind in ("exact", "folded")}, "none"
    )
    return (
        enrich_join(
            keyed_df,
            normalized_lookup,
            _NORMALIZED_PLACE_KEYS,
            _NORMALIZED_PLACE_KEYS,
            ["folded"],
            "left",
        )
        .withColumns(
            {
                "cod_mpio": town["cod_mpio"],
                "match_kind": match_kind,
                "latitud": town["latitud"],
                "longitud": town["longitud"],
            }
        )
        .drop("exact", "folded", *_NORMALIZED_PLACE_KEYS)
    )


def geocode_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode all installations, ignoring differences in case, accents and spacing."""
    installations, register = read_installations_and_towns(spark, data_dir)
    places = installations.select("id_orden", "recibido_en", *PLACE_KEYS)
    return normalize_columns(match_towns_normalized(places, register))
