"""Geographic coverage of installations by town, catchment area and depot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    md5,
    posexplode,
    sort_array,
    to_json,
    unhex,
)

from lakeprep.operators.cleaning import fill_missing
from lakeprep.operators.groups import top_per_group
from lakeprep.operators.spatial import neighbours_within, weighted_kmeans
from lakeprep.plans.geocoding import (
    PLACE_KEYS,
    REGISTER_PLACE_KEYS,
    match_towns,
    with_place_counts,
)
from lakeprep.plans.installations import UNSPECIFIED_PRODUCT
from lakeprep.plans.municipalities import (
    has_valid_coordinates,
    prepare_municipalities,
    with_coordinates,
)
from lakeprep.sources.raw import read_installations_and_towns
from lakeprep.storage import stage


def city_map(installations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return every town with its coordinates, row count and distinct order and customer counts."""
    towns = prepare_municipalities(municipalities, department=None)
    counts = installations.groupBy(*PLACE_KEYS).agg(
        count("*").alias("n_rows"),
        count_distinct("id_orden").alias("n_orders"),
        count_distinct("id_cliente").alias("n_customers"),
    )
    map_layer = towns.select("COD_MPIO", "NOM_DPTO", "NOM_MPIO", "LATITUD", "LONGITUD")
    return with_place_counts(map_layer, counts)


def top_products(
    installations: DataFrame, municipalities: DataFrame, n: int
) -> DataFrame:
    """Return each town's top ``n`` products by distinct order count, with their order share."""
    counts = (
        match_towns(
            installations.dropna(subset="id_orden"), municipalities, ["cod_mpio"]
        )
        .transform(fill_missing, {"producto": UNSPECIFIED_PRODUCT})
        .groupBy("cod_mpio", "producto")
        .agg(count_distinct("id_orden").alias("n_orders"))
    )
    share = col("n_orders") / F.sum("n_orders").over(Window.partitionBy("cod_mpio"))
    ranked = top_per_group(
        counts.withColumn("order_share", share),
        ["cod_mpio"],
        [desc("n_orders"), "producto"],
        n,
        rank="product_rank",
    )
    return ranked.select(
        "cod_mpio", "product_rank", "producto", "n_orders", "order_share"
    )


def catchment_areas(
    installations: DataFrame, municipalities: DataFrame, radius_km: float
) -> DataFrame:
    """Count the towns, distinct orders and distinct customers within ``radius_km`` of each town.

    Only towns with valid coordinates are included. Orders and customers are pre-aggregated by the
    set of places they appear in (``footprint``), whose size is bounded by the municipality
    register. Only these counts fan out to neighbouring towns, not the raw rows, and each set is
    replaced by a fixed-width hash.
    """
    towns = _towns_with_valid_coordinates(municipalities)
    places = towns.groupBy(*REGISTER_PLACE_KEYS).agg(F.min("cod_mpio").alias("place"))
    place_lookup = towns.join(places, list(REGISTER_PLACE_KEYS), "left").select(
        col("cod_mpio").alias("neighbour"), "place"
    )
    neighbours = neighbours_within(towns, "cod_mpio", radius_km)
    areas = stage(neighbours.join(place_lookup, "neighbour"), "areas")
    place_set_counts = _count_by_place_set(
        match_towns(installations, places, ["place"])
    )
    summary_columns = ["digest", "n_orders", "n_customers"]
    area_totals = (
        place_set_counts.withColumn("digest", unhex(md5(to_json("footprint"))))
        .select(*summary_columns, explode("footprint").alias("place"))
        .join(areas, "place")
        .select("cod_mpio", *summary_columns)
        .distinct()
        .groupBy("cod_mpio")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_customers").alias("n_customers"),
        )
    )
    town_counts = areas.groupBy("cod_mpio").agg(count("*").alias("n_towns"))
    return town_counts.join(area_totals, "cod_mpio", "left").fillna(0)


def _count_by_place_set(geocoded: DataFrame) -> DataFrame:
    return (
        geocoded.select(
            "place", posexplode(array("id_orden", "id_cliente")).alias("kind", "id")
        )
        .dropna(subset="id")
        .groupBy("id", "kind")
        .agg(sort_array(collect_set("place")).alias("footprint"))
        .groupBy("footprint")
        .agg(
            count_if(col("kind") == 0).alias("n_orders"),
            count_if(col("kind") == 1).alias("n_customers"),
        )
    )


def depot_sites(
    installations: DataFrame, municipalities: DataFrame, n_depots: int, iterations: int
) -> DataFrame:
    """Cluster towns with valid coordinates into ``n_depots`` sites, weighted by distinct orders."""
    demand = installations.groupBy(*PLACE_KEYS).agg(
        count_distinct("id_orden").alias("weight")
    )
    points = with_place_counts(
        _towns_with_valid_coordinates(municipalities), demand
    ).filter(col("weight") > 0)
    clusters = weighted_kmeans(points, "cod_mpio", n_depots, iterations)
    return clusters.withColumnsRenamed({"cluster": "depot_no", "n_points": "n_towns"})


def _towns_with_valid_coordinates(municipalities: DataFrame) -> DataFrame:
    valid_towns = with_coordinates(municipalities).filter(has_valid_coordinates())
    return valid_towns.withColumnsRenamed(
        {"latitud": "latitude", "longitud": "longitude"}
    )


def installations_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map layer of orders and customers per town, including towns without any."""
    return city_map(*read_installations_and_towns(spark, data_dir))


def top_products_per_city(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Rank the most installed products in every town."""
    return top_products(*read_installations_and_towns(spark, data_dir), n)


def installations_within_radius(
    spark: SparkSession, data_dir: str, *, radius_km: float = 25.0
) -> DataFrame:
    """Count the orders and customers near each town to evaluate it as a service base."""
    return catchment_areas(*read_installations_and_towns(spark, data_dir), radius_km)


def place_service_depots(
    spark: SparkSession, data_dir: str, *, n_depots: int = 12, iterations: int = 20
) -> DataFrame:
    """Choose service depot locations by running weighted k-means on the geocoded installations."""
    return depot_sites(
        *read_installations_and_towns(spark, data_dir), n_depots, iterations
    )
