"""Raw table readers. Each table is a ``<table>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources.files import scan_parquet
from lakeprep.storage import join_uri

# Streaming reads and inputs with schema drift need explicit schemas. Batch jobs use the stored
# schema so that unknown columns pass through.
SCHEMAS = {
    "installations": """
        id_orden bigint, id_cliente bigint, departamento string, ciudad string, producto string,
        serial string, fecha_instalacion string, fecha_terminacion string, observaciones string,
        recibido_en timestamp_ntz
    """,
    "municipalities": """
        cod_mpio string, nom_mpio string, cod_dpto string, nom_dpto string, tipo string,
        latitud string, longitud string, geo_municipio struct<type:string,coordinates:array<double>>
    """,
    "installation_files": "file_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "municipality_pages": "page_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "taxi_trips": """
        vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
        pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double,
        extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double,
        airport_fee double, cbd_congestion_fee double
    """,
    "sales_raw": """
        order_id bigint, customer_id bigint, product string, quantity bigint, price double,
        order_date string
    """,
}


def raw_uri(data_dir: str, table: str) -> str:
    """Return the URI of a raw table."""
    return join_uri(data_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its stored schema."""
    return scan_parquet(spark, raw_uri(data_dir, table))


def read_installations_and_towns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the installations and municipalities tables used for geocoding."""
    return read_raw(spark, data_dir, "installations"), read_raw(
        spark, data_dir, "municipalities"
    )
