"""Streaming jobs that geocode installations into gold and upsert each order's current state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lakeprep.defaults import DEPARTMENT
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.geocoding import PLACE_KEYS
from lakeprep.plans.installations import geocode_installations
from lakeprep.plans.orders import ORDERS_UPSERT, bucket_orders
from lakeprep.sinks.files import rebalance_partitions, overwrite_partitions
from lakeprep.sources.files import scan_parquet_or_empty
from lakeprep.sources.raw import SCHEMAS, read_raw
from lakeprep.streaming.batches import upsert_batch
from lakeprep.streaming.runner import run_available_now, stream_raw

GEOCODED_PREFIX = "clientes_inst_stream"
ORDERS_PREFIX = "current_orders_stream"
COUNTS_PREFIX = "order_counts_stream"

_BUCKET = ORDERS_UPSERT.partition
_COUNTS_SCHEMA = f"""
    departamento string, ciudad string, n_orders bigint, n_open bigint, last_received timestamp_ntz,
    {_BUCKET} bigint
"""


def append_geocoded(
    installations: DataFrame,
    municipalities: DataFrame,
    lake: Lakehouse,
    department: str = DEPARTMENT,
    run_date: date | None = None,
) -> DataFrame:
    """Geocode a stream of installations, append it to the gold zone and read the output back.

    The query is stateless, and the file sink's commit log guarantees exactly-once output.
    """
    geocoded_df = geocode_installations(
        installations, municipalities, department, run_date
    )
    uri = lake.uri("gold", GEOCODED_PREFIX)
    run_available_now(
        geocoded_df.writeStream.format("parquet").option("path", uri),
        lake,
        GEOCODED_PREFIX,
    )
    return scan_parquet_or_empty(lake.spark, uri, geocoded_df.schema)


def upsert_orders(installations: DataFrame, lake: Lakehouse) -> None:
    """Upsert streamed installations into the current orders dataset and refresh the order counts.

    Counts are partitioned by order bucket. Each batch recomputes only the buckets it changed, which
    also removes an order from its previous city's count when its city changes.
    """
    orders_uri = lake.uri("gold", ORDERS_PREFIX)
    counts_uri = lake.uri("gold", COUNTS_PREFIX)
    staging_uri = lake.uri("staging", ORDERS_PREFIX)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = upsert_batch(
            ORDERS_UPSERT, bucket_orders(batch_df), orders_uri, staging_uri, batch_id
        )
        counts = rebalance_partitions(_count_orders(orders), [_BUCKET])
        overwrite_partitions(counts, counts_uri, [_BUCKET])

    run_available_now(
        installations.writeStream.foreachBatch(process_batch), lake, ORDERS_PREFIX
    )


def _count_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(_BUCKET, *PLACE_KEYS).agg(
        count("*").alias("n_orders"),
        count_if(col("fecha_terminacion").isNull()).alias("n_open"),
        F.max("recibido_en").alias("last_received"),
    )


def read_current_orders(lake: Lakehouse) -> DataFrame:
    """Return the current record for each order, as written by :func:`upsert_orders`."""
    uri = lake.uri("gold", ORDERS_PREFIX)
    schema = f"{SCHEMAS['installations']}, {_BUCKET} bigint"
    return scan_parquet_or_empty(lake.spark, uri, schema).drop(_BUCKET)


def read_orders_per_city(lake: Lakehouse) -> DataFrame:
    """Return the per-city order counts maintained by :func:`upsert_orders`."""
    uri = lake.uri("gold", COUNTS_PREFIX)
    counts = scan_parquet_or_empty(lake.spark, uri, _COUNTS_SCHEMA)
    return counts.groupBy(*PLACE_KEYS).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_open").alias("n_open"),
        F.max("last_received").alias("last_received"),
    )


def stream_installations_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    department: str = DEPARTMENT,
    run_date: date | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Clean, geocode and date-stamp new installations, appending each to gold exactly once."""
    return append_geocoded(
        stream_raw(spark, data_dir, "installations", batch_bytes),
        read_raw(spark, data_dir, "municipalities"),
        lake or Lakehouse.scratch(spark),
        department,
        run_date,
    )


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Incrementally upsert orders and return total and open order counts per city."""
    lake = lake or Lakehouse.scratch(spark)
    upsert_orders(stream_raw(spark, data_dir, "installations", batch_bytes), lake)
    return read_orders_per_city(lake)
