"""Maintenance jobs for an existing lakehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.compare import diff_rows
from lakeprep.plans import installations, orders, taxi
from lakeprep.plans.promotion import promote_deliveries
from lakeprep.sinks.compaction import TARGET_FILE_BYTES, compact_files
from lakeprep.sinks.erasure import Erasure
from lakeprep.sources.files import require_input, scan_parquet
from lakeprep.sources.raw import SCHEMAS, read_raw
from lakeprep.storage import join_uri

DIFFERENCES_TABLE = "reports.yellowtrip_differences"


def merge_installation_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse,
    name: str,
    initial: bool = False,
) -> DataFrame:
    """Upsert a delivery into the current orders table, tolerating late or replayed data.

    ``name`` identifies the delivery in quarantine. If ``initial`` is set, the table is recreated.
    """
    delivery = read_raw(spark, data_dir, "installations")
    write_delivery = orders.start_orders_table if initial else orders.merge_delivery
    write_delivery(delivery, lake, name)
    return orders.read_orders_table(lake)


def load_taxi_deliveries(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse, deliveries: Sequence[str]
) -> DataFrame:
    """Load Parquet deliveries in ``data_dir`` into the gold trips table, handling schema drift."""
    uris = [join_uri(data_dir, delivery) for delivery in deliveries]
    return promote_deliveries(lake, uris, SCHEMAS["taxi_trips"], taxi.GOLD_TABLE)


def verify_taxi_gold(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse
) -> DataFrame:
    """Compare the gold trips with their source row by row, and publish the rows that differ."""
    bronze = read_raw(spark, data_dir, "taxi_trips")
    gold = lake.read_table(taxi.GOLD_TABLE)
    return lake.publish_table(
        diff_rows(bronze, gold, "n_bronze", "n_gold"), DIFFERENCES_TABLE
    )


def erase_customers(
    requests: DataFrame, lake: Lakehouse, prefix: str, table: str
) -> DataFrame:
    """Erase each requested ``id_cliente`` from a bronze prefix and a table; return the table."""
    require_input(lake.spark, lake.uri("bronze", prefix))
    erasure = Erasure(requests, "id_cliente")
    erasure.from_table(lake.qualify(table))
    erasure.from_files(lake.uri("bronze", prefix))
    return lake.read_table(table)


def erase_listed_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse,
    prefix: str = installations.BRONZE_PREFIX,
    table: str = installations.GOLD_TABLE,
) -> DataFrame:
    """Read ``id_cliente`` values from Parquet, and erase those customers from bronze and gold."""
    return erase_customers(scan_parquet(spark, data_dir), lake, prefix, table)


def compact_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    partition: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in place for a dataset with a single partition column."""
    return compact_files(spark, data_dir, partition, target_bytes)
