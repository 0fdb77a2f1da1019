"""Track the current state of installation orders, which are redelivered on every change."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    when,
)

from lakeprep.defaults import DEPARTMENT
from lakeprep.functions.dates import parse_date
from lakeprep.functions.labels import all_matching_labels, first_matching_label
from lakeprep.functions.names import column
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.columns import with_computed
from lakeprep.operators.groups import latest_per_key, row_version
from lakeprep.plans.installations import DATE_FORMATS
from lakeprep.sinks.files import write_parquet
from lakeprep.sinks.merge import StagedRows, Upsert, stage_rows
from lakeprep.sources.raw import read_raw

ORDERS_TABLE = "gold.current_orders"
ORDERS_UPSERT = Upsert(
    keys=["id_orden"], order_by=["recibido_en"], partition="order_bucket"
)
COMPARED_COLUMNS = (
    "id_cliente",
    "ciudad",
    "producto",
    "serial",
    "fecha_instalacion",
    "fecha_terminacion",
    "observaciones",
)

_MIN_BUCKET_BITS = 20
_LEADING_BITS = 6


def received_before(cutoff_date: date) -> Column:
    """Return a predicate for rows received before the start of ``cutoff_date``."""
    return col("recibido_en") < lit(cutoff_date).cast("timestamp_ntz")


def current_orders(installations: DataFrame) -> DataFrame:
    """Return the latest row for each order, excluding rows with a null order ID."""
    valid_df = installations.filter(col("id_orden").isNotNull())
    return latest_per_key(valid_df, ORDERS_UPSERT.keys, ORDERS_UPSERT.order_by)


def service_periods(installations: DataFrame) -> DataFrame:
    """Return current orders with a ``start`` date and an ``end`` that is null or on or after it.

    ``observaciones`` is dropped first: as the last tie-breaker, it cannot affect any other column.
    """
    dates = {
        "start": parse_date(col("fecha_instalacion"), DATE_FORMATS),
        "end": parse_date(col("fecha_terminacion"), DATE_FORMATS),
    }
    orders = with_computed(current_orders(installations.drop("observaciones")), dates)
    return orders.filter(coalesce("end", "start") >= col("start"))


def bucket_orders(installations: DataFrame) -> DataFrame:
    """Drop rows with a null order ID, and add the bucket partition column."""
    return installations.dropna(subset="id_orden").withColumn(
        ORDERS_UPSERT.partition, _order_bucket()
    )


def _order_bucket() -> Column:
    """Return the lower bound of the order's ID range, so new orders touch only the last bucket.

    Each range spans about a million IDs or 1/64 of the IDs with the same bit length, whichever is
    larger. Bucket size thus grows with the table, capping the bucket count at a few thousand.
    """
    order_id = col("id_orden")
    top_bit = coalesce(log2(order_id).cast("int"), lit(63))
    low_bits = greatest(top_bit - _LEADING_BITS, lit(_MIN_BUCKET_BITS))
    return order_id.bitwiseAND(
        call_function("shiftleft", lit(-1).cast("bigint"), low_bits)
    )


def start_orders_table(
    installations: DataFrame, lake: Lakehouse, name: str = "initial"
) -> None:
    """Create or replace the current orders table from a full extract."""
    _quarantine_null_order_ids(installations, lake, name)
    orders = bucket_orders(current_orders(installations))
    lake.publish_table(orders, ORDERS_TABLE, partition_by=[ORDERS_UPSERT.partition])


def merge_delivery(delivery: DataFrame, lake: Lakehouse, name: str) -> None:
    """Upsert a delivery into the current orders table, tolerating late or replayed data.

    The source is read only once. Rows with a null order ID are quarantined under ``name``.
    """
    bucket_col = ORDERS_UPSERT.partition
    observation = Observation()
    observed_df = delivery.observe(
        observation, ORDERS_UPSERT.oldest_version().alias("oldest")
    )
    staged_df, buckets = stage_rows(
        observed_df.withColumn(bucket_col, _order_bucket()), bucket_col
    )
    _quarantine_null_order_ids(staged_df.drop(bucket_col), lake, name)
    valid_rows = StagedRows(staged_df.dropna(subset="id_orden"), buckets)
    ORDERS_UPSERT.into_table(
        valid_rows, lake.qualify(ORDERS_TABLE), observation.get["oldest"]
    )


def read_orders_table(lake: Lakehouse) -> DataFrame:
    """Read the current orders table without its partition column."""
    return lake.read_table(ORDERS_TABLE).drop(ORDERS_UPSERT.partition)


def _quarantine_null_order_ids(df: DataFrame, lake: Lakehouse, name: str) -> None:
    uri = lake.uri("quarantine", "unidentified_orders", f"delivery={name}")
    write_parquet(df.filter(col("id_orden").isNull()), uri)


def order_changes(installations: DataFrame, department: str, since: date) -> DataFrame:
    """Return a department's orders that were added, removed or changed on or after ``since``.

    A single aggregation computes each order's old and new state, avoiding a join. Rows from other
    departments matter only if they supersede this department's rows. Tie-breakers after
    ``departamento`` cannot affect that, so they are nulled in those rows to reduce shuffle size.
    """
    tie_breakers = installations.drop(
        *ORDERS_UPSERT.keys, *ORDERS_UPSERT.order_by
    ).columns
    cols_to_null = tie_breakers[tie_breakers.index("departamento") + 1 :]
    orders = installations.filter(col("id_orden").isNotNull()).withColumns(
        {
            name: when(col("departamento") == department, column(name))
            for name in cols_to_null
        }
    )
    version = row_version(orders, ORDERS_UPSERT.keys, ORDERS_UPSERT.order_by)
    states = orders.groupBy("id_orden").agg(
        F.max(when(received_before(since), version)).alias("old"),
        F.max(version).alias("new"),
    )
    old, new = col("old"), col("new")
    was_in_dept, is_in_dept = (
        state["departamento"].eqNullSafe(department) for state in (old, new)
    )
    changed_cols = all_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in COMPARED_COLUMNS}
    )
    change_kind = first_matching_label(
        {"added": ~was_in_dept, "removed": ~is_in_dept, "changed": changed_cols != ""}
    )
    return states.filter((was_in_dept | is_in_dept) & change_kind.isNotNull()).select(
        "id_orden",
        change_kind.alias("change_kind"),
        when(was_in_dept & is_in_dept, changed_cols).alias("changed_columns"),
    )


def installations_load_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    department: str = DEPARTMENT,
    since: date = date(2024, 7, 1),
) -> DataFrame:
    """Return the orders that a new load adds, removes or changes in a department's table."""
    return order_changes(read_raw(spark, data_dir, "installations"), department, since)
