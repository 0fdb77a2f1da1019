"""Groups of customers linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    trim,
)

from lakeprep.operators.components import connected_components
from lakeprep.operators.groups import top_per_group, with_group_min_and_size
from lakeprep.sources.raw import read_raw


def equipment_groups(installations: DataFrame, max_holders: int) -> DataFrame:
    """Label each customer with the minimum ID and size of their connected component.

    Customers are linked by shared serials. A serial seen with more than ``max_holders`` customers
    is treated as a placeholder and creates no edges.
    """
    customer_rows = installations.filter(col("id_cliente").isNotNull())
    components = connected_components(_shared_device_edges(customer_rows, max_holders))
    groups = with_group_min_and_size(components, "component", "node")
    customers = customer_rows.select("id_cliente").distinct()
    return customers.join(groups, col("id_cliente") == col("node"), "left").select(
        "id_cliente",
        coalesce("leader", "id_cliente").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _shared_device_edges(installations: DataFrame, max_holders: int) -> DataFrame:
    """Build edges from each device's lowest customer ID to the others, rather than all pairs."""
    assignments = installations.select(trim("serial").alias("serial"), "id_cliente")
    holders = assignments.filter(col("serial") != "").distinct()
    # max_holders + 1 rows are enough to detect a placeholder, so avoid collecting the rest.
    shared_devices = (
        top_per_group(holders, ["serial"], ["id_cliente"], max_holders + 1)
        .groupBy("serial")
        .agg(collect_list("id_cliente").alias("holders"))
        .filter(size("holders").between(2, max_holders))
    )
    edges = shared_devices.select(
        array_min("holders").alias("src"), explode("holders").alias("dst")
    )
    return edges.filter(col("src") != col("dst"))


def customer_equipment_groups(
    spark: SparkSession, data_dir: str, *, max_holders: int = 20
) -> DataFrame:
    """Group customers transitively linked by shared devices, to trace reused equipment."""
    return equipment_groups(read_raw(spark, data_dir, "installations"), max_holders)
