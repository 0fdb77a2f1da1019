"""Load sales order lines into a raw table and a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, isnull

from lakeprep.functions.dates import parse_iso_day
from lakeprep.functions.labels import first_matching_label
from lakeprep.functions.numbers import fits_int32, is_finite
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.promotion import load_raw_table
from lakeprep.sources.raw import read_raw

RAW_TABLE = "sales.sales_data_raw"
CLEAN_TABLE = "sales.sales_data_clean"
QUARANTINE_TABLE = "sales.sales_data_quarantine"
DECLARED_SCHEMA = """
    order_id int, customer_id int, product string, quantity int, price double, order_date string
"""
LINE_COLUMNS = ("order_id", "customer_id", "product", "quantity", "price", "order_date")


def load_clean_sales(sales: DataFrame, lake: Lakehouse) -> DataFrame:
    """Publish deduplicated order lines with an ``n_copies`` count, and quarantine invalid rows."""
    reject_reason = first_matching_label(
        {
            "missing_value": greatest(*map(isnull, LINE_COLUMNS)),
            "bad_quantity": ~fits_int32(col("quantity")),
            "bad_price": ~is_finite(col("price")),
            "bad_date": parse_iso_day(col("order_date")).isNull(),
        }
    )
    rejected_df = sales.filter(reject_reason.isNotNull()).withColumn(
        "reason", reject_reason
    )
    lake.publish_table(rejected_df, QUARANTINE_TABLE)
    valid_df = sales.filter(reject_reason.isNull()).withColumns(
        {
            "quantity": col("quantity").cast("int"),
            "order_date": col("order_date").cast("date"),
        }
    )
    deduplicated_df = valid_df.groupBy(*LINE_COLUMNS).agg(count("*").alias("n_copies"))
    return lake.publish_table(deduplicated_df, CLEAN_TABLE)


def sales_raw_load(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Load raw sales with the declared schema, without cleaning, and return the published table."""
    lake = lake or Lakehouse.scratch(spark)
    return load_raw_table(
        read_raw(spark, data_dir, "sales_raw"), DECLARED_SCHEMA, lake, RAW_TABLE
    )


def sales_clean_load(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the clean sales table, excluding duplicate and invalid rows."""
    lake = lake or Lakehouse.scratch(spark)
    return load_clean_sales(read_raw(spark, data_dir, "sales_raw"), lake)
