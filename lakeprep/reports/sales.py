"""Sales reports: revenue by month and product, and a summary per customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    grouping,
    lit,
    struct,
    trunc,
    when,
)

from lakeprep.functions.dates import parse_iso_day
from lakeprep.functions.numbers import finite_or_null, fits_int32
from lakeprep.operators.cleaning import fill_missing
from lakeprep.plans.installations import UNSPECIFIED_PRODUCT
from lakeprep.plans.sales import LINE_COLUMNS
from lakeprep.sources.raw import read_raw


def priced_lines(sales: DataFrame) -> DataFrame:
    """Return deduplicated order lines with a valid quantity, price and date, adding ``amount``."""
    is_valid = (
        fits_int32(col("quantity"))
        & (finite_or_null(col("price")) >= 0)
        & parse_iso_day(col("order_date")).isNotNull()
    )
    return (
        sales.filter(is_valid)
        .withColumn("order_date", col("order_date").try_cast("date"))
        .select(*LINE_COLUMNS)
        .distinct()
        .withColumn("amount", col("quantity") * col("price"))
    )


def revenue_rollup(order_lines: DataFrame) -> DataFrame:
    """Roll up order lines by month and product, by month and overall, labelled by ``grain``."""
    quantity = col("quantity")
    amount = col("amount")
    lines_with_month = fill_missing(
        order_lines, {"product": UNSPECIFIED_PRODUCT}
    ).withColumn("month_start", trunc("order_date", "month"))
    rollup_level = grouping("month_start") + grouping("product")
    totals = lines_with_month.rollup("month_start", "product").agg(
        count("*").alias("n_lines"),
        count_distinct("order_id").alias("n_orders"),
        F.sum(quantity).alias("net_units"),
        F.sum(when(quantity > 0, amount).otherwise(0.0)).alias("sold"),
        F.sum(when(quantity < 0, F.abs(amount)).otherwise(0.0)).alias("returned"),
        lit(["product", "month", "total"])[rollup_level].alias("grain"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def customer_summary(order_lines: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's first and last order dates, order count, spend and top product.

    Grouping sets aggregate by order and by product in one shuffle, which spreads a large customer
    over many tasks and avoids joining two separate aggregates.
    """
    purchases = order_lines.filter(
        col("customer_id").isNotNull() & (col("quantity") > 0)
    )
    subtotals = purchases.groupingSets(
        [("customer_id", "order_id"), ("customer_id", "product")],
        "customer_id",
        "order_id",
        "product",
    ).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("quantity").alias("units"),
        when(grouping("product") == 0, F.sum("amount")).alias("spend"),
    )
    product_sort_key = when(
        col("product").isNotNull(), struct(-col("units"), "product")
    )
    return subtotals.groupBy("customer_id").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        date_diff(lit(as_of), F.max("last_order")).alias("days_since_last"),
        count("order_id").alias("n_orders"),
        F.sum("spend").alias("spend"),
        F.min(product_sort_key)["product"].alias("top_product"),
    )


def sales_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, sales and returns by month and product, with monthly and grand totals."""
    return revenue_rollup(priced_lines(read_raw(spark, data_dir, "sales_raw")))


def sales_customer_summary(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report each customer's recency, order count, spend and most purchased product."""
    order_lines = priced_lines(read_raw(spark, data_dir, "sales_raw"))
    return customer_summary(order_lines, run_date or date.today())
