"""Streaming deduplication of sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lakeprep.functions.dates import to_year_month, parse_iso_day
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.sales import LINE_COLUMNS
from lakeprep.sources.raw import SCHEMAS
from lakeprep.streaming.batches import append_deduplicated, read_batches
from lakeprep.streaming.runner import run_available_now, stream_raw

LINES_PREFIX = "sales_lines_stream"


def append_distinct_sales(sales: DataFrame, lake: Lakehouse) -> None:
    """Append streamed sales lines to the gold zone, dropping duplicates however late they arrive.

    Duplicates within a batch are combined map-side before the shuffle. A duplicate has the same
    order month as the original, so only the month partitions present in the batch are scanned.
    """
    order_month = coalesce(to_year_month(parse_iso_day(col("order_date"))), lit(0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.withColumn("order_month", order_month)
        uri = lake.uri("gold", LINES_PREFIX)
        append_deduplicated(
            lines, uri, batch_id, keys=batch_df.columns, partition="order_month"
        )

    run_available_now(sales.writeStream.foreachBatch(process_batch), lake, LINES_PREFIX)


def stream_sales_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream sales lines to gold, dropping exact duplicates across batches and restarts."""
    lake = lake or Lakehouse.scratch(spark)
    append_distinct_sales(stream_raw(spark, data_dir, "sales_raw", batch_bytes), lake)
    lines = read_batches(spark, lake.uri("gold", LINES_PREFIX), SCHEMAS["sales_raw"])
    return lines.select(*LINE_COLUMNS)
