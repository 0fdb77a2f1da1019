"""Streaming aggregation of taxi trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lakeprep.functions.dates import truncate_to_hour, to_year_month
from lakeprep.functions.numbers import sum_positive
from lakeprep.lakehouse import Lakehouse
from lakeprep.plans.taxi import PICKUP
from lakeprep.sinks.merge import Upsert
from lakeprep.sources.files import scan_parquet_or_empty
from lakeprep.streaming.batches import upsert_batch
from lakeprep.streaming.runner import run_available_now, stateful_session, stream_raw

TOTALS_PREFIX = "hourly_pickups_stream"

# Trip counts increase monotonically, so the row with the highest count is the latest version.
_TOTALS_UPSERT = Upsert(
    ["hour_start", "pulocationid"], order_by=["n_trips"], partition="month"
)


def maintain_hourly_pickups(trips: DataFrame, lake: Lakehouse) -> DataFrame:
    """Upsert trip counts and fare totals per hour and pickup zone, and read them back.

    There is no watermark, so late trips are never dropped. The state holds one row per hour and
    zone, so it grows with the time range rather than the number of trips.
    """
    uri = lake.uri("gold", TOTALS_PREFIX)
    totals = (
        trips.filter(col(PICKUP).isNotNull())
        .groupBy(truncate_to_hour(col(PICKUP)).alias("hour_start"), "pulocationid")
        .agg(
            count("*").alias("n_trips"), sum_positive(col("fare_amount")).alias("fares")
        )
        .withColumn("month", to_year_month(col("hour_start")))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            _TOTALS_UPSERT, batch_df, uri, lake.uri("staging", TOTALS_PREFIX), batch_id
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(process_batch)
    run_available_now(writer, lake, TOTALS_PREFIX)
    return scan_parquet_or_empty(lake.spark, uri, totals.schema).drop("month")


def stream_taxi_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    batch_bytes: int | None = None,
    state_partitions: int = 8,
) -> DataFrame:
    """Incrementally aggregate hourly pickups and fares per zone, including late-arriving trips.

    ``state_partitions`` is fixed on the first run for the lifetime of the checkpoint.
    """
    session = stateful_session(spark, state_partitions)
    trips = stream_raw(session, data_dir, "taxi_trips", batch_bytes)
    return maintain_hourly_pickups(trips, lake or Lakehouse.scratch(spark))
