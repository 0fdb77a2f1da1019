"""Taxi loads: promote a month of trips to gold, validate them and reload daily partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    trunc,
    zeroifnull,
)

from lakeprep.functions.labels import first_matching_label
from lakeprep.functions.numbers import finite_or_null
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.compare import subtract_rows
from lakeprep.plans.promotion import promote_to_table
from lakeprep.sinks.files import rebalance_partitions
from lakeprep.sinks.tables import overwrite_table_partitions
from lakeprep.sources.raw import raw_uri, read_raw

GOLD_TABLE = "gold.yellowtrip"
VALID_TABLE = "gold.yellowtrip_valid"
NET_TABLE = "gold.yellowtrip_net"
DAILY_TABLE = "gold.yellowtrip_by_day"
QUARANTINE_TABLE = "gold.yellowtrip_quarantine"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MONTH = date(2025, 1, 1)
MAX_MILES = 500
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add a ``pickup_date`` column derived from the pickup timestamp."""
    return trips.withColumn("pickup_date", col(PICKUP).cast("date"))


def first_failed_rule(month: date) -> Column:
    """Return the first validation rule a trip fails for the given month, or null if all pass."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    miles = col("trip_distance")
    total = col("total_amount")
    required = [
        pickup,
        dropoff,
        "pulocationid",
        "dolocationid",
        finite_or_null(miles),
        finite_or_null(total),
    ]
    rules = {
        "incomplete": greatest(*map(isnull, required)),
        "outside_month": trunc(pickup.cast("date"), "month") != month.replace(day=1),
        "bad_duration": dropoff <= pickup,
        "bad_distance": (miles <= 0) | (miles > MAX_MILES),
        "negative_total": total < 0,
    }
    return first_matching_label(rules)


def load_valid_trips(trips: DataFrame, lake: Lakehouse, month: date) -> DataFrame:
    """Publish valid trips, quarantine the rest, and return counts by vendor and verdict."""
    accepted, rejected = lake.publish_with_quarantine(
        trips.withColumn("verdict", first_failed_rule(month)),
        "verdict",
        VALID_TABLE,
        QUARANTINE_TABLE,
    )
    published = accepted.withColumn("verdict", lit("accepted")).unionByName(rejected)
    n_trips = count("*")
    return published.groupBy("vendorid", "verdict").agg(
        n_trips.alias("n_trips"),
        (n_trips / F.sum(n_trips).over(Window.partitionBy("vendorid"))).alias(
            "vendor_share"
        ),
    )


def net_trips(trips: DataFrame) -> DataFrame:
    """Remove each reversal and one matching trip, identical except for the sign of its amounts.

    A reversal has at least one negative amount and no positive ones. Null and NaN count as zero
    in this check.
    """
    amount_columns = (*CHARGE_COLUMNS, "total_amount")
    amounts = [nanvl(zeroifnull(name), lit(0.0)) for name in amount_columns]
    is_reversal = (least(*amounts) < 0) & (greatest(*amounts) <= 0)
    cancelled = trips.filter(is_reversal).withColumns(
        {name: -col(name) for name in amount_columns}
    )
    return subtract_rows(trips.filter(~is_reversal), cancelled)


def reload_days(trips: DataFrame, lake: Lakehouse, days: Sequence[date]) -> None:
    """Overwrite the partitions for ``days`` with deduplicated trips having a finite total >= 0."""
    # Unlike an IN list of dates, a range is pushed down to the Parquet scan as a timestamp filter.
    trips_in_range = with_pickup_date(trips).filter(
        col("pickup_date").between(min(days), max(days))
    )
    corrected = trips_in_range.filter(
        finite_or_null(col("total_amount")) >= 0
    ).distinct()
    rebalanced = rebalance_partitions(corrected, ["pickup_date"])
    overwrite_table_partitions(
        rebalanced, lake.qualify(DAILY_TABLE), "pickup_date", days
    )


def taxi_bronze_to_gold(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Promote the month's taxi trips unchanged from Parquet files to the gold table."""
    lake = lake or Lakehouse.scratch(spark)
    return promote_to_table(lake, raw_uri(data_dir, "taxi_trips"), GOLD_TABLE)


def taxi_validated_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    month: date = MONTH,
) -> DataFrame:
    """Promote valid trips, quarantine the rest, and report validation results per vendor."""
    lake = lake or Lakehouse.scratch(spark)
    return load_valid_trips(read_raw(spark, data_dir, "taxi_trips"), lake, month)


def taxi_net_load(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the trips, excluding reversals and the trips they cancel."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish_table(
        net_trips(read_raw(spark, data_dir, "taxi_trips")), NET_TABLE
    )


def taxi_reload_days(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lakehouse | None = None,
    days: Sequence[date] = (date(2025, 1, 10), date(2025, 1, 11), date(2025, 1, 12)),
) -> DataFrame:
    """Publish trips partitioned by pickup date, reload ``days``, and return daily counts."""
    lake = lake or Lakehouse.scratch(spark)
    trips = read_raw(spark, data_dir, "taxi_trips")
    lake.publish_table(
        with_pickup_date(trips), DAILY_TABLE, partition_by=["pickup_date"]
    )
    reload_days(trips, lake, days)
    return (
        lake.read_table(DAILY_TABLE)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("n_trips"),
            count_if(col("total_amount") < 0).alias("n_negative"),
        )
    )
