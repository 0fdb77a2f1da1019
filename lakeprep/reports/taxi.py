"""Taxi trip reports: revenue, routes and zones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, percentile_approx, when

from lakeprep.functions.dates import seconds_between
from lakeprep.functions.numbers import finite_or_null, is_finite, sum_positive
from lakeprep.operators.groups import top_per_group
from lakeprep.operators.joins import join_null_safe
from lakeprep.operators.pagerank import pagerank
from lakeprep.operators.quantiles import exact_medians
from lakeprep.plans.taxi import DROPOFF, PICKUP, with_pickup_date
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

ROUTE_KEYS = ("pulocationid", "dolocationid")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summary(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, refunds, tips and median duration per day and payment type.

    Trips are scanned once and pre-aggregated by duration; the sums and medians share that result.
    """
    keys = ["pickup_date", "payment_type"]
    amount_columns = ["charged", "refunded", "tips"]
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    duration = when(dropoff > pickup, seconds_between(pickup, dropoff))
    by_duration = with_pickup_date(trips).groupBy(*keys, duration.alias("value"))
    subtotals = by_duration.agg(
        count("*").alias("n"),
        sum_positive(col("total_amount")).alias("charged"),
        sum_positive(-col("total_amount")).alias("refunded"),
        sum_positive(col("tip_amount")).alias("tips"),
    )
    subtotals = stage(subtotals, "trip_durations")
    totals = (
        subtotals.groupBy(*keys)
        .sum("n", *amount_columns)
        .toDF(*keys, "n_trips", *amount_columns)
    )
    median_seconds = exact_medians(subtotals.drop(*amount_columns), keys, bin_width=60)
    median_minutes = median_seconds.select(
        *keys, (col("median") / 60).alias("median_minutes")
    )
    return join_null_safe(totals, median_minutes, keys, "left")


def top_routes(trips: DataFrame, n: int) -> DataFrame:
    """Rank each pickup zone's ``n`` most frequent destinations among trips with a positive fare."""
    paid_trips = trips.dropna(subset=ROUTE_KEYS).filter(
        finite_or_null(col("fare_amount")) > 0
    )
    n_trips = count("*")
    routes = paid_trips.groupBy(*ROUTE_KEYS).agg(
        n_trips.alias("n_trips"),
        (n_trips / F.sum(n_trips).over(Window.partitionBy("pulocationid"))).alias(
            "trip_share"
        ),
        avg("fare_amount").alias("mean_fare"),
    )
    sort_order = [desc("n_trips"), "dolocationid"]
    return top_per_group(
        routes, ["pulocationid"], sort_order, n, rank="route_rank"
    ).select(
        "pulocationid",
        "route_rank",
        "dolocationid",
        "n_trips",
        "trip_share",
        "mean_fare",
    )


def zone_ranks(trips: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank in the trip graph."""
    edges = (
        trips.dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )
    return pagerank(edges).toDF("zone_id", "n_out", "n_in", "score")


def zone_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of the finite distances and totals of every pickup zone, in one pass."""
    unpivoted = trips.unpivot(
        "pulocationid", ["trip_distance", "total_amount"], "measure", "value"
    )
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        unpivoted.filter(is_finite(col("value")))
        .groupBy("pulocationid", "measure")
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def taxi_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue, refunds and trip duration per day and payment type."""
    return daily_summary(read_raw(spark, data_dir, "taxi_trips"))


def taxi_top_routes(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Find the most frequent destinations of every pickup zone, with their share and mean fare."""
    return top_routes(read_raw(spark, data_dir, "taxi_trips"), n)


def taxi_zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the route graph, weighted by trip count."""
    return zone_ranks(read_raw(spark, data_dir, "taxi_trips"))


def approx_taxi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of distance and total charge per pickup zone."""
    return zone_quantiles(read_raw(spark, data_dir, "taxi_trips"))
