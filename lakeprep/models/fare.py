"""Taxi fare prediction.

A fare is a base fare plus a rate per mile. Both depend on the rate code and, through traffic, on
the hour; a flat fare is the special case of a zero rate. The model fits one linear regression per
rate code and hour. Where trips are few, each fit is shrunk towards its rate code's fit, which is in
turn shrunk towards the global fit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, hour, lit, try_divide, when

from lakeprep.models.segments import roll_up_segments, with_shrinkage_estimates
from lakeprep.plans.taxi import MAX_MILES, PICKUP
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

MAX_FARE = 1000

_SEGMENT_KEYS = ("ratecodeid", "_hour")


def fit_fare_regressions(trips: DataFrame) -> DataFrame:
    """Fit each segment's ``line`` (intercept, slope) by weighted least squares in a single pass.

    Weights decrease with distance and fare because errors grow with both. This also bounds the
    influence of data entry errors.
    """
    miles = col("trip_distance")
    fare = col("fare_amount")
    weight = 1 / ((miles + 1) * (fare + 5))
    terms = {"x": miles, "y": fare, "xx": miles * miles, "xy": miles * fare}
    weighted_sums = (
        _with_hour(trips)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.sum(weight).alias("weight"),
            *(F.sum(weight * term).alias(name) for name, term in terms.items()),
        )
    )
    x, y, xx, xy = (F.sum(name) / F.sum("weight") for name in terms)
    variance = xx - x * x
    slope = when(variance > 1e-9, try_divide(xy - x * y, variance)).otherwise(0.0)
    coefficients = array(y - slope * x, slope)
    return stage(
        roll_up_segments(weighted_sums, _SEGMENT_KEYS, coefficients.alias("line")),
        "fare_lines",
    )


def predict_fares(trips: DataFrame, regressions: DataFrame) -> DataFrame:
    """Append ``predicted_fare``, which is non-negative and null only if no regression was fitted."""
    base_fare = col("line")[0]
    rate_per_mile = col("line")[1]
    fare = base_fare + rate_per_mile * col("trip_distance")
    return with_shrinkage_estimates(
        _with_hour(trips), regressions, _SEGMENT_KEYS, "line"
    ).select(
        *trips.columns, when(fare < 0, 0.0).otherwise(fare).alias("predicted_fare")
    )


def _with_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_hour", hour(PICKUP))


def predict_taxi_fare(
    spark: SparkSession, data_dir: str, *, train_before: date = date(2025, 1, 25)
) -> DataFrame:
    """Train on trips before ``train_before`` and return actual and predicted fares for the rest."""
    miles = col("trip_distance")
    fare = col("fare_amount")
    trips = (
        read_raw(spark, data_dir, "taxi_trips")
        .filter((miles > 0) & (miles <= MAX_MILES) & (fare > 0) & (fare <= MAX_FARE))
        .select(PICKUP, "pulocationid", "dolocationid", "ratecodeid", miles, fare)
    )
    is_training = col(PICKUP) < lit(train_before).cast("timestamp_ntz")
    return predict_fares(
        trips.filter(~is_training), fit_fare_regressions(trips.filter(is_training))
    )
