"""Detect taxi trips that pass validation but have anomalous distance, duration or charge ratios.

Each trip is compared with its peer group: trips with the same rate code and distance band.
Baselines use medians and quantile spreads because they are robust to outliers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    percentile,
    posexplode,
    struct,
    try_divide,
    when,
)

from lakeprep.functions.dates import seconds_between
from lakeprep.functions.numbers import finite_or_null
from lakeprep.models.segments import roll_up_segments, with_shrinkage_estimates
from lakeprep.operators.columns import with_computed
from lakeprep.plans.taxi import DROPOFF, MONTH, PICKUP, first_failed_rule
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

_PEER_GROUP_KEYS = ("ratecodeid", "_distance_band")
_QUANTILES = [0.025, 0.5, 0.975]
_QUANTILE_Z_SCORE = 1.96
_BINS_PER_LOG_UNIT = 50
# Floor the spread so that one standard deviation is about 15% even if all peers are identical.
_MIN_SPREAD = 0.15


def _ratios() -> dict[str, Column]:
    miles = col("trip_distance")
    fare = col("fare_amount")
    total = col("total_amount")
    tip = col("tip_amount")
    seconds = seconds_between(col(PICKUP), col(DROPOFF))
    return {
        "minutes_per_mile": try_divide(seconds, 60 * miles),
        "fare_per_mile": try_divide(fare, miles),
        "tipped_fare_to_fare": try_divide(fare + tip, fare),
        "untipped_total_to_fare": try_divide(total - tip, fare),
    }


def fit_trip_baselines(trips: DataFrame) -> DataFrame:
    """Compute the lower quantile, median and upper quantile of each log ratio per peer group.

    Quantiles are derived from histograms, which can be merged across tasks and peer groups.
    """
    ratio_names = list(_ratios())
    bins = [F.round(col(f"_log_{name}") * _BINS_PER_LOG_UNIT) for name in ratio_names]
    histograms = (
        _with_log_ratios(_with_distance_band(trips))
        .select(*_PEER_GROUP_KEYS, posexplode(array(*bins)).alias("ratio", "bin"))
        .groupBy(*_PEER_GROUP_KEYS, "ratio", "bin")
        .count()
        .withColumn("n_rows", when(col("ratio") == 0, col("count")))
    )
    quantile_exprs = [
        percentile(
            when(col("ratio") == index, col("bin") / _BINS_PER_LOG_UNIT),
            _QUANTILES,
            col("count"),
        )
        for index in range(len(ratio_names))
    ]
    baseline = array(
        *(expr[index] for expr in quantile_exprs for index in range(len(_QUANTILES)))
    )
    return stage(
        roll_up_segments(histograms, _PEER_GROUP_KEYS, baseline.alias("normal")),
        "normal_trips",
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score``, ``measure``, ``observed`` and ``typical`` for a trip's most anomalous ratio.

    The score is the absolute robust z-score relative to the peer group median.
    """
    ratios = _ratios()
    scores = {f"_score_{name}": _robust_z_score(name) for name in ratios}
    score_structs = [
        struct(
            col(f"_score_{name}").alias("score"),
            lit(name).alias("measure"),
            ratio.alias("observed"),
            exp(_baseline_quantiles(name)[1]).alias("typical"),
        )
        for name, ratio in ratios.items()
    ]
    enriched = with_shrinkage_estimates(
        _with_distance_band(trips), baselines, _PEER_GROUP_KEYS, "normal"
    )
    return (
        with_computed(_with_log_ratios(enriched), scores)
        .withColumns({"score": greatest(*scores), "worst": greatest(*score_structs)})
        .select(
            *trips.columns, "score", "worst.measure", "worst.observed", "worst.typical"
        )
    )


def _robust_z_score(ratio_name: str) -> Column:
    low, median, high = _baseline_quantiles(ratio_name)
    deviation = col(f"_log_{ratio_name}") - median
    spread = (
        when(deviation > 0, high - median).otherwise(median - low) / _QUANTILE_Z_SCORE
    )
    return F.abs(deviation) / greatest(spread, lit(_MIN_SPREAD))


def _baseline_quantiles(ratio_name: str) -> list[Column]:
    offset = list(_ratios()).index(ratio_name) * len(_QUANTILES)
    return [col("normal")[offset + index] for index in range(len(_QUANTILES))]


def _with_distance_band(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_distance_band", floor(2 * log2("trip_distance")))


def _with_log_ratios(trips: DataFrame) -> DataFrame:
    """Add the log of each finite ratio, substituting a small epsilon for non-positive values."""
    ratios = {f"_log_{name}": ratio for name, ratio in _ratios().items()}
    positive_ratios = {
        name: when(col(name) <= 0, 1e-3).otherwise(col(name)) for name in ratios
    }
    log_ratios = {
        name: log(finite_or_null(ratio)) for name, ratio in positive_ratios.items()
    }
    return trips.withColumns(ratios).withColumns(log_ratios)


def taxi_unusual_trips(
    spark: SparkSession, data_dir: str, *, month: date = MONTH, min_score: float = 5.0
) -> DataFrame:
    """Return valid trips scoring at least ``min_score``, each with its most anomalous ratio."""
    trips = read_raw(spark, data_dir, "taxi_trips").filter(
        first_failed_rule(month).isNull()
    )
    return score_trips(trips, fit_trip_baselines(trips)).filter(
        col("score") >= min_score
    )
