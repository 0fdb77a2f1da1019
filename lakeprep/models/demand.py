"""Weekly installation forecasts per department.

Most departments have too few orders to estimate their own trend and seasonality. Both are fitted on
the national total, which is then allocated top-down by each department's recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_diff,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
)

from lakeprep.functions.dates import parse_date
from lakeprep.operators.columns import with_computed
from lakeprep.plans.installations import DATE_FORMATS
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

_WEEKS_PER_YEAR = 365.25 / 7
_TREND_HALF_LIFE_WEEKS = 52
_SHARE_HALF_LIFE_WEEKS = 26
# Approximate weeks of history needed to estimate the level, trend and seasonal sine and cosine.
_MIN_HISTORY_WEEKS = np.array([0, 20, 78, 78])


def count_weekly_orders(
    installations: DataFrame, since: date, origin: date
) -> DataFrame:
    """Count distinct orders per department and ``week``; week 0 starts on ``origin``."""
    date_columns = {"start": parse_date(col("fecha_instalacion"), DATE_FORMATS)}
    orders = with_computed(
        installations.dropna(subset=["id_orden", "departamento"]), date_columns
    )
    week = floor(date_diff("start", lit(origin)) / 7).cast("int")
    return (
        orders.filter(col("start") >= since)
        .groupBy("departamento", week.alias("week"))
        .agg(count_distinct("id_orden").alias("n_orders"))
    )


def forecast_weeks(counts: DataFrame, n_weeks: int) -> DataFrame:
    """Fit on the weeks before week 0 and return forecasts alongside the later ``actual`` counts.

    ``expected`` is the mean, which is additive across departments. ``forecast`` is the median,
    which minimizes the mean absolute error.
    """
    week, n_orders = col("week"), col("n_orders")
    history = counts.filter(week < 0)
    # Collects only one row per week, regardless of the number of orders and departments.
    national_forecast = extrapolate(
        dict(history.groupBy("week").agg(F.sum(n_orders)).collect()), n_weeks
    )
    recent_orders = F.sum(n_orders * F.pow(2.0, week / _SHARE_HALF_LIFE_WEEKS))
    departments = history.groupBy("departamento").agg(recent_orders.alias("recent"))
    share = coalesce(
        try_divide("recent", history.agg(recent_orders).scalar()), lit(0.0)
    )
    return (
        departments.select(
            "*", posexplode(lit(national_forecast)).alias("week", "national")
        )
        .join(
            counts.filter(week.between(0, n_weeks - 1)),
            ["departamento", "week"],
            "left",
        )
        .select(
            "departamento",
            "week",
            coalesce(n_orders, lit(0)).alias("actual"),
            (share * col("national")).alias("expected"),
        )
        .withColumn("forecast", _poisson_median(col("expected")))
    )


def _poisson_median(mean: Column) -> Column:
    approximation = floor(mean + 1 / 3 - try_divide(lit(0.02), mean))
    return greatest(approximation, lit(0)).cast("double")


def extrapolate(totals: dict[int, int], n_weeks: int) -> list[float]:
    """Extrapolate weekly ``totals``, keyed by negative week numbers, from week 0 onward.

    Fits a linear trend plus yearly seasonality, weighting recent weeks more. Each term has a ridge
    penalty that decays as the history becomes long enough to estimate it. Counts are square-root
    transformed to stabilize their variance.
    """
    past_weeks = np.arange(min(totals, default=-1), 0)
    weeks = np.concatenate([past_weeks, np.arange(n_weeks)])
    angle = 2 * np.pi * weeks / _WEEKS_PER_YEAR
    features = [np.ones(len(weeks)), weeks, np.sin(angle), np.cos(angle)]
    x_train, x_future = np.split(np.column_stack(features), [len(past_weeks)])
    sqrt_totals = np.sqrt([totals.get(week, 0) for week in past_weeks])
    weights = np.sqrt(2.0 ** (past_weeks / _TREND_HALF_LIFE_WEEKS))
    design_matrix = np.vstack(
        [
            x_train * weights[:, None],
            np.diag((_MIN_HISTORY_WEEKS / len(past_weeks)) ** 6),
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.pad(sqrt_totals * weights, (0, len(features)))
    )[0]
    return (np.maximum(x_future @ coefficients, 0) ** 2).tolist()


def forecast_department_installations(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2021, 1, 4),
    origin: date = date(2024, 12, 30),
    n_weeks: int = 8,
) -> DataFrame:
    """Forecast each department's weekly installations from ``origin`` onward, for crew planning."""
    counts = count_weekly_orders(
        read_raw(spark, data_dir, "installations"), since, origin
    )
    return forecast_weeks(stage(counts, "weekly_orders"), n_weeks).select(
        "departamento",
        date_add(lit(origin), col("week") * 7).alias("week_start"),
        "actual",
        "forecast",
    )
