"""Evaluate the models on held-out data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from lakeprep.functions.sql import date_sql
from lakeprep.models.demand import extrapolate, forecast_department_installations
from lakeprep.models.fare import predict_taxi_fare
from lakeprep.models.product import predict_missing_product
from lakeprep.models.segments import SHRINKAGE_ROWS, with_shrinkage_estimates
from lakeprep.models.termination import predict_early_termination
from lakeprep.models.unusual_trips import taxi_unusual_trips
from lakeprep.plans.sql import SERVICE_PERIODS_SQL
from lakeprep.sources.rows import from_rows
from tests.compare import assert_matches_sql, assert_rows, sql_rows
from tests.raw_tables import write_table

LABELLED_ROWS_FILTER = "recibido_en < DATE '2024-09-01' AND producto IS NOT NULL"
VALID_TRIP_FILTER = "trip_distance > 0 AND trip_distance <= 500 AND fare_amount > 0 AND fare_amount <= 1000"
WEEKLY_ORDERS_SQL = f"""
SELECT departamento, date_trunc('week', {date_sql("fecha_instalacion")})::DATE AS week_start,
       count(DISTINCT id_orden) AS n_orders
FROM installations
WHERE id_orden IS NOT NULL AND departamento IS NOT NULL AND week_start >= '2021-01-04' GROUP BY ALL
"""


def test_predicts_known_product_for_unlabelled_and_holdout_rows(spark, any_dir):
    predictions = predict_missing_product(spark, any_dir)
    assert_matches_sql(
        predictions.drop("predicted_product"),
        any_dir,
        f"SELECT id_orden, recibido_en, serial, producto FROM installations WHERE NOT ({LABELLED_ROWS_FILTER})",
    )
    labels = sql_rows(
        any_dir, f"SELECT producto FROM installations WHERE {LABELLED_ROWS_FILTER}"
    )
    assert set(map(tuple, predictions.select("predicted_product").collect())) <= set(
        labels
    )


def test_product_model_beats_majority_class_baseline(spark, data_dir):
    [(majority_class,)] = sql_rows(
        data_dir,
        f"SELECT mode(producto) FROM installations WHERE {LABELLED_ROWS_FILTER}",
    )
    pdf = predict_missing_product(spark, data_dir).dropna(subset="producto").toPandas()
    accuracy = (pdf.predicted_product == pdf.producto).mean()
    assert accuracy >= (pdf.producto == majority_class).mean() + 0.35


def test_predicts_termination_probability_for_every_holdout_order(spark, any_dir):
    risks = predict_early_termination(spark, any_dir)
    assert_matches_sql(
        risks.drop("risk"),
        any_dir,
        f"""SELECT id_orden, coalesce(ended - began <= 180, false) AS ended_early
            FROM ({SERVICE_PERIODS_SQL}) WHERE began BETWEEN '2024-01-01' AND '2024-08-31'""",
    )
    assert all(0 < row.risk < 1 for row in risks.collect())


def test_termination_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    pdf = predict_early_termination(spark, data_dir).toPandas()
    n_positive = pdf.ended_early.sum()
    n_negative = (~pdf.ended_early).sum()
    roc_auc = (
        pdf.risk.rank()[pdf.ended_early].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc >= 0.68
    assert pdf.risk.mean() == pytest.approx(pdf.ended_early.mean(), abs=0.03)


def test_predicts_fare_for_every_holdout_trip(spark, any_dir):
    fares = predict_taxi_fare(spark, any_dir)
    assert_matches_sql(
        fares.drop("predicted_fare"),
        any_dir,
        f"""SELECT tpep_pickup_datetime, pulocationid, dolocationid, ratecodeid, trip_distance,
                   fare_amount
            FROM taxi_trips WHERE {VALID_TRIP_FILTER} AND tpep_pickup_datetime >= '2025-01-25'""",
    )
    assert all(0 <= row.predicted_fare < math.inf for row in fares.collect())


def test_fare_model_beats_median_baseline(spark, data_dir):
    train_filter = f"{VALID_TRIP_FILTER} AND tpep_pickup_datetime < '2025-01-25'"
    [(median,)] = sql_rows(
        data_dir, f"SELECT median(fare_amount) FROM taxi_trips WHERE {train_filter}"
    )
    pdf = predict_taxi_fare(spark, data_dir).toPandas()
    mae = (pdf.predicted_fare - pdf.fare_amount).abs().mean()
    assert mae <= 0.3 * (median - pdf.fare_amount).abs().mean()


def test_models_handle_empty_training_set(spark, tmp_path):
    holdout_time = datetime(2025, 1, 30)
    order = {
        "id_orden": 1,
        "fecha_instalacion": "2024-02-02",
        "recibido_en": holdout_time,
    }
    trip = {
        "tpep_pickup_datetime": holdout_time,
        "trip_distance": 1.0,
        "fare_amount": 9.0,
    }
    write_table(tmp_path, "installations", [order])
    input_dir = write_table(tmp_path, "taxi_trips", [trip])
    assert predict_missing_product(spark, input_dir).first().predicted_product is None
    assert predict_taxi_fare(spark, input_dir).first().predicted_fare is None
    assert_rows(predict_early_termination(spark, input_dir), [(1, False, 0.5)])


def test_forecasts_eight_weeks_for_every_department_with_history(spark, any_dir):
    forecasts = forecast_department_installations(spark, any_dir)
    assert_matches_sql(
        forecasts.drop("forecast"),
        any_dir,
        f"""SELECT departamento, week_start, coalesce(n_orders, 0) AS actual
            FROM (SELECT DISTINCT departamento,
                         DATE '2024-12-30' + 7 * unnest(range(8))::INTEGER AS week_start
                  FROM ({WEEKLY_ORDERS_SQL}) history WHERE history.week_start < '2024-12-30')
            LEFT JOIN ({WEEKLY_ORDERS_SQL}) USING (departamento, week_start)""",
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts.collect())


def test_forecast_beats_department_mean_baseline(spark, data_dir):
    n_weeks = (date(2024, 12, 30) - date(2021, 1, 4)).days / 7
    means = sql_rows(
        data_dir,
        f"""SELECT departamento, sum(n_orders) / {n_weeks}::DOUBLE FROM ({WEEKLY_ORDERS_SQL})
            WHERE week_start < '2024-12-30' GROUP BY 1""",
    )
    pdf = forecast_department_installations(spark, data_dir).toPandas()
    baseline_error = (pdf.departamento.map(dict(means)) - pdf.actual).abs().sum()
    assert (pdf.forecast - pdf.actual).abs().sum() <= 0.9 * baseline_error


def test_extrapolation_continues_trend_and_seasonality():
    def demand_at(week):
        return (30 + 0.05 * week + 3 * math.sin(2 * math.pi * week * 7 / 365.25)) ** 2

    history = {week: demand_at(week) for week in range(-200, 0)}
    assert extrapolate(history, 8) == pytest.approx(
        [demand_at(week) for week in range(8)]
    )
    assert extrapolate({-2: 4, -1: 4}, 2) == pytest.approx([4, 4])
    assert extrapolate({}, 2) == [0, 0]


def test_forecast_changes_smoothly_with_history_length():
    def forecast(n_weeks):
        return extrapolate(
            {week: (30 + 0.2 * week) ** 2 for week in range(-n_weeks, 0)}, 1
        )[0]

    assert np.abs(np.diff([forecast(n_weeks) for n_weeks in range(1, 120)])).max() < 25


def test_segment_weight_increases_smoothly_with_row_count(spark):
    sizes = [1, 19, SHRINKAGE_ROWS, 21, 29, 30, 2000]
    fitted = [(None, 0, 9999, [0.0]), *((n, 1, n, [1.0]) for n in sizes)]
    segments = from_rows(
        spark, "key int, n_keys int, n_rows long, line array<double>", fitted
    )
    df = from_rows(spark, "key int", [(key,) for key in [0, *sizes]])
    assert_rows(
        with_shrinkage_estimates(df, segments, ["key"], "line").selectExpr(
            "key", "line[0]"
        ),
        [(n, n**2 / (n**2 + SHRINKAGE_ROWS**2)) for n in [0, *sizes]],
    )


def test_injected_outliers_are_flagged_with_reason(spark, tmp_path):
    rng = random.Random(7)

    def trip(vendor, miles, minutes=None, fare=None, tip=None, extras=3.0, rate_code=1):
        minutes = minutes or 2 + miles * rng.uniform(3, 6)
        fare = fare or 3 + 2.5 * miles + 0.4 * minutes
        tip = tip or fare * rng.choice([0, 0.15, 0.25])
        pickup = datetime(2025, 1, 15) + timedelta(minutes=rng.randrange(10_000))
        return {
            "vendorid": vendor,
            "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
            "trip_distance": miles,
            "ratecodeid": rate_code,
            "pulocationid": 1,
            "dolocationid": 2,
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + extras,
        }

    inliers = [trip(0, rng.uniform(1, 12)) for _ in range(3000)]
    inliers += [
        trip(0, rng.uniform(2.1, 2.7), fare=64.0, rate_code=2) for _ in range(60)
    ]
    inliers += [
        trip(0, 5.0) | {"fare_amount": None},
        trip(0, 5.0) | {"tip_amount": math.nan},
    ]
    outliers = [
        trip(1, 10.0, minutes=1, fare=45.0),
        trip(2, 2.5, fare=64.0),
        trip(3, 2.0, tip=90.0),
    ]
    outliers += [trip(4, 2.0, extras=80.0)]
    flagged = taxi_unusual_trips(
        spark, write_table(tmp_path, "taxi_trips", inliers + outliers)
    )
    reasons = [
        "minutes_per_mile",
        "fare_per_mile",
        "tipped_fare_to_fare",
        "untipped_total_to_fare",
    ]
    assert_rows(flagged.select("vendorid", "measure"), enumerate(reasons, 1))


def test_outlier_rate_is_below_two_percent(spark, data_dir):
    [(n_trips,)] = sql_rows(data_dir, "SELECT count(*) FROM taxi_trips")
    assert 0 < taxi_unusual_trips(spark, data_dir).count() < 0.02 * n_trips


def test_outlier_scores_are_finite_on_edge_cases(spark, any_dir):
    scores = [
        row.score for row in taxi_unusual_trips(spark, any_dir, min_score=0).collect()
    ]
    assert np.isfinite(scores).all()
