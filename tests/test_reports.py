"""Test boundary conditions of the business rules in reports and audits."""

import math
from datetime import date, datetime

from lakeprep.pinned import cohort_retention
from lakeprep.plans.municipalities import municipality_history
from lakeprep.plans.taxi import taxi_net_load
from lakeprep.quality.installations import serial_overlaps
from lakeprep.quality.taxi import taxi_reversal_matching
from lakeprep.reports.coverage import installations_within_radius
from lakeprep.reports.services import (
    customer_service_periods,
    monthly_active_installations,
)
from tests.compare import assert_rows
from tests.raw_tables import write_table


def write_orders(base_dir, *periods):
    rows = [
        {
            "id_orden": i,
            "serial": serial,
            "fecha_instalacion": start,
            "fecha_terminacion": end,
        }
        for i, (serial, start, end) in enumerate(periods)
    ]
    return write_table(base_dir, "installations", rows)


def test_same_day_device_reassignment_is_not_an_overlap(spark, tmp_path):
    input_dir = write_orders(
        tmp_path,
        ("handed on", "2024-01-01", "2024-02-01"),
        ("handed on", "2024-02-01", None),
        ("handed on", "2024-03-01", "2024-03-01"),
        ("shared", "2024-01-01", "2024-02-02"),
        (" shared ", "1/2/2024", None),
    )
    assert_rows(serial_overlaps(spark, input_dir), [("shared", 2, date(2024, 2, 1))])


def test_service_ending_on_horizon_date_is_not_retained(spark, tmp_path):
    input_dir = write_orders(
        tmp_path,
        (None, "2024-11-30", "2025-02-28"),
        (None, "2024-11-30", "2025-03-01"),
        (None, "2024-12-01", None),
    )
    assert_rows(
        cohort_retention(spark, input_dir), [("NO_ESPECIFICA", 2024, 90, 2, 1, 0.5)]
    )


def test_services_started_before_reporting_period_count_as_active(spark, tmp_path):
    input_dir = write_orders(
        tmp_path, (None, "1900-01-01", "2021-02-28"), (None, "2021-03-31", None)
    )
    monthly_df = monthly_active_installations(
        spark, input_dir, run_date=date(2021, 4, 1)
    )
    assert_rows(
        monthly_df.drop("departamento"),
        [
            (date(2021, 1, 1), 0, 0, 1),
            (date(2021, 2, 1), 0, 1, 0),
            (date(2021, 3, 1), 1, 0, 1),
        ],
    )


def test_customer_in_two_towns_is_counted_once_per_area(spark, tmp_path):
    towns = [
        ("1", "A", "0.0"),
        ("2", "B", "0.2"),
        ("3", "C", "0.4"),
        ("4", None, "0.4"),
    ]
    municipalities = [
        {
            "cod_mpio": code,
            "nom_dpto": "D",
            "nom_mpio": name,
            "latitud": latitude,
            "longitud": "0",
        }
        for code, name, latitude in towns
    ]
    orders = [
        {"id_orden": order_id, "id_cliente": 7, "departamento": "D", "ciudad": city}
        for order_id, city in enumerate("AC")
    ]
    write_table(tmp_path, "municipalities", municipalities)
    assert_rows(
        installations_within_radius(
            spark, write_table(tmp_path, "installations", orders)
        ),
        [("1", 2, 1, 1), ("2", 4, 2, 1), ("3", 3, 1, 1), ("4", 3, 1, 1)],
    )


def test_version_spans_days_and_reverted_value_starts_new_version(spark, tmp_path):
    fetches = [
        (1, 1, "A"),
        (1, 2, "A"),
        (2, 1, "A"),
        (2, 2, "B"),
        (2, 3, "A"),
        (3, 1, "A"),
    ]
    times = [datetime(2024, 3, day, hour) for day, hour, _ in fetches]
    bodies = [f'[{{"cod_mpio": "1", "nom_mpio": "{name}"}}]' for *_, name in fetches]
    pages = [
        {
            "page_id": page_id,
            "fetched_at": times[page_id],
            "http_status": 200,
            "body": body,
        }
        for page_id, body in enumerate(bodies)
    ]
    history = municipality_history(
        spark, write_table(tmp_path, "municipality_pages", pages)
    )
    assert_rows(
        history.select(
            "version_no", "nom_mpio", "valid_from", "valid_to", "n_sightings"
        ),
        [
            (1, "A", times[0], times[3], 3),
            (2, "B", times[3], times[4], 1),
            (3, "A", times[4], None, 2),
        ],
    )


def test_reversal_matches_exactly_one_duplicate_trip(spark, tmp_path):
    amounts = [(9.0, 10.0), (9.0, 10.0), (-9.0, -10.0), (-8.0, -10.0), (0.0, 0.0)]
    trips = [
        {"fare_amount": fare, "extra": 0.0, "total_amount": total}
        for fare, total in amounts
    ]
    input_dir = write_table(tmp_path, "taxi_trips", trips)
    assert_rows(taxi_reversal_matching(spark, input_dir), [(None, 2, 1, 1, 10.0)])


def test_contiguous_services_merge_and_one_day_gap_starts_new_period(spark, tmp_path):
    intervals = [(1, 20), (2, 3), (20, 22), (23, 24), (27, None), (29, 30)]
    rows = [
        {
            "id_orden": order_id,
            "id_cliente": 7,
            "fecha_instalacion": f"2024-1-{start}",
            "fecha_terminacion": end and f"2024-1-{end}",
        }
        for order_id, (start, end) in enumerate(intervals)
    ]
    assert_rows(
        customer_service_periods(spark, write_table(tmp_path, "installations", rows)),
        [
            (7, 1, date(2024, 1, 1), date(2024, 1, 22), 3, None),
            (7, 2, date(2024, 1, 23), date(2024, 1, 24), 1, 1),
            (7, 3, date(2024, 1, 27), None, 2, 3),
        ],
    )


def test_net_load_removes_one_matching_trip_per_reversal(spark, tmp_path, lake):
    def rows(vendor, n_trips, n_reversals):
        base_row = {"vendorid": vendor, "extra": 0.0, "tip_amount": math.nan}
        return [
            base_row | {"fare_amount": fare}
            for fare in [5.0] * n_trips + [-5.0] * n_reversals
        ]

    mixed_signs = {"vendorid": 5, "fare_amount": -5.0, "extra": 1.0}
    trips = [
        *rows(1, 25_003, 2),
        *rows(2, 1, 2),
        *rows(3, 0, 1),
        *rows(4, 2, 0),
        mixed_signs,
    ]
    net_df = taxi_net_load(spark, write_table(tmp_path, "taxi_trips", trips), lake=lake)
    assert_rows(net_df.groupBy("vendorid").count(), [(1, 25_001), (4, 2), (5, 1)])
