"""Check jobs with no SQL equivalent against brute-force implementations or error bounds."""

from collections import Counter

import numpy as np
import pytest

from lakeprep.plans.extracts import publish_raw_installations
from lakeprep.plans.sql import INSTALLATIONS_SQL, PLACE_JOIN_CONDITION, TAXI_TRIPS_SQL
from lakeprep.quality.profiles import (
    approx_column_cardinality,
    approx_hot_cities,
    preview_taxi_trips,
    sample_installations_by_department,
)
from lakeprep.reports.coverage import place_service_depots
from lakeprep.reports.equipment import customer_equipment_groups
from lakeprep.reports.sql import LOCATED_TOWNS_SQL
from lakeprep.reports.taxi import QUANTILES, approx_taxi_quantiles, taxi_zone_rank
from tests import brute_force
from tests.compare import assert_rows, sql_rows
from tests.raw_tables import write_table


def to_multiset(rows):
    return Counter(repr(tuple(row)) for row in rows)


def test_equipment_groups_match_connected_components(spark, any_dir):
    devices = sql_rows(
        any_dir,
        """SELECT trim(serial, ' '), list(DISTINCT id_cliente) FROM installations
           WHERE id_cliente IS NOT NULL GROUP BY 1""",
    )
    edges = [
        (customer, customers[0] if serial and len(customers) <= 20 else customer)
        for serial, customers in devices
        for customer in customers
    ]
    groups = brute_force.components(edges)
    assert_rows(
        customer_equipment_groups(spark, any_dir),
        [(customer, group[0], len(group)) for group in groups for customer in group],
    )


def test_shared_serial_links_at_most_twenty_customers(spark, tmp_path):
    assignments = [("A", customer) for customer in range(20)] * 2
    assignments += [
        (" " * (customer % 2) + "B", customer) for customer in range(100, 121)
    ]
    rows = [
        {"serial": serial, "id_cliente": customer} for serial, customer in assignments
    ]
    assert_rows(
        customer_equipment_groups(spark, write_table(tmp_path, "installations", rows)),
        [(c, 0, 20) for c in range(20)] + [(c, c, 1) for c in range(100, 121)],
    )


def test_depots_match_reference_kmeans(spark, any_dir):
    points = sql_rows(
        any_dir,
        f"""SELECT cod_mpio, latitud, longitud, count(DISTINCT id_orden) AS weight
            FROM ({LOCATED_TOWNS_SQL}) JOIN installations ON {PLACE_JOIN_CONDITION}
            GROUP BY ALL HAVING weight > 0""",
    )
    assert_rows(
        place_service_depots(spark, any_dir), brute_force.kmeans(points, 12, 20)
    )


def test_zone_ranks_match_reference_pagerank(spark, any_dir):
    edges = sql_rows(
        any_dir,
        """SELECT pulocationid, dolocationid, count(*) FROM taxi_trips
           WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL""",
    )
    assert_rows(taxi_zone_rank(spark, any_dir), brute_force.pagerank(edges, 0.85))


def test_cardinalities_are_within_five_percent(spark, any_dir):
    exact = sql_rows(
        any_dir,
        """SELECT name, coalesce(period, 'all'), count(cell), count(DISTINCT cell)
           FROM (SELECT COLUMNS(*)::TEXT, year(recibido_en)::TEXT AS period FROM installations)
                UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE period)))
           GROUP BY name, ROLLUP (period)""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_column_cardinality(spark, any_dir).collect()
    }
    assert estimates == {
        (name, period): (
            n_values,
            pytest.approx(n_distinct, rel=0.05, abs=2 if n_values else 0),
        )
        for name, period, n_values, n_distinct in exact
    }


def test_hot_city_counts_are_within_error_bounds(spark, any_dir):
    sql = (
        "SELECT ciudad, count(*) FROM installations WHERE ciudad IS NOT NULL GROUP BY 1"
    )
    exact = dict(sql_rows(any_dir, sql))
    total = sum(exact.values())
    result = approx_hot_cities(spark, any_dir).collect()
    assert {row.ciudad for row in result} >= {
        city for city in exact if exact[city] >= 0.01 * total
    }
    for city, approx_rows, total_rows in result:
        assert exact[city] >= 0.008 * total
        assert (approx_rows, total_rows) == (
            pytest.approx(exact[city], abs=0.002 * total),
            total,
        )


def test_quantile_rank_error_is_within_tolerance(spark, any_dir):
    groups = sql_rows(
        any_dir,
        """SELECT pulocationid, measure, list(amount)
           FROM taxi_trips UNPIVOT (amount FOR measure IN (trip_distance, total_amount))
           WHERE isfinite(amount) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_taxi_quantiles(spark, any_dir).collect()
    }
    assert estimates.keys() == {group[:2] for group in groups}
    for zone, measure, amounts in groups:
        row, values = estimates[zone, measure], np.array(amounts)
        assert row.n_values == len(values)
        for name, q in QUANTILES.items():
            assert row[name] in amounts
            assert (
                np.mean(values < row[name]) - 0.005
                <= q
                <= np.mean(values <= row[name]) + 0.005
            )


def test_stratified_sample_is_representative_and_deterministic(spark, any_dir):
    source_rows = sql_rows(any_dir, INSTALLATIONS_SQL)
    sample = sample_installations_by_department(spark, any_dir).collect()
    assert to_multiset(sample) <= to_multiset(source_rows)
    assert_rows(sample_installations_by_department(spark, any_dir), sample)
    for department in {row[2] for row in source_rows}:
        sampled = sorted(row[-1] for row in sample if row[2] == department)
        population = sorted(row[-1] for row in source_rows if row[2] == department)
        assert len(sampled) == min(100, len(population))
        cdfs = [
            np.searchsorted(times, population) / len(times)
            for times in (sampled, population)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.3


def test_preview_returns_up_to_ten_source_trips(spark, any_dir):
    rows = preview_taxi_trips(spark, any_dir).collect()
    trips = sql_rows(any_dir, TAXI_TRIPS_SQL)
    assert len(rows) == min(10, len(trips))
    assert to_multiset(rows) <= to_multiset(trips)


def test_raw_installations_are_published_with_manifest(spark, any_dir, lake):
    rows = sql_rows(any_dir, INSTALLATIONS_SQL)
    summary = publish_raw_installations(spark, any_dir, lake=lake).first()
    assert summary[:4] == (
        "bronze",
        "installations",
        "published" if rows else "no_data",
        len(rows),
    )
    assert_rows(spark.read.parquet(lake.uri("bronze", "installations")), rows)
    manifest = spark.read.parquet(lake.uri("manifests", "bronze", "installations"))
    assert manifest.count() == summary.n_files
