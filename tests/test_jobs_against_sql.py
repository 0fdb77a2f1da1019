"""Check that each deterministic job returns the same columns and rows as its DuckDB SQL."""

import pytest

from lakeprep import pinned
from lakeprep.plans import (
    geocoding,
    landed,
    municipalities,
    named_inputs,
    orders,
    sales,
    steps,
    taxi,
)
from lakeprep.plans import sql as load_sql
from lakeprep.quality import downloads as download_audits
from lakeprep.quality import geocoding as geocoding_audits
from lakeprep.quality import installations as installation_audits
from lakeprep.quality import profiles
from lakeprep.quality import register as register_audits
from lakeprep.quality import sql as audit_sql
from lakeprep.quality import taxi as taxi_audits
from lakeprep.reports import coverage, services
from lakeprep.reports import sales as sales_reports
from lakeprep.reports import sql as report_sql
from lakeprep.reports import taxi as taxi_reports
from lakeprep.streaming import downloads as download_stream
from lakeprep.streaming import installations as installation_streams
from lakeprep.streaming import sales as sales_stream
from lakeprep.streaming import sql as stream_sql
from lakeprep.streaming import taxi as taxi_stream
from tests.compare import assert_matches_sql, sql_rows

EXPECTED = {
    # Loads
    pinned.landed_files_to_gold: load_sql.GEOCODED_DOWNLOADS_SQL,
    landed.ingest_installation_csv: load_sql.EXPORT_RECORDS_SQL,
    pinned.installations_to_gold: load_sql.GEOCODED_DEPARTMENT_SQL,
    pinned.geocode_all_departments: load_sql.GEOCODED_COUNTRY_SQL,
    geocoding.geocode_folded_names: load_sql.NORMALIZED_GEOCODING_SQL,
    municipalities.ingest_municipality_json: load_sql.REGISTER_RECORDS_SQL,
    municipalities.municipality_register_upsert: load_sql.MERGED_REGISTER_SQL,
    municipalities.municipality_history: load_sql.TOWN_VERSIONS_SQL,
    pinned.bronze_append_loads: load_sql.EXTRACT_HISTORY_SQL,
    orders.installations_load_diff: load_sql.ORDER_CHANGES_SQL,
    taxi.taxi_bronze_to_gold: load_sql.TAXI_TRIPS_SQL,
    taxi.taxi_validated_load: load_sql.VENDOR_VALIDATION_SQL,
    taxi.taxi_net_load: load_sql.NET_TRIPS_SQL,
    taxi.taxi_reload_days: load_sql.RELOADED_DAYS_SQL,
    sales.sales_raw_load: load_sql.TYPED_SALES_SQL,
    sales.sales_clean_load: load_sql.CLEAN_SALES_SQL,
    pinned.run_all_loads: load_sql.LOAD_REPORT_SQL,
    named_inputs.promote_named_datasets: load_sql.STAGED_TABLES_SQL,
    # Single steps
    steps.raw_taxi_trips: load_sql.TAXI_TRIPS_SQL,
    steps.typed_sales: load_sql.TYPED_SALES_SQL,
    steps.renamed_installations: load_sql.RENAMED_INSTALLATIONS_SQL,
    steps.installations_without_notes: load_sql.INSTALLATIONS_WITHOUT_NOTES_SQL,
    steps.installation_places: load_sql.INSTALLATION_PLACES_SQL,
    steps.department_installations: load_sql.DEPARTMENT_INSTALLATIONS_SQL,
    steps.installations_with_numeric_serials: load_sql.NUMERIC_SERIALS_SQL,
    steps.installations_with_int_serials: load_sql.INT_SERIALS_SQL,
    steps.installations_with_dates: load_sql.DATED_INSTALLATIONS_SQL,
    steps.installations_with_products: load_sql.FILLED_PRODUCTS_SQL,
    pinned.stamped_installations: load_sql.STAMPED_INSTALLATIONS_SQL,
    steps.installations_with_towns: load_sql.INSTALLATIONS_WITH_TOWNS_SQL,
    steps.cleaned_installations: load_sql.CLEANED_INSTALLATIONS_SQL,
    steps.prepared_municipalities: load_sql.PREPARED_MUNICIPALITIES_SQL,
    steps.profile_cleaned_installations: load_sql.CLEANED_PROFILE_SQL,
    steps.preview_latest_installations: load_sql.LATEST_INSTALLATIONS_SQL,
    steps.sales_to_bronze: load_sql.SALES_SQL,
    steps.promote_raw_installations: load_sql.INSTALLATIONS_SQL,
    steps.load_raw_taxi_trips: load_sql.TAXI_TRIPS_SQL,
    # Audits
    download_audits.csv_download_audit: audit_sql.DOWNLOAD_AUDIT_SQL,
    download_audits.normalize_csv_headers: audit_sql.HEADER_SPELLINGS_SQL,
    download_audits.infer_csv_column_types: audit_sql.COLUMN_TYPES_SQL,
    register_audits.json_key_census: audit_sql.KEY_PROFILE_SQL,
    register_audits.municipality_register_faults: audit_sql.INVALID_TOWNS_SQL,
    register_audits.municipality_coordinate_repairs: audit_sql.COORDINATE_REPAIRS_SQL,
    geocoding_audits.load_reconciliation: audit_sql.RECONCILIATION_SQL,
    geocoding_audits.unmatched_cities: audit_sql.UNMATCHED_PLACES_SQL,
    geocoding_audits.city_name_suggestions: audit_sql.TOWN_SUGGESTIONS_SQL,
    installation_audits.installations_quarantine: audit_sql.INVALID_INSTALLATIONS_SQL,
    installation_audits.serial_overlaps: audit_sql.OVERLAPPING_SERIALS_SQL,
    installation_audits.normalize_dates_iso_only: audit_sql.YEAR_FIRST_PARSE_FAILURES_SQL,
    installation_audits.installation_value_shapes: audit_sql.VALUE_PATTERNS_SQL,
    installation_audits.installation_arrival_delays: audit_sql.ARRIVAL_DELAYS_SQL,
    taxi_audits.taxi_reversal_matching: audit_sql.MATCHED_REVERSALS_SQL,
    taxi_audits.taxi_charge_reconciliation: audit_sql.CHARGE_RECONCILIATION_SQL,
    profiles.profile_source_columns: audit_sql.SOURCE_PROFILES_SQL,
    # Reports
    pinned.monthly_active_installations: report_sql.MONTHLY_ACTIVITY_SQL,
    pinned.cohort_retention: report_sql.RETENTION_SQL,
    services.customer_service_periods: report_sql.MERGED_SERVICE_PERIODS_SQL,
    coverage.installations_city_map: report_sql.CITY_MAP_SQL,
    coverage.top_products_per_city: report_sql.TOP_PRODUCTS_SQL,
    coverage.installations_within_radius: report_sql.CATCHMENT_AREAS_SQL,
    taxi_reports.taxi_daily_summary: report_sql.DAILY_SUMMARY_SQL,
    taxi_reports.taxi_top_routes: report_sql.TOP_ROUTES_SQL,
    sales_reports.sales_revenue_rollup: report_sql.REVENUE_ROLLUP_SQL,
    pinned.sales_customer_summary: report_sql.CUSTOMER_SUMMARY_SQL,
    # Streams
    pinned.stream_installations_to_gold: load_sql.GEOCODED_DEPARTMENT_SQL,
    installation_streams.stream_current_orders: stream_sql.ORDERS_PER_CITY_SQL,
    download_stream.stream_csv_downloads: stream_sql.DEDUPLICATED_RECORDS_SQL,
    taxi_stream.stream_taxi_hourly_pickups: stream_sql.HOURLY_PICKUPS_SQL,
    sales_stream.stream_sales_dedup: stream_sql.DISTINCT_SALES_SQL,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), any_dir, EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_edge_case_data_yields_rows_for_every_job(awkward_dir, job):
    assert len(sql_rows(awkward_dir, EXPECTED[job])) >= 3
