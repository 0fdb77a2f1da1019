"""Registry of the jobs that can be run by name.

A job takes a session and an input directory, and returns a DataFrame. Its other parameters are
keyword-only. Jobs that publish their own output also take the destination ``lake``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeprep.models import demand, fare, product, termination, unusual_trips
from lakeprep.plans import (
    all_loads,
    extracts,
    geocoding,
    installations,
    landed,
    maintenance,
    municipalities,
    named_inputs,
    orders,
    sales,
    steps,
    taxi,
)
from lakeprep.quality import downloads as download_audits
from lakeprep.quality import geocoding as geocoding_audits
from lakeprep.quality import installations as installation_audits
from lakeprep.quality import profiles
from lakeprep.quality import register as register_audits
from lakeprep.quality import taxi as taxi_audits
from lakeprep.reports import coverage, equipment, services
from lakeprep.reports import sales as sales_reports
from lakeprep.reports import taxi as taxi_reports
from lakeprep.streaming import downloads as download_stream
from lakeprep.streaming import installations as installation_streams
from lakeprep.streaming import sales as sales_stream
from lakeprep.streaming import taxi as taxi_stream

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    # Loads
    all_loads.run_all_loads,
    landed.landed_files_to_gold,
    named_inputs.load_plain_files,
    named_inputs.promote_named_datasets,
    landed.ingest_installation_csv,
    municipalities.ingest_municipality_json,
    municipalities.municipality_register_upsert,
    municipalities.municipality_history,
    installations.installations_to_gold,
    installations.geocode_all_departments,
    geocoding.geocode_folded_names,
    orders.installations_load_diff,
    extracts.publish_raw_installations,
    extracts.bronze_append_loads,
    taxi.taxi_bronze_to_gold,
    taxi.taxi_validated_load,
    taxi.taxi_net_load,
    taxi.taxi_reload_days,
    sales.sales_raw_load,
    sales.sales_clean_load,
    # Maintenance
    maintenance.merge_installation_delivery,
    maintenance.load_taxi_deliveries,
    maintenance.verify_taxi_gold,
    maintenance.erase_listed_customers,
    maintenance.compact_dataset,
    # Streams
    installation_streams.stream_installations_to_gold,
    installation_streams.stream_current_orders,
    download_stream.stream_csv_downloads,
    taxi_stream.stream_taxi_hourly_pickups,
    sales_stream.stream_sales_dedup,
    # Audits
    download_audits.csv_download_audit,
    download_audits.normalize_csv_headers,
    download_audits.infer_csv_column_types,
    register_audits.json_key_census,
    register_audits.municipality_register_faults,
    register_audits.municipality_coordinate_repairs,
    geocoding_audits.load_reconciliation,
    geocoding_audits.unmatched_cities,
    geocoding_audits.city_name_suggestions,
    installation_audits.installations_quarantine,
    installation_audits.serial_overlaps,
    installation_audits.normalize_dates_iso_only,
    installation_audits.installation_value_shapes,
    installation_audits.installation_arrival_delays,
    taxi_audits.taxi_reversal_matching,
    taxi_audits.taxi_charge_reconciliation,
    profiles.profile_source_columns,
    profiles.preview_taxi_trips,
    profiles.sample_installations_by_department,
    profiles.approx_column_cardinality,
    profiles.approx_hot_cities,
    # Reports
    services.monthly_active_installations,
    services.cohort_retention,
    services.customer_service_periods,
    coverage.installations_city_map,
    coverage.top_products_per_city,
    coverage.installations_within_radius,
    coverage.place_service_depots,
    equipment.customer_equipment_groups,
    taxi_reports.taxi_daily_summary,
    taxi_reports.taxi_top_routes,
    taxi_reports.taxi_zone_rank,
    taxi_reports.approx_taxi_quantiles,
    sales_reports.sales_revenue_rollup,
    sales_reports.sales_customer_summary,
    # Models
    product.predict_missing_product,
    termination.predict_early_termination,
    fare.predict_taxi_fare,
    demand.forecast_department_installations,
    unusual_trips.taxi_unusual_trips,
    # Single steps
    steps.raw_taxi_trips,
    steps.typed_sales,
    steps.renamed_installations,
    steps.installations_without_notes,
    steps.installation_places,
    steps.department_installations,
    steps.installations_with_numeric_serials,
    steps.installations_with_int_serials,
    steps.installations_with_dates,
    steps.installations_with_products,
    steps.stamped_installations,
    steps.installations_with_towns,
    steps.cleaned_installations,
    steps.prepared_municipalities,
    steps.profile_cleaned_installations,
    steps.preview_latest_installations,
    steps.sales_to_bronze,
    steps.promote_raw_installations,
    steps.load_raw_taxi_trips,
)
