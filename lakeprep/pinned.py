"""Wrappers that pin date-dependent jobs to a fixed run date.

Results depend only on the input data, so runs on different days can be compared with each other
and with the reference SQL.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeprep.defaults import RUN_DATE
from lakeprep.plans import all_loads, extracts, installations, landed, steps
from lakeprep.reports import sales, services
from lakeprep.streaming import installations as streams


def installations_to_gold(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load one department's installations as of the pinned run date."""
    return installations.installations_to_gold(
        spark, data_dir, run_date=RUN_DATE, **options
    )


def landed_files_to_gold(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load downloads and pages from the landing zone as of the pinned run date."""
    return landed.landed_files_to_gold(spark, data_dir, run_date=RUN_DATE, **options)


def geocode_all_departments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load installations for all departments as of the pinned run date."""
    return installations.geocode_all_departments(
        spark, data_dir, run_date=RUN_DATE, **options
    )


def run_all_loads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the three scheduled loads as of the pinned run date."""
    return all_loads.run_all_loads(spark, data_dir, run_date=RUN_DATE, **options)


def stamped_installations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Add the pinned run date to the raw installations as their load date."""
    return steps.stamped_installations(spark, data_dir, run_date=RUN_DATE, **options)


def stream_installations_to_gold(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Stream installations into the gold layer as of the pinned run date."""
    return streams.stream_installations_to_gold(
        spark, data_dir, run_date=RUN_DATE, **options
    )


def monthly_active_installations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count active services per month as of the pinned run date."""
    return services.monthly_active_installations(
        spark, data_dir, run_date=RUN_DATE, **options
    )


def cohort_retention(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute service retention by cohort as of the pinned run date."""
    return services.cohort_retention(spark, data_dir, run_date=RUN_DATE, **options)


def sales_customer_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each customer's purchases as of the pinned run date."""
    return sales.sales_customer_summary(spark, data_dir, run_date=RUN_DATE, **options)


def bronze_append_loads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append three monthly extracts to the bronze layer, ending on the pinned run date."""
    run_dates = (date(2025, 1, 1), date(2025, 2, 1), RUN_DATE)
    return extracts.bronze_append_loads(spark, data_dir, run_dates=run_dates, **options)
