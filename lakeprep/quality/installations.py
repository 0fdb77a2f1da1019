"""Data quality audits of installation dates, serials and places."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    translate,
    trim,
    trunc,
    when,
)

from lakeprep.functions.dates import parse_date
from lakeprep.functions.labels import all_matching_labels
from lakeprep.functions.numbers import parse_whole_part
from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import normalize_dates
from lakeprep.operators.columns import with_computed
from lakeprep.plans.installations import DATE_COLUMNS, DATE_FORMATS
from lakeprep.plans.orders import service_periods
from lakeprep.sources.raw import read_raw

ACCEPTED_TABLE = "staging.installations_accepted"
QUARANTINE_TABLE = "staging.installations_quarantine"


def with_rejection_reasons(installations: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the validation rules each row fails, or null if all pass."""
    start_text, end_text = map(col, DATE_COLUMNS)
    parsed_dates = {
        "_start": parse_date(start_text, DATE_FORMATS),
        "_end": parse_date(end_text, DATE_FORMATS),
    }
    start = col("_start")
    end = col("_end")
    serial = col("serial")
    has_place = (trim("departamento") != "") & (trim("ciudad") != "")
    reasons = all_matching_labels(
        {
            "no_place": ~has_place.eqNullSafe(True),
            "bad_start": start_text.isNotNull() & start.isNull(),
            "bad_end": end_text.isNotNull() & end.isNull(),
            "end_before_start": end < start,
            "bad_serial": serial.isNotNull() & parse_whole_part(serial).isNull(),
        }
    )
    return (
        installations.withColumns(parsed_dates)
        .withColumn("reasons", nullif(reasons, lit("")))
        .drop(*parsed_dates)
    )


def quarantine_invalid_rows(installations: DataFrame, lake: Lakehouse) -> DataFrame:
    """Split the raw rows into accepted and quarantine tables, and return the quarantined rows.

    Raises ``RuntimeError`` if the combined row count of the two tables differs from the input's.
    """
    accepted, rejected = lake.publish_with_quarantine(
        with_rejection_reasons(installations),
        "reasons",
        ACCEPTED_TABLE,
        QUARANTINE_TABLE,
    )
    n_read = installations.count()
    n_written = accepted.union(rejected.drop("reasons")).count()
    if n_read != n_written:
        raise RuntimeError(
            f"Read {n_read} installations, but the two tables hold {n_written}"
        )
    return rejected


def overlapping_serials(installations: DataFrame) -> DataFrame:
    """Return serials shared by concurrent orders, with the peak order count and first overlap date.

    Starts (+1) and ends (-1) are summed per serial and day before the running total. This avoids a
    self-join and reduces a placeholder serial on millions of orders to one row per calendar day.
    """
    boundaries = service_periods(installations).select(
        trim("serial").alias("serial"),
        posexplode(array("start", "end")).alias("ends", "day"),
    )
    events = boundaries.filter((col("serial") != "") & col("day").isNotNull())
    net_change = F.sum(1 - 2 * col("ends"))
    active_order_counts = events.groupBy("serial", "day").agg(
        F.sum(net_change)
        .over(Window.partitionBy("serial").orderBy("day"))
        .alias("n_orders")
    )
    return (
        active_order_counts.filter(col("n_orders") > 1)
        .groupBy("serial")
        .agg(
            F.max("n_orders").alias("peak_orders"), F.min("day").alias("first_overlap")
        )
    )


def year_first_parse_failures(installations: DataFrame) -> DataFrame:
    """Parse both date columns as year-first only, counting each row's failures in ``n_lost``."""
    n_non_null = sum(col(name).isNotNull().cast("int") for name in DATE_COLUMNS)
    parsed = normalize_dates(
        installations.withColumn("n_texts", n_non_null), DATE_COLUMNS
    )
    return parsed.withColumn("n_lost", col("n_texts") - n_non_null).drop("n_texts")


def profile_value_patterns(installations: DataFrame) -> DataFrame:
    """Group the date and serial strings by pattern, counting values and parse failures.

    The pattern (``shape``) replaces each digit with ``9`` and each run of letters with ``a``.
    """
    parsed_columns = {
        name: parse_date(col(name), DATE_FORMATS) for name in DATE_COLUMNS
    }
    parsed_columns["serial"] = parse_whole_part(col("serial"))
    cells = [
        struct(lit(name), col(name).alias("text"), parsed.isNull())
        for name, parsed in parsed_columns.items()
    ]
    pattern = translate(regexp_replace("text", r"\p{L}+", "a"), string.digits, "9" * 10)
    return (
        installations.select(
            inline(array(*cells)).alias("column_name", "text", "unreadable")
        )
        .dropna(subset="text")
        .groupBy("column_name", pattern.alias("shape"))
        .agg(count("*").alias("n_values"), count_if("unreadable").alias("n_unreadable"))
    )


def arrival_delays(installations: DataFrame, since: date) -> DataFrame:
    """Compute the p50, p95 and p99 arrival delay in days for each event month.

    A row's event date is the latest of its dates between ``since`` and its received date, which
    excludes placeholder dates. The percentiles are exact, computed from a histogram of delay days.
    """
    received_date = col("recibido_en").cast("date")
    parsed_dates = {
        f"_{name}": parse_date(col(name), DATE_FORMATS) for name in DATE_COLUMNS
    }
    event_date = greatest(
        *(
            when(col(name).between(since, received_date), col(name))
            for name in parsed_dates
        )
    )
    month_window = Window.partitionBy("month_start")
    n_rows = count("*")
    histogram = (
        with_computed(installations, parsed_dates)
        .select(trunc(event_date, "month"), date_diff(received_date, event_date))
        .toDF("month_start", "days")
        .dropna()
        .groupBy("month_start", "days")
        .agg(
            F.sum(n_rows).over(month_window.orderBy("days")).alias("n_landed"),
            F.sum(n_rows).over(month_window).alias("n_rows"),
        )
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = 100 * col("n_landed") >= percent * col("n_rows")
        return F.min(when(meets_threshold, col("days"))).alias(f"p{percent}_days")

    return histogram.groupBy("month_start", "n_rows").agg(
        *map(compute_percentile, (50, 95, 99))
    )


def installations_quarantine(
    spark: SparkSession, data_dir: str, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine the installations that the load would silently drop or corrupt, with reasons."""
    return quarantine_invalid_rows(
        read_raw(spark, data_dir, "installations"), lake or Lakehouse.scratch(spark)
    )


def serial_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device serials assigned to orders with overlapping service periods."""
    return overlapping_serials(read_raw(spark, data_dir, "installations"))


def normalize_dates_iso_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each installation's date parse failures when only year-first formats are accepted."""
    installations = read_raw(spark, data_dir, "installations")
    return year_first_parse_failures(
        installations.select("id_orden", "recibido_en", *DATE_COLUMNS)
    )


def installation_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date and serial formats to find those that cleaning cannot parse."""
    return profile_value_patterns(read_raw(spark, data_dir, "installations"))


def installation_arrival_delays(
    spark: SparkSession, data_dir: str, *, since: date = date(2021, 1, 1)
) -> DataFrame:
    """Measure installation arrival delays to determine when a month's figures stabilize."""
    return arrival_delays(read_raw(spark, data_dir, "installations"), since)
