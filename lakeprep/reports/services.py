"""Service reports: monthly activity, cohort retention and continuous service periods."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_ym_interval,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from lakeprep.operators.cleaning import fill_missing
from lakeprep.plans.installations import UNSPECIFIED_PRODUCT
from lakeprep.plans.orders import service_periods
from lakeprep.sources.raw import read_raw

# Sentinel end date, in days since the epoch, for open-ended periods.
_OPEN_END_DAY = 2**31 - 1


def monthly_activity(periods: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count the services started, ended and active at month end, per department and month.

    Each service produces one start event and at most one end event, regardless of its duration.
    The active count is the running total of starts minus ends.
    """
    first_month = lit(start_date.replace(day=1))
    last_month = lit(end_date.replace(day=1))
    lower_bound = add_months(first_month, -1)
    upper_bound = add_months(last_month, 1)
    events = periods.select(
        "departamento", posexplode(array("start", "end")).alias("ends", "day")
    ).dropna(subset="day")
    # Clamp out-of-range events to the two adjacent months to bound the size of each map.
    month = least(greatest(trunc("day", "month"), lower_bound), upper_bound)
    counts = struct(
        count_if(col("ends") == 0).alias("n_started"),
        count_if(col("ends") == 1).alias("n_ended"),
    )
    monthly_counts = (
        events.groupBy("departamento", month.alias("month"))
        .agg(counts.alias("counts"))
        .groupBy("departamento")
        .agg(
            map_from_entries(collect_list(struct("month", "counts"))).alias("by_month")
        )
    )
    month_spine = sequence(lower_bound, last_month, make_ym_interval(months=lit(1)))
    running_window = Window.partitionBy("departamento").orderBy("month_start")
    return (
        monthly_counts.withColumn("month_start", explode(month_spine))
        .withColumn("counts", col("by_month")[col("month_start")])
        .select("departamento", "month_start", "counts.*")
        .fillna(0, ["n_started", "n_ended"])
        .withColumn(
            "n_active", F.sum(col("n_started") - col("n_ended")).over(running_window)
        )
        .filter(col("month_start") >= first_month)
    )


def retention(periods: DataFrame, horizons: Sequence[int], as_of: date) -> DataFrame:
    """Return the service retention rate at each horizon, per product and start year.

    A service counts toward a horizon only if it started at least that many days before ``as_of``.
    """
    age = date_diff(lit(as_of), "start")
    lifetime = date_diff("end", "start")

    def count_at_horizon(days: int) -> Column:
        is_observed = age >= days
        return struct(
            lit(days).alias("horizon_days"),
            count_if(is_observed).alias("n_observed"),
            count_if(is_observed & (lifetime.isNull() | (lifetime > days))).alias(
                "n_retained"
            ),
        )

    return (
        fill_missing(periods, {"producto": UNSPECIFIED_PRODUCT})
        .groupBy("producto", year("start").alias("start_year"))
        .agg(array(*map(count_at_horizon, horizons)).alias("horizons"))
        .select("producto", "start_year", inline("horizons"))
        .filter(col("n_observed") > 0)
        .withColumn("retention", col("n_retained") / col("n_observed"))
    )


def merge_service_periods(periods: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or touching services into numbered periods, with the gaps.

    Services are pre-aggregated by customer and start date, so even the largest account has at most
    one row per calendar day. A new period begins when a start date is after all previous end dates.
    """
    daily_starts = (
        periods.dropna(subset="id_cliente")
        .groupBy("id_cliente", "start")
        .agg(F.max(coalesce(unix_date("end"), lit(_OPEN_END_DAY))), count("*"))
        .toDF("id_cliente", "start", "last_day", "n_orders")
    )
    customer_window = Window.partitionBy("id_cliente").orderBy("start")
    prev_max_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = unix_date("start")
    last_day = F.max("last_day")
    return (
        daily_starts.withColumn("served_until", prev_max_end)
        .withColumn(
            "gap", when(start > col("served_until"), start - col("served_until"))
        )
        .withColumn("period_no", (count("gap").over(customer_window) + 1).cast("int"))
        .groupBy("id_cliente", "period_no")
        .agg(
            F.min("start").alias("period_start"),
            when(last_day < _OPEN_END_DAY, date_from_unix_date(last_day)).alias(
                "period_end"
            ),
            F.sum("n_orders").alias("n_orders"),
            F.max("gap").alias("gap_days"),
        )
    )


def customer_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's continuous service periods and the gaps between them."""
    return merge_service_periods(
        service_periods(read_raw(spark, data_dir, "installations"))
    )


def monthly_active_installations(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2021, 1, 1),
    run_date: date | None = None,
) -> DataFrame:
    """Report started, ended and active services per department and month."""
    periods = service_periods(read_raw(spark, data_dir, "installations"))
    return monthly_activity(
        periods, since, (run_date or date.today()) - timedelta(days=1)
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (90, 365, 730),
    run_date: date | None = None,
) -> DataFrame:
    """Report service retention by product and start year at the given horizons, in days."""
    periods = service_periods(read_raw(spark, data_dir, "installations"))
    return retention(periods, horizons, (run_date or date.today()) - timedelta(days=1))
