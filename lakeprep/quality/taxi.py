"""Audits of taxi trip amounts, covering issues that row-level validation does not check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from lakeprep.functions.names import column
from lakeprep.functions.numbers import finite_or_null, is_finite
from lakeprep.plans.taxi import CHARGE_COLUMNS, with_pickup_date
from lakeprep.sources.raw import read_raw

AMOUNT_TOLERANCE = 0.005


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count matched and orphaned reversals per pickup date.

    A reversal duplicates a trip with all amounts negated and cancels one occurrence of it. After
    sign normalization both rows have the same grouping key, so they are matched without a join.
    """
    total = col("total_amount")
    is_reversal = col("is_reversal")
    normalized_amounts = {
        name: when(total < 0, -col(name)).otherwise(col(name))
        for name in (*CHARGE_COLUMNS, "total_amount")
    }
    trip_counts = (
        trips.filter(finite_or_null(total) != 0)
        .withColumns({"is_reversal": total < 0, **normalized_amounts})
        .groupBy(*map(column, trips.columns))
        .agg(
            count_if(~is_reversal).alias("charged"),
            count_if(is_reversal).alias("reversed"),
        )
        .withColumn("cancelled", least("charged", "reversed"))
    )
    return (
        with_pickup_date(trip_counts)
        .groupBy("pickup_date")
        .agg(
            F.sum("charged").alias("n_charged"),
            F.sum("cancelled").alias("n_cancelled"),
            F.sum(col("reversed") - col("cancelled")).alias("n_orphans"),
            F.sum(col("cancelled") * total).alias("cancelled_amount"),
        )
    )


def reconcile_charges(trips: DataFrame) -> DataFrame:
    """Compare each finite total with the sum of its charges, per vendor and payment type.

    ``unitemized`` sums the excess of totals over their charges; ``unbilled`` sums the shortfall.
    """
    itemized = sum(
        coalesce(finite_or_null(col(name)), lit(0.0)) for name in CHARGE_COLUMNS
    )
    gap = col("gap")
    return (
        trips.filter(is_finite(col("total_amount")))
        .withColumn("gap", col("total_amount") - itemized)
        .groupBy("vendorid", "payment_type")
        .agg(
            count("*").alias("n_trips"),
            count_if(F.abs(gap) > AMOUNT_TOLERANCE).alias("n_mismatched"),
            F.sum(when(gap > AMOUNT_TOLERANCE, gap).otherwise(0.0)).alias("unitemized"),
            F.sum(when(gap < -AMOUNT_TOLERANCE, -gap).otherwise(0.0)).alias("unbilled"),
        )
    )


def taxi_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the trips they cancel, to show how much daily revenue is overstated."""
    return match_reversals(read_raw(spark, data_dir, "taxi_trips"))


def taxi_charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against itemized charges per vendor and payment type."""
    return reconcile_charges(read_raw(spark, data_dir, "taxi_trips"))
