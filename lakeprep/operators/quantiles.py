"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from lakeprep.operators.joins import join_null_safe


def exact_medians(
    counts: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Return ``keys`` and each group's ``median`` from a frequency table of ``value`` and ``n``.

    Nulls are ignored. Spark's ``median`` holds all of a group's distinct values in one task's
    memory. This version uses a histogram with bins of ``bin_width`` to locate the one or two median
    ranks, then sorts only the values in those bins.
    """
    counts = counts.dropna(subset="value").withColumn(
        "bin", floor(col("value") / bin_width)
    )
    group_window = Window.partitionBy(*keys)
    bin_count = F.sum("n")
    histogram = counts.groupBy(*keys, "bin").agg(
        bin_count.alias("n"),
        (F.sum(bin_count).over(group_window.orderBy("bin")) - bin_count).alias(
            "n_below"
        ),
        F.sum(bin_count).over(group_window).alias("n_total"),
    )
    candidates = join_null_safe(
        counts, histogram.filter(_contains_median_rank()).drop("n"), [*keys, "bin"]
    )
    local_offset = F.sum("n").over(Window.partitionBy(*keys).orderBy("value")) - col(
        "n"
    )
    base_offset = F.min("n_below").over(Window.partitionBy(*keys).orderBy("value"))
    median_rows = candidates.withColumn("n_below", base_offset + local_offset).filter(
        _contains_median_rank()
    )
    return median_rows.groupBy(*keys).agg(
        ((F.min("value") + F.max("value")) / 2).alias("median")
    )


def _contains_median_rank() -> Column:
    """Return whether the ``n`` values following the first ``n_below`` include a median rank."""
    return col("n_total").between(2 * col("n_below"), 2 * (col("n_below") + col("n")))
