"""Per-group operators that preserve parallelism on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, row_number, struct, xxhash64

from lakeprep.functions.names import column
from lakeprep.operators.columns import select_columns

_SALT_BUCKETS = 1024


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Ties go to the highest values in the remaining columns, in schema order with nulls lowest, so
    the result is independent of row order and duplicates. Partial aggregation means each task
    shuffles at most one row per key.
    """
    max_version = F.max(row_version(df, keys, order_by))
    latest = df.groupBy(*map(column, keys)).agg(max_version.alias("_row"))
    return select_columns(latest.select(*map(column, keys), "_row.*"), *df.columns)


def row_version(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build the struct of non-key columns that :func:`latest_per_key` uses as its sort key."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    return struct(*map(column, [*order_by, *tiebreakers]))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``rank`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task limits its
    groups to ``n`` rows before the shuffle.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(window)).filter(column(rank) <= n)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    row_id: Sequence[Column | str],
    seed: int = 0,
) -> DataFrame:
    """Sample ``n`` rows per group uniformly without replacement, keeping smaller groups in full.

    Rows are ranked by a hash of ``row_id``, which must uniquely identify them. Unlike ``rand()``,
    this gives the same sample regardless of how the input is partitioned.
    """
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), *row_id))
    return top_per_group(hashed, keys, ["_ticket"], n, "_rank").drop("_ticket", "_rank")


def with_group_min_and_size(
    df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Add each group's minimum ``member_col`` as ``leader`` and its row count as ``group_size``.

    A plain window would send an entire group to one task. To avoid skew, groups are salted by
    ``member_col``, which should be unique, and only the per-bucket aggregates are combined. Rows
    with a null group key get nulls.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(column(member_col)), lit(_SALT_BUCKETS))
    )
    group_window = Window.partitionBy(column(group_col))
    group_stats = salted.groupBy(column(group_col), "_salt").agg(
        F.min(F.min(column(member_col))).over(group_window).alias("leader"),
        F.sum(count("*")).over(group_window).alias("group_size"),
    )
    joined = salted.join(group_stats, [group_col, "_salt"], "left")
    return select_columns(joined, *df.columns, "leader", "group_size")
