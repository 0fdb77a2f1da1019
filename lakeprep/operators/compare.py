"""Compare tables without a primary key by treating them as multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from lakeprep.functions.names import column
from lakeprep.operators.joins import broadcast_if_small, join_null_safe
from lakeprep.storage import stage

_COPIES_PER_CHUNK = 10_000


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    left_count_col: str = "n_left",
    right_count_col: str = "n_right",
) -> DataFrame:
    """Return the distinct rows whose counts differ between ``left`` and ``right``.

    Null equals null and NaN equals NaN. Uses a single aggregation over the union instead of a
    join, so duplicate rows are counted before the shuffle.
    """
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    counts = combined.groupBy(*map(column, left.columns)).agg(
        count_if("_left").alias(left_count_col),
        count_if(~F.col("_left")).alias(right_count_col),
    )
    return counts.filter(column(left_count_col) != column(right_count_col))


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remove one row from ``left`` for each matching row in ``right``, like ``exceptAll``.

    ``exceptAll`` shuffles every row and regenerates all duplicates of a row in a single task. This
    version aggregates only matched rows and regenerates their remaining copies in parallel chunks.
    """
    names = left.columns
    right_counts = right.groupBy(*map(column, names)).agg(count("*").alias("_n_lost"))
    right_counts = broadcast_if_small(stage(right_counts, "removed_rows"))
    n_remaining = count("*") - F.max("_n_lost")
    remaining = (
        join_null_safe(left, right_counts, names)
        .groupBy(*map(column, names))
        .agg(F.min(struct(*map(column, names))).alias("_row"), n_remaining.alias("_n"))
        .filter(F.col("_n") > 0)
    )
    chunk_bounds = sequence("_n", lit(1), lit(-_COPIES_PER_CHUNK))
    chunks = remaining.select("_row", explode(chunk_bounds).alias("_n"))
    repartitioned = chunks.repartition(
        left.sparkSession.sparkContext.defaultParallelism
    )
    copies = array_repeat("_row", least("_n", lit(_COPIES_PER_CHUNK)).cast("int"))
    return join_null_safe(left, right_counts, names, "anti").union(
        repartitioned.select(inline(copies))
    )


def checksum(names: Sequence[str]) -> Column:
    """Return an aggregate checksum of the named columns that is independent of row order."""
    cols = [column(name) for name in names]
    # xxhash64 skips nulls, so (x, null) and (null, x) would collide without the null flags.
    row_hash = xxhash64(*cols, *(col.isNull() for col in cols))
    return F.sum(row_hash.cast("decimal(38,0)"))
