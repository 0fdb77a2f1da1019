"""Per-segment parameter estimates, with small segments shrunk towards their parent segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, zip_with

from lakeprep.operators.joins import broadcast_if_small, join_null_safe

# Row count at which a segment's estimate and its parent's are weighted equally.
SHRINKAGE_ROWS = 20


def roll_up_segments(
    segment_stats: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up ``segment_stats``, which must include ``n_rows``, over every prefix of ``keys``.

    ``n_keys`` is the number of grouping keys that define each segment.
    """
    return segment_stats.rollup(*keys).agg(
        sum(1 - grouping(key) for key in keys).alias("n_keys"),
        F.sum("n_rows").alias("n_rows"),
        *aggregates,
    )


def with_shrinkage_estimates(
    input_df: DataFrame, segments: DataFrame, keys: Sequence[str], params_col: str
) -> DataFrame:
    """Append the array column ``params_col``, blended across each row's segment hierarchy.

    A segment's weight relative to its parent grows with the square of its row count, so a noisy fit
    on two or three rows has little effect. Shrinkage is computed per segment, then joined to rows.
    """
    weight = 1 / (1 + F.pow(SHRINKAGE_ROWS / col("n_rows"), 2))

    def shrink(estimate: Column, parent: Column) -> Column:
        return coalesce(weight * estimate + (1 - weight) * parent, parent, estimate)

    def with_most_specific_estimate(df: DataFrame, output_col: str) -> DataFrame:
        for n_keys, level in enumerate(levels, 1):
            df = join_null_safe(df, level, keys[:n_keys], "left")
        estimate_cols = [level.columns[-1] for level in reversed(levels)]
        return df.withColumn(
            output_col, coalesce(*estimate_cols, global_estimate)
        ).drop(*estimate_cols)

    global_params = (
        segments.filter(col("n_keys") == 0).agg(F.max(params_col)).first()[0]
    )
    global_estimate = lit(global_params).cast("array<double>")
    levels = []
    for n_keys in range(1, len(keys) + 1):
        level = with_most_specific_estimate(
            segments.filter(col("n_keys") == n_keys), "_wider"
        )
        shrunk_estimate = zip_with(params_col, "_wider", shrink).alias(
            f"_level_{n_keys}"
        )
        levels.append(broadcast_if_small(level.select(*keys[:n_keys], shrunk_estimate)))
    return with_most_specific_estimate(input_df, params_col)
