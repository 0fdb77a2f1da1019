"""Single-pass approximate aggregations whose shuffle size does not grow with cardinality.

Sketches are merged in two stages through a fixed number of shards, so no single task has to merge
a sketch from every input partition.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    collect_list,
    count,
    flatten,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeprep.functions.names import column

_SHARDS = 64


def estimate_cardinalities(
    df: DataFrame, period: Column, precision: int = 14
) -> DataFrame:
    """Return ``n_non_null`` and ``approx_distinct`` for every column, per period and for ``all``.

    Uses HyperLogLog sketches with ``2 ** precision`` registers (0.8% standard error by default).
    The per-period sketches are merged for ``all``, so the table is scanned only once.
    """
    indices = range(len(df.columns))
    cols = [column(name) for name in df.columns]
    hashes = [when(col.isNotNull(), xxhash64(col)) for col in cols]
    shards = df.groupBy(period.cast("string").alias("period"), _shard_id()).agg(
        *(count(cols[i]).alias(f"count_{i}") for i in indices),
        *(hll_sketch_agg(hashes[i], precision).alias(f"sketch_{i}") for i in indices),
    )
    estimates = [
        struct(
            lit(name).alias("column_name"),
            F.sum(f"count_{i}").alias("n_non_null"),
            hll_sketch_estimate(hll_union_agg(f"sketch_{i}")).alias("approx_distinct"),
        )
        for i, name in enumerate(df.columns)
    ]
    merged = shards.rollup("period").agg(
        array(*estimates).alias("estimates"), (grouping("period") == 1).alias("overall")
    )
    period_label = when(F.col("overall"), "all").otherwise(F.col("period"))
    return merged.select(period_label.alias("period"), inline("estimates")).select(
        "column_name", "period", "n_non_null", "approx_distinct"
    )


def frequent_values(df: DataFrame, name: str, share: float = 0.01) -> DataFrame:
    """Return values found in at least ``share`` of a column's non-null rows, with ``approx_rows``.

    There are no false negatives, and no value below ``0.8 * share`` is returned. The frequent-items
    sketch bounds each count's error by ``0.1 * share * total_rows``; ``total_rows`` is exact.
    """
    sketch_size = math.ceil(50 / share)
    values = df.select(column(name).alias("item")).dropna()
    top_k = call_function(
        "approx_top_k", F.col("item"), lit(sketch_size), lit(sketch_size)
    )
    shards = values.groupBy(_shard_id()).agg(
        top_k.alias("items"), count("*").alias("n_rows")
    )
    merged = shards.agg(
        flatten(collect_list("items")).alias("items"),
        F.sum("n_rows").alias("total_rows"),
    )
    return (
        merged.select(inline("items"), "total_rows")
        .groupBy("item", "total_rows")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= 0.9 * share * F.col("total_rows"))
        .select(F.col("item").alias(name), "approx_rows", "total_rows")
    )


def _shard_id() -> Column:
    return (spark_partition_id() % _SHARDS).alias("shard")
