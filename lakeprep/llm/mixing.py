"""Mix sources to target weights, filling each source's budget with whole documents.

Each source is first repeated for as many full epochs as fit its budget. For the remainder, its
documents are counted by exact size, a bounded knapsack decides how many of each size get an extra
copy, and a seeded hash selects which. Only the size histogram is gathered into a single task.

Documents of the same size are hashed into buckets (the ``slice`` column), which are selected whole
until the quota runs out. Only that cutoff bucket is shuffled and ranked; the others are decided
map-side.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeprep.llm.expressions import WORD_PATTERN, count_matches, text_or_empty
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

# Hash buckets per (source, size) group, since a single group can be very large.
_NUM_BUCKETS = 1024
# The part of a budget reserved for the knapsack. The rest is allocated proportionally across sizes.
_KNAPSACK_BUDGET = 2**16
_BUCKET_KEY_COLUMNS = ["source_key", "size", "slice"]
_QUOTAS_SCHEMA = "source_key string, size long, source_size long, target double, epochs int, n_extra long"


def word_count() -> Column:
    """Count the words in ``text``, the default measure of document size."""
    return count_matches(text_or_empty(), WORD_PATTERN)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The total budget, ``share`` of the corpus size, is split across sources by ``weights``
    (``source``, ``weight``). Each ``target`` is capped at ``max_repeats`` times its source's size,
    and the excess is redistributed to the other sources by weight. Returns ``doc_id``, ``size``,
    ``source_size``, ``target``, ``copies`` and the input nested in the struct ``row`` to avoid
    column name collisions. The result is deterministic regardless of input partitioning.

    Every row counts as a document, including duplicates and regardless of ``doc_id``. Null is a
    regular source, and sources without a positive weight are excluded from the mix. A null or empty
    text has size 0 and is included only in full epochs of its source. Empty input returns no rows.
    """
    size = zeroifnull(word_count() if size is None else size).cast("bigint")
    sample_hash = xxhash64(lit(seed), "doc_id")
    bucketed_docs = docs.select(
        "doc_id",
        _source_key(),
        size.alias("size"),
        sample_hash.alias("ticket"),
        pmod(sample_hash, lit(_NUM_BUCKETS)).alias("slice"),
        struct("*").alias("row"),
    )
    bucket_counts = stage(
        bucketed_docs.groupBy(*_BUCKET_KEY_COLUMNS).agg(count("*").alias("n_docs")),
        "size_counts",
    )
    histogram = bucket_counts.groupBy("source_key", "size").agg(
        F.sum("n_docs").alias("n_docs")
    )
    histogram_with_targets = histogram.join(
        _allocate_source_targets(histogram, weights, share, max_repeats), "source_key"
    )
    cutoffs = stage(
        _find_bucket_cutoffs(
            bucket_counts, _compute_source_quotas(histogram_with_targets, seed)
        ),
        "size_cuts",
    )
    with_cutoffs = bucketed_docs.join(
        broadcast_if_small(cutoffs), ["source_key", "size"]
    )

    needs_ranking = (col("slice") == col("cut")) & (col("quota") > 0)
    tie_break = [xxhash64("row.text")] if "text" in docs.columns else []
    rank = row_number().over(
        Window.partitionBy(*_BUCKET_KEY_COLUMNS).orderBy("ticket", *tie_break)
    )
    ranked = with_cutoffs.where(needs_ranking).withColumn(
        "is_extra", rank <= col("quota")
    )
    unranked = with_cutoffs.where(~needs_ranking).withColumn(
        "is_extra", col("slice") < col("cut")
    )
    copies = col("epochs") + col("is_extra").cast("int")
    return unranked.union(ranked).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), "row"
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each document in a :func:`plan_mix` result ``copies`` times, with its input columns."""
    return plan.select(inline(array_repeat("row", col("copies"))))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Choose how many of the ``counts`` documents of each size to select to total ``budget``.

    The bulk is allocated proportionally, which preserves the size distribution. A knapsack then
    fills the remainder as closely as the unselected documents allow.
    """
    selected = _allocate_proportionally(
        sizes, counts, max(budget - _KNAPSACK_BUDGET, 0)
    )
    return selected + _solve_bounded_knapsack(
        sizes, counts - selected, budget - int(selected @ sizes), seed
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``, so that null sources match in an equi-join."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source_key")


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget across sources by weighted water-filling, up to each source's cap.

    Sources are ordered by when they reach their cap. Each gives a candidate level (budget per unit
    of weight) that assumes all preceding sources are capped. The level rises while that assumption
    holds and falls afterwards, so the maximum is the correct one.
    """
    positive_weights = weights.where(col("weight") > 0).groupBy(_source_key())
    sources = (
        histogram.groupBy("source_key")
        .agg(F.sum(col("size") * col("n_docs")).alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
    )
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    global_window = Window.partitionBy()
    cap_order = Window.orderBy(cap / weight, "source_key")
    preceding_caps = F.sum(when(weight > 0, cap)).over(
        cap_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        share
    ) - zeroifnull(preceding_caps)
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_order) + weight
    )
    uncapped_target = zeroifnull(F.max("level").over(global_window) * weight)
    return sources.withColumn("level", remaining_budget / remaining_weight).select(
        "source_key", "source_size", least(cap, uncapped_target).alias("target")
    )


def _compute_source_quotas(histogram_with_targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the number of extra copies for each source and size."""

    def compute_quotas(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("size")
        budget = round(histogram["target"].iloc[0])
        source_size = int(histogram["source_size"].iloc[0])
        epochs, remainder = divmod(budget, max(source_size, 1))
        n_extra = fit_budget(
            histogram["size"].to_numpy(),
            histogram["n_docs"].to_numpy(),
            remainder,
            seed,
        )
        return histogram.drop(columns="n_docs").assign(epochs=epochs, n_extra=n_extra)

    return histogram_with_targets.groupBy("source_key").applyInPandas(
        compute_quotas, _QUOTAS_SCHEMA
    )


def _find_bucket_cutoffs(bucket_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source and size, find the first bucket not fully selected and its remaining ``quota``."""
    running_count = F.sum("n_docs").over(
        Window.partitionBy("source_key", "size").orderBy("slice")
    )
    with_remaining = bucket_counts.join(quotas, ["source_key", "size"]).withColumn(
        "n_left", col("n_extra") - running_count
    )
    cutoff_bucket = F.min(when(col("n_left") < 0, col("slice")))
    remaining_quota = F.min(when(col("n_left") >= 0, col("n_left")))
    return with_remaining.groupBy(*quotas.columns).agg(
        coalesce(cutoff_bucket, lit(_NUM_BUCKETS)).alias("cut"),
        coalesce(remaining_quota, "n_extra").alias("quota"),
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each size within ``budget``; smaller sizes absorb rounding error."""
    selected = np.zeros_like(counts)
    carry = 0.0
    fraction = budget / max(int(sizes @ counts), 1)
    for i in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += fraction * counts[i] * sizes[i]
        selected[i] = max(
            0, min(counts[i], round(carry / sizes[i]), budget // sizes[i])
        )
        carry -= selected[i] * sizes[i]
        budget -= selected[i] * sizes[i]
    return selected


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Find the counts whose total size is closest to ``budget``; ties go to the lower total.

    Binary splitting bundles the documents of each size in powers of two, which can form any count.
    The dynamic programming table records which bundle first reached each total. Bundles are visited
    in seeded random order to avoid bias towards any size.
    """
    bundles = []
    for i in np.flatnonzero(sizes):
        remaining = min(counts[i], 2 * budget // sizes[i])
        n = 1
        while remaining > 0:
            bundles.append((i, min(n, remaining)))
            remaining, n = remaining - n, 2 * n
    reachable = np.zeros(2 * budget + 1, bool)
    reached_by = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_index in np.random.default_rng(seed % 2**64).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, n = bundles[bundle_index]
        bundle_size = n * sizes[i]
        new_totals = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_totals], reached_by[new_totals] = True, bundle_index
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, n = bundles[reached_by[total]]
        selected[i] += n
        total -= n * sizes[i]
    return selected
