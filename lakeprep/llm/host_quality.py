"""Document-level and host-level quality filters, in pure Spark SQL.

If most of a host's documents fail the rules, the rest are likely to be low quality too. Each host's
failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so that a
host is not rejected because of a few chance failures in a small sample.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from lakeprep.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    find_all,
    let,
    text_or_empty,
)
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1e6


class QualityRules(NamedTuple):
    """Per-document thresholds. The first two reject the document; all four count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_duplicate_line_percent: int = 30


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, given by its ``mean`` and pseudo-count ``strength``."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    max_host_failure_rate: float = 0.5,
    min_excess_rate: float = 0.1,
) -> DataFrame:
    """Compute quality metrics per ``text`` and failure rates per ``host``, and set ``kept``.

    A document is ``base_failed`` if it is too short or too repetitive. A host is rejected if its
    smoothed failure rate exceeds ``max_host_failure_rate`` and is more than ``min_excess_rate``
    above the corpus rate. A document is kept if neither applies.

    Each input row produces one output row and counts towards its host, including duplicates and
    regardless of ``doc_id``. A null or empty text has no words and fails. A row with a null host is
    evaluated on its text alone. Other columns are ignored, and empty input returns no rows.
    """
    host = col(host) if isinstance(host, str) else host
    doc_metrics = stage(
        _apply_rules(_compute_document_metrics(docs, host), rules), "document_measures"
    )
    counts = (
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed"))
    )
    hosts = stage(counts, "host_failures")
    prior = fit_beta_prior(hosts)
    smoothed_rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    host_rates = hosts.select("host", smoothed_rate.alias("host_failure_rate"))
    threshold = max(max_host_failure_rate, prior.mean + min_excess_rate)
    host_rejected = coalesce(col("host_failure_rate") > threshold, lit(False))
    docs_with_rates = doc_metrics.join(broadcast_if_small(host_rates), "host", "left")
    return docs_with_rates.select(
        *doc_metrics.columns, "host_failure_rate"
    ).withColumns(
        {"host_rejected": host_rejected, "kept": ~col("base_failed") & ~host_rejected}
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``n_docs`` and ``n_failed`` by the method of moments.

    Only overdispersion (variance beyond binomial sampling noise) weakens the prior.
    """
    n = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = hosts.agg(
        count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, _MAX_PRIOR_STRENGTH)
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess = squared_failures - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess - 1 if min(excess, max_excess) > 0 else _MAX_PRIOR_STRENGTH
    )
    return BetaPrior(mean, min(max(strength, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH))


def _compute_document_metrics(docs: DataFrame, host: Column) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        host.alias("host"),
        find_all(text, WORD_PATTERN).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    bigint_metrics = {name: metric.cast("bigint") for name, metric in metrics.items()}
    return tokenized.withColumns(bigint_metrics).drop("words", "lines")


def _apply_rules(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting makes duplicates adjacent. A fast first pass sorts longs that pack each trigram's hash
    into the high bits and its position into the low bits. A second pass sorts by the actual words,
    but only for trigrams that share a hash.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [get(words, start + i) for i in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    def find_duplicates(items: Column, key) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return key(item).isin(
                    key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(sort_array(items), keep_adjacent_duplicates)

    # The last two trigrams are truncated to different lengths, so they never match another trigram.
    packed_hashes = transform(
        words, lambda _, i: shiftleft(xxhash64(*trigram_at(i)), 32) + i
    )
    candidates = transform(
        find_duplicates(packed_hashes, lambda packed: shiftright(packed, 32)),
        unpack_trigram,
    )
    starts = find_duplicates(candidates, lambda candidate: candidate["words"])["start"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
    )
