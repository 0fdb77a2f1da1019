"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Labels are document-level. Spark first finds cue terms that distinguish toxic documents, and labels
their occurrences in those documents as toxic tokens. The CRF is trained on these weak labels. Its
marginals are then summed per document and calibrated against the document labels.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    exp,
    explode,
    explode_outer,
    greatest,
    left,
    lit,
    log,
    log1p,
    lower,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lakeprep.llm.batches import (
    arrow_schema,
    limit_batch_bytes,
    releases_memory,
    sum_segments,
    small_slices,
    split_words,
)
from lakeprep.llm.chain_crf import (
    PREFIX_LENGTHS,
    ChainCrf,
    fit_chain_crf,
    forward_backward,
)
from lakeprep.llm.expressions import find_all, text_or_empty
from lakeprep.llm.fitting import sample_by_key_hash, minimize
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

TOXICITY_THRESHOLD = 0.7

_TAGS_SCHEMA = (
    "n_words bigint, toxic_words double, spans array<struct<start:bigint,end:bigint>>"
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_SNIPPET_WORDS = 8
_MAX_TERM_CHARS = 64
# Thresholds for a term or prefix to be a cue: the share of its occurrences in toxic documents, and
# the log-likelihood ratio (in nats) of that share against the base rate of all terms.
_MIN_CUE_SHARE, _MIN_CUE_EVIDENCE = 0.6, 9.0
_MAX_CUE_TERMS = 5000
# Added to the word count to smooth densities, so that one word cannot dominate a short text.
_PRIOR_WORDS = 100
# Per-task inference batch size and word score cache size. Inference uses about 25 times the text's
# size in memory, and a cached word a few hundred bytes. Neither setting affects the scores.
_TAGGED_BYTES, _REMEMBERED_WORDS = 2**19, 2**17


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic regression weights that map its tags to a score."""

    field: ChainCrf
    calibration: tuple[float, ...]

    def score(self, tags: Column) -> Column:
        """Return the probability that a tagged document would be labelled toxic."""
        terms = zip(self.calibration, _document_features(tags), strict=True)
        return 1 / (1 + exp(-sum(weight * feature for weight, feature in terms)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_snippets: int = 30_000,
) -> ToxicityModel:
    """Train on the texts of at most ``max_documents`` rows of ``labels`` (``doc_id``, ``toxic``).

    The CRF is fitted on at most ``max_snippets`` eight-word snippets. Null labels are dropped,
    texts are deduplicated, and a text with conflicting labels is treated as toxic. With no toxic
    examples, no word is tagged and no score exceeds 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = broadcast_if_small(
        sample_by_key_hash(valid_labels, "doc_id", max_documents).distinct()
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = stage(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity_sample"
    )
    snippets = _sample_labelled_snippets(
        sample, _find_cue_terms(sample), max_snippets
    ).toArrow()
    token_labels = (
        snippets["marked"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    crf = fit_chain_crf(split_words(snippets["snippet"].combine_chunks()), token_labels)
    tagged = sample.select(
        "toxic", _build_tagger(docs.sparkSession, crf)("text").alias("tags")
    )
    return ToxicityModel(crf, _calibrate(tagged))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's full ``text`` using only its words, without a shuffle.

    Returns ``doc_id``, ``score`` from 0 to 1, the expected number of ``toxic_words`` and ``spans``:
    the code point offsets of runs of words with a toxic probability above 0.5. Each input row
    produces one output row, regardless of ``doc_id``. A null or empty text is scored as having no
    toxic words. Other columns are ignored.
    """
    tags = _build_tagger(docs.sparkSession, model.field)(text_or_empty())
    return docs.select("doc_id", tags.alias("tags")).select(
        "doc_id",
        model.score(col("tags")).alias("score"),
        "tags.toxic_words",
        "tags.spans",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
    tags = _build_tagger(docs.sparkSession, model.field)(text_or_empty())
    return docs.filter(model.score(tags) < threshold)


def _extract_terms() -> Column:
    return find_all(lower("text"), _TERM_PATTERN)


def _find_cue_terms(sample: DataFrame) -> list[str]:
    """Find terms that occur mostly in toxic documents, individually or grouped by prefix."""
    occurrences = sample.select(
        when(col("toxic"), xxhash64("text")).alias("toxic_text"),
        array_distinct(_extract_terms()).alias("terms"),
    ).select("toxic_text", explode_outer("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        count("*").alias("n"),
        count("toxic_text").alias("n_toxic"),
        F.min("toxic_text").alias("one_text"),
        F.max("toxic_text").alias("other_text"),
    )
    term_counts = stage(
        counts.filter(F.length("term") <= _MAX_TERM_CHARS), "term_counts"
    )
    base_rate = term_counts.agg(try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    prefixes = (
        concat(left("term", lit(length)), lit("-")) for length in PREFIX_LENGTHS
    )
    family_terms = term_counts.withColumn(
        "family", explode(array_distinct(array("term", *prefixes)))
    )
    n = F.sum("n")
    toxic_rate = F.sum("n_toxic") / F.sum("n")
    kl_divergence = toxic_rate * log(toxic_rate / base_rate) + zeroifnull(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    )
    in_multiple_toxic_docs = F.min("one_text") != F.max("other_text")
    families = family_terms.groupBy("family").agg(
        when(
            in_multiple_toxic_docs & (toxic_rate >= max(_MIN_CUE_SHARE, base_rate)),
            n * kl_divergence,
        ).alias("evidence")
    )
    significant_families = families.filter(col("evidence") >= _MIN_CUE_EVIDENCE)
    cues = family_terms.filter(col("n_toxic") > 0).join(
        significant_families, "family", "semi"
    )
    ranked_cues = (
        cues.select("term", "n_toxic").distinct().orderBy(desc("n_toxic"), "term")
    )
    return [row.term for row in ranked_cues.limit(_MAX_CUE_TERMS).collect()]


def _sample_labelled_snippets(
    sample: DataFrame, cues: list[str], max_snippets: int
) -> DataFrame:
    """Sample labelled snippets, stratified so that half contain a cue term.

    Sampling depends on the words and not the labels, so it does not bias a conditional model.
    """

    def is_cue(term: Column) -> Column:
        return term.isin(cues)

    starts = sequence(lit(1), greatest(size("terms"), lit(1)), lit(_SNIPPET_WORDS))
    snippet_terms = F.slice("terms", "start", _SNIPPET_WORDS)
    snippets = (
        sample.select(
            "toxic",
            xxhash64("text").alias("text_hash"),
            _extract_terms().alias("terms"),
        )
        .withColumn("start", explode(starts))
        .select(
            "toxic",
            xxhash64("text_hash", "start").alias("ticket"),
            snippet_terms.alias("terms"),
        )
    )
    labelled = stage(snippets, "toxicity_snippets").select(
        "ticket",
        exists("terms", is_cue).alias("has_cue"),
        concat_ws(" ", "terms").alias("snippet"),
        transform("terms", lambda term: col("toxic") & is_cue(term)).alias("marked"),
    )
    candidates = labelled.filter(
        F.length("snippet") <= _SNIPPET_WORDS * _MAX_TERM_CHARS
    )
    with_cue, without_cue = (
        candidates.filter(col("has_cue") == has_cue)
        .orderBy("ticket")
        .limit(max_snippets // 2)
        for has_cue in (True, False)
    )
    return with_cue.union(without_cue).orderBy("ticket")


def _document_features(tags: Column) -> list[Column]:
    per_thousand_words = 1000 * tags["toxic_words"] / (tags["n_words"] + _PRIOR_WORDS)
    return [lit(1.0), log1p(tags["toxic_words"]), log1p(per_thousand_words)]


def _calibrate(tagged: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression of the document labels on the summed CRF marginals."""
    columns = [col("toxic").cast("double"), *_document_features(col("tags"))]
    training_data = np.array(sorted(tagged.select(*columns).collect())).reshape(
        -1, len(columns)
    )
    labels = training_data[:, 0]
    features = training_data[:, 1:]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        log_normalizer = np.logaddexp(0, log_odds)
        residuals = np.exp(log_odds - log_normalizer) - labels
        return (log_normalizer - labels * log_odds).sum(), (
            residuals[:, None] * features
        ).sum(axis=0)

    return tuple(
        minimize(
            loss_and_gradient, np.full(features.shape[1], 0.1), max_steps=100
        ).tolist()
    )


def _build_tagger(
    spark: SparkSession, crf: ChainCrf
) -> Callable[[Column | str], Column]:
    """Build the tagging UDF. The broadcast CRF's size is bounded by its training snippets."""
    limit_batch_bytes(spark)
    weights = spark.sparkContext.broadcast(crf.weights)
    coupling = crf.coupling
    fields = list(arrow_schema(_TAGS_SCHEMA))

    def tag_texts(texts: pa.Array, word_score: Callable[[str], float]) -> pa.Array:
        words = split_words(texts)
        scores = np.fromiter(map(word_score, words.spellings()), float)[words.codes]
        marginals, _, _ = forward_backward(scores, words.bounds, coupling)
        is_toxic = marginals > 0.5
        spans = [[]] * len(texts)
        for i in np.unique(
            words.bounds.searchsorted(np.flatnonzero(is_toxic), "right") - 1
        ):
            spans[i] = _find_toxic_spans(
                texts[i].as_py(), is_toxic[words.bounds[i] : words.bounds[i + 1]]
            )
        columns = [np.diff(words.bounds), sum_segments(marginals, words.bounds), spans]
        arrays = (
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        )
        return pa.StructArray.from_arrays(list(arrays), fields=fields)

    @arrow_udf(_TAGS_SCHEMA)
    @releases_memory
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_score = lru_cache(_REMEMBERED_WORDS)(
            ChainCrf(weights.value, coupling).word_score
        )
        for batch in batches:
            slices = small_slices(batch, _TAGGED_BYTES)
            yield pa.concat_arrays(
                [tag_texts(batch[row_slice], word_score) for row_slice in slices]
            )

    return tag_batches


def _find_toxic_spans(text: str, is_toxic: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end offsets of each run of toxic words in ``text``."""
    matches = _WORD_PATTERN.finditer(text)
    n_consumed = 0
    spans = []
    for start, end in np.flatnonzero(
        np.diff(is_toxic, prepend=False, append=False)
    ).reshape(-1, 2):
        run = list(islice(matches, start - n_consumed, end - n_consumed))
        spans.append((run[0].start(), run[-1].end()))
        n_consumed = end
    return spans
