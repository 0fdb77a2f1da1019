"""Detect personal data (PII) with fixed patterns and a semi-Markov conditional random field (CRF)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from lakeprep.llm.batches import arrow_schema, iter_rows
from lakeprep.llm.pii_patterns import PATTERN_KINDS, iter_pattern_spans
from lakeprep.llm.pii_segments import iter_candidate_passages
from lakeprep.llm.semi_crf import OUTSIDE_LABEL, SemiCrf, fit_semi_crf
from lakeprep.llm.spans import SPANS_TYPE

KINDS = (*PATTERN_KINDS, "name", "address", "national_id", "birth_date")

_FINDINGS_SCHEMA = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
_SEGMENTS_SCHEMA = (
    "example bigint, start int, length int, features array<string>, label int"
)
_MAX_EXAMPLE_CHARS = 300


def train_pii(examples: DataFrame, max_examples: int = 3000) -> SemiCrf:
    """Train the CRF on at most ``max_examples`` distinct labelled examples (``text``, ``spans``).

    An example is a sentence or phrase. Those over 300 characters or with a null column are skipped.
    Spans whose kind is not in ``KINDS`` get the outside label. A model trained without examples
    detects nothing.
    """
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            segment
            for row in iter_rows(batches, "text")
            for segment in _iter_candidate_segments(**row)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    valid_examples = (
        examples.select("text", "spans")
        .dropna()
        .filter(length("text") <= _MAX_EXAMPLE_CHARS)
    )
    keyed_examples = valid_examples.distinct().withColumn(
        "example", xxhash64("text", "spans")
    )
    segments = (
        keyed_examples.orderBy("example")
        .limit(max_examples)
        .mapInArrow(extract_features, _SEGMENTS_SCHEMA)
    )
    return fit_semi_crf(segments.toArrow(), len(KINDS) + 1)


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each ``text``, without a shuffle.

    ``pattern_spans`` holds the pattern matches. ``spans`` holds those plus each predicted entity
    that they do not fully cover. Both are sorted by start offset, then in ``KINDS`` order.

    The output has one row per input row, regardless of ``doc_id``. A null or empty text has no
    spans, and other columns are ignored.
    """
    findings_type = pa.struct(arrow_schema(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_detect_pii_spans(text.as_py() or "", model) for text in texts],
            findings_type,
        )

    findings = docs.select(
        "doc_id", detect_pii(col("text").cast("string")).alias("findings")
    )
    return findings.select("doc_id", "findings.*")


def _iter_candidate_segments(
    example: int, text: str, spans: list[dict]
) -> Iterator[dict]:
    """Yield candidate segments with features and labels. Assumes the example fits in one passage."""
    supported_spans = (span for span in spans if span and span["kind"] in KINDS)
    labels = {
        (span["start"], span["end"]): KINDS.index(span["kind"]) + 1
        for span in supported_spans
    }
    for passage in iter_candidate_passages(text):
        for end, candidates in enumerate(passage.candidates(), 1):
            for start, features in candidates:
                yield {
                    "example": example,
                    "start": start,
                    "length": end - start,
                    "features": features,
                    "label": labels.get(passage.offsets(start, end), OUTSIDE_LABEL),
                }


def _detect_pii_spans(text: str, model: SemiCrf) -> dict:
    pattern_spans = list(iter_pattern_spans(text))
    is_covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        is_covered[start:end] = True
    entities = (
        (KINDS[label - 1], *passage.offsets(start, end))
        for passage in iter_candidate_passages(text)
        for start, end, label in model.decode(passage.candidates())
    )
    model_spans = [
        (kind, start, end)
        for kind, start, end in entities
        if not is_covered[start:end].all()
    ]
    return {
        "pattern_spans": sorted(pattern_spans, key=_span_sort_key),
        "spans": sorted(pattern_spans + model_spans, key=_span_sort_key),
    }


def _span_sort_key(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])
