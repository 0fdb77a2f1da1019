"""Find near-duplicate documents with b-bit MinHash and verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Representatives that share an LSH band and have a high enough estimated similarity are linked
   into candidate groups.
3. Each group is verified by exact Jaccard similarity. Only the candidates' texts are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    when,
)

from lakeprep.llm.batches import arrow_schema, limit_batch_bytes, releases_memory
from lakeprep.llm.expressions import WORD_PATTERN, text_or_empty
from lakeprep.llm.linking import link_within_groups
from lakeprep.llm.minhash import SKETCH_SCHEMA, BBitMinHash
from lakeprep.operators.columns import select_columns
from lakeprep.operators.components import connected_components
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

_SHINGLES_PER_BLOCK = 2**19


def find_near_duplicate_components(
    docs: DataFrame, minhash: BBitMinHash = BBitMinHash(), block_documents: int = 512
) -> DataFrame:
    """Label each row with the lowest ``doc_id`` in its connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which flags that lowest id.
    ``block_documents`` controls task size and does not affect the result.

    The output has one row per input row. Null, empty or blank texts are never linked. Neither are
    rows with a null ``doc_id``, which are kept with a null component. Duplicate rows get the same
    label. Different texts that share a ``doc_id`` merge the edges they have as representatives.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"), text_or_empty().alias("text")
    )
    sketches = stage(_compute_sketches(texts, minhash), "minhash_sketches")
    by_digest = sketches.dropna(subset=["id", "set_digest"]).groupBy("set_digest")
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    representatives = stage(
        by_digest.agg(F.min("id").alias("id"), *sketch_aggs), "distinct_sets"
    )

    candidate_groups = _find_candidate_groups(representatives, minhash, block_documents)
    load = greatest(col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1 / block_documents))
    candidates = candidate_groups.join(representatives, "id").select(
        "group", "id", load.alias("load")
    )
    components = _verify_candidates(stage(candidates, "family_members"), texts, minhash)

    component_by_digest = representatives.join(components, "id", "left").select(
        "set_digest", coalesce("leader", "id").alias("leader")
    )
    component_id = when(col("id").isNotNull(), coalesce("leader", "id"))
    return sketches.join(component_by_digest, "set_digest", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each component, with all its columns.

    Rows that share a kept ``doc_id`` are deduplicated by text. All rows with a null id are kept.
    """
    by_id = find_near_duplicate_components(docs, minhash).groupBy("doc_id")
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = stage(
        id_stats.filter(~col("kept") | (col("n_rows") > 1)), "duplicate_ids"
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return select_columns(deduplicated, *docs.columns)


def _compute_sketches(texts: DataFrame, minhash: BBitMinHash) -> DataFrame:
    limit_batch_bytes(texts.sparkSession)
    sketch_type = pa.struct(arrow_schema(SKETCH_SCHEMA))

    @arrow_udf(SKETCH_SCHEMA)
    @releases_memory
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                map(minhash.sketch, minhash.shingle_sets(batch)), sketch_type
            )

    return texts.select("id", sketch_texts("text").alias("sketch")).select(
        "id", "sketch.*"
    )


def _find_candidate_groups(
    sketches: DataFrame, minhash: BBitMinHash, block_documents: int
) -> DataFrame:
    """Return ``id`` and ``group`` for the documents that may have a near duplicate."""
    buckets = sketches.select(
        explode("bands").alias("group"), "id", lit(1 / block_documents).alias("load")
    )
    signatures = sketches.select("id", col("signature").alias("payload"))
    candidate_edges = link_within_groups(buckets, signatures, minhash.match_signatures)
    return connected_components(candidate_edges).toDF("id", "group")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: BBitMinHash
) -> DataFrame:
    """Return each document that has a verified match, and the lowest id in its component."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "semi"
    )
    payloads = (
        candidate_texts.filter(col("text").rlike(WORD_PATTERN))
        .toDF("id", "payload")
        .distinct()
    )
    edges = link_within_groups(
        candidates, stage(payloads, "family_texts"), minhash.match_texts
    )
    labels = connected_components(edges).toDF("id", "component")
    min_ids = stage(
        labels.groupBy("component").agg(F.min("id").alias("leader")), "component_ids"
    )
    return labels.join(min_ids, "component").drop("component")
