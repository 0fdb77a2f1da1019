"""Pipeline that turns raw documents into training tokens.

Removes toxic, near-duplicate and benchmark-contaminated documents, resamples the rest to the target
source weights, and writes them as Huffman-coded token ids. Each stage takes the session, the output
of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeprep.llm.decontamination import drop_contaminated, find_contaminated_passages
from lakeprep.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from lakeprep.llm.near_duplicates import drop_near_duplicates
from lakeprep.llm.queries import (
    SOURCE_WEIGHTS,
    export_and_list_tokens,
    fit_toxicity_model,
)
from lakeprep.llm.toxicity import drop_toxic
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 80%)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(
        docs, find_contaminated_passages(docs, read_raw(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return apply_mix(plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return a listing of the exported documents."""
    return export_and_list_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
