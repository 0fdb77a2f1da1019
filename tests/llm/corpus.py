"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeprep.sources.rows import from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É́ İ ß ΟΔΟΣ 📡\xa0x\x00y  z\x85",
    "z" * 30_000,
]

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = """
    bands block component_id copies count findings group host id ids item_id kept leader n_words
    part payload position row score shard size slice source_key spans start tags target text_hash
    ticket toxic weight width window words a.b
""".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprst" for vowel in "aeiou"]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, source)``, with extra columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    schema = "doc_id long, text string, source string"
    return with_conflicting_columns(from_rows(spark, schema, padded_rows))


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
