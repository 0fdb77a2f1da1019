import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from lakeprep.cli import main
from lakeprep.llm.batches import small_slices, split_words
from lakeprep.llm.fitting import sample_by_key_hash, minimize
from lakeprep.llm.queries import JOBS
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, write_tables


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\xa0📡")), st.integers(1, 30))
def test_splits_on_ascii_whitespace_for_any_slice_size(texts, n_bytes):
    batch, actual = pa.array(texts, pa.string()), []
    for rows in small_slices(batch, n_bytes):
        words = split_words(batch[rows])
        actual += map(
            list, np.split(words.spellings()[words.codes], words.bounds[1:-1])
        )
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_minimize_solves_ridge_regression():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 8)) * np.logspace(-1, 1, 8)
    target = rng.normal(size=50)

    def loss(weights):
        errors = features @ weights - target
        return errors @ errors / 2, features.T @ errors

    expected = np.linalg.solve(features.T @ features + np.eye(8), features.T @ target)
    assert minimize(loss, np.ones(8), max_steps=200) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("n_rows", [0, 30, 20_000])
def test_sample_by_key_hash_returns_rows_with_lowest_hashes(spark, n_rows):
    df = spark.range(n_rows, numPartitions=7)
    assert_rows(sample_by_key_hash(df, "id", 50), df.orderBy(xxhash64("id")).take(50))


def test_query_runs_from_cli(spark, tmp_path, lake):
    input_dir = write_tables(
        tmp_path, documents=make_documents(spark, [(1, "too short")])
    )
    args = [
        "--input",
        input_dir,
        "--output",
        lake.root,
        "--namespace-prefix",
        lake.namespace_prefix,
    ]
    main(["document_quality", *args], JOBS)
    assert_rows(
        lake.read_table("reports.document_quality").select("n_words", "kept"),
        [(2, False)],
    )
