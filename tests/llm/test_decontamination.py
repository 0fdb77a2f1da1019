import math
import random
import re

import pytest

from lakeprep.llm.decontamination import (
    drop_contaminated,
    find_contaminated_passages,
    measure_contamination,
)
from lakeprep.llm.queries import benchmark_contamination
from lakeprep.llm.sql import CONTAMINATION_SQL
from lakeprep.sources.rows import from_rows
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def make_benchmark(spark, items):
    return with_conflicting_columns(
        from_rows(spark, "item_id long, text string", items)
    )


def brute_force_passages(texts, items, containment):
    for item_id, item in items:
        item = item.split()
        for window in {tuple(item[i : i + 10]) for i in range(max(len(item) - 9, 1))}:
            n, shingle_size = len(window), min(len(window), 3)
            shingles = [slice(i, i + shingle_size) for i in range(n - shingle_size + 1)]
            for doc_id, text in texts:
                words = tuple(text.split())
                for start in range(len(words) - n + 1):
                    n_matches = sum(
                        words[start : start + n][s] == window[s] for s in shingles
                    )
                    if n_matches >= math.ceil(containment * len(shingles)):
                        yield doc_id, str(item_id), start, n


def test_contamination_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_contamination(spark, data_dir), data_dir, CONTAMINATION_SQL
    )


@pytest.mark.parametrize(("containment", "broadcast_bytes"), [(1.0, 0), (0.6, 2**20)])
def test_filters_have_no_false_negatives(
    spark, configure, monkeypatch, containment, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("lakeprep.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    texts = [(i, " ".join(rng.choices("aab", k=rng.randrange(40)))) for i in range(60)]
    items = [
        (n, " ".join(rng.choices("aab", k=n))) for n in (1, 2, 3, 6, 9, 10, 11, 25)
    ]
    passages = find_contaminated_passages(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        containment=containment,
    )
    expected = set(brute_force_passages(texts, items, containment))
    assert {"1", "25"} <= {item_id for _, item_id, *_ in expected}
    assert_rows(passages.drop("text_hash").distinct(), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", passages._jdf.queryExecution().toString()
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = " ".join(random_words(random.Random(1), 100_000)) + " " + BENCHMARK_ITEM
    nine_words = " ".join(BENCHMARK_ITEM.split()[:9])
    rows = [*enumerate(EDGE_CASE_TEXTS), (6, long_text), (7, nine_words)]
    rows += [(None, "École_X!"), (9, "école x")]
    rows += [(8, BENCHMARK_ITEM.upper().replace(" ", ",\n")[6:])] * 2 + [(8, "clean")]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (None, "École x"),
        (1, None),
        (2, "?!"),
    ]
    docs = make_documents(spark, rows)
    passages = find_contaminated_passages(docs, make_benchmark(spark, items))
    clean_rows = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 7),
        (5, 1),
        (7, 9),
        (8, 1),
        (9, 2),
    ]
    assert_rows(
        measure_contamination(docs, passages),
        [(*row, 0, [], False) for row in clean_rows]
        + [(6, 100_012, 12, ["10", "9"], True), (None, 2, 2, [], True)]
        + [(8, 11, 11, ["10", "9"], True)] * 2,
    )
    decontaminated_df = drop_contaminated(docs, passages)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_rows(decontaminated_df.select("doc_id"), [row[:1] for row in clean_rows])


def test_handles_empty_tables(spark):
    for rows, items in [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]:
        docs = make_documents(spark, rows)
        metrics = measure_contamination(
            docs, find_contaminated_passages(docs, make_benchmark(spark, items))
        )
        assert_rows(metrics, [(1, 12, 0, [], False)] * len(rows))
