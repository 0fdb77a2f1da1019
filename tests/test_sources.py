"""Tests for the readers and parsers. Malformed files and failed responses are synthetic."""

import csv
import gzip
import io
import logging
from collections import Counter

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from lakeprep import MissingInputError, ingest_csv, ingest_json_records, scan_parquet
from lakeprep.functions.csv_text import MISSING_TOKENS
from lakeprep.functions.names import normalize_name
from lakeprep.sinks.landing import land, loaded_rows, skipped_rows
from lakeprep.sources.downloads import parse_downloads, read_downloads
from lakeprep.sources.files import list_files
from lakeprep.sources.pages import parse_pages
from lakeprep.sources.raw import SCHEMAS
from lakeprep.sources.responses import files_as_responses, repartition_if_small
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.workload import counted_work

TASK_FAILURE_EXCEPTIONS = (Py4JJavaError, PySparkException)


def write_files(directory, *contents):
    for index, content in enumerate(contents):
        (directory / f"file{index}").write_bytes(content.encode())
    return str(directory)


@pytest.mark.parametrize(
    "read", [scan_parquet, ingest_csv, ingest_json_records, list_files]
)
def test_missing_input_fails_fast(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="absent"):
        read(spark, str(tmp_path / "absent"))


def test_csv_schema_inference_ignores_missing_value_tokens(
    spark, tmp_path, either_ansi_mode
):
    header = "id,No. x,day,note,blank\n"
    uri = write_files(
        tmp_path,
        header + '1,2,2021-03-05,"a ""b"", c",\nNA,2.5,,"two\nlines",null\n',
        header + '3,"N/A",2021-03-06, año\\ ,\n',
    )
    df = ingest_csv(spark, uri)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert_rows(
        df,
        [
            (1, 2.0, "2021-03-05", 'a "b", c', None),
            (None, 2.5, None, "two\nlines", None),
            (3, None, "2021-03-06", " año\\ ", None),
        ],
    )


def test_missing_value_tokens_match_pandas(spark, tmp_path):
    values = [*MISSING_TOKENS, "na", " NA", "none", "-"]
    body = "id,value\n" + "".join(
        f"{index},{value}\n" for index, value in enumerate(values)
    )
    expected = pd.read_csv(io.StringIO(body)).dropna().itertuples(index=False)
    assert_rows(ingest_csv(spark, write_files(tmp_path, body)).dropna(), expected)


def test_csv_columns_map_to_declared_schema_by_name(spark, tmp_path):
    uri = write_files(tmp_path, "b,a\nNA,1\n?,x\n")
    df = ingest_csv(spark, uri, "a int, b string", na_values=["?"])
    assert_rows(df, [(1, "NA"), (None, None)])


parametrize_line_breaks = pytest.mark.parametrize("note", ["x", "x\r\n\ny"])


@parametrize_line_breaks
def test_csv_strips_bom_and_crlf_line_endings(spark, tmp_path, note):
    df = ingest_csv(
        spark, write_files(tmp_path, f'\N{BOM}a,b\r\n1,"{note}"\r\n\r\n2,y\r\n3\r\n')
    )
    assert df.columns == ["a", "b"]
    assert_rows(df, [(1, note), (2, "y"), (3, None)])


@parametrize_line_breaks
def test_csv_header_mismatch_raises(spark, tmp_path, note):
    uri = write_files(tmp_path, f'a,b\n1,"{note}"\n', "b,a\n2,1\n")
    with pytest.raises(TASK_FAILURE_EXCEPTIONS):
        ingest_csv(spark, uri, "a int, b int").collect()


@parametrize_line_breaks
def test_csv_extra_field_raises_regardless_of_column_pruning(spark, tmp_path, note):
    df = ingest_csv(
        spark, write_files(tmp_path, f'a,b\n1,"{note}"\n2,y,SURPLUS\n'), "a int"
    )
    for action in (df.collect, df.count):
        with pytest.raises(TASK_FAILURE_EXCEPTIONS, match="Surplus fields.* 2,y"):
            action()


def test_csv_unclosed_quote_raises(spark, tmp_path):
    with pytest.raises(TASK_FAILURE_EXCEPTIONS, match="Unbalanced quotes"):
        ingest_csv(spark, write_files(tmp_path, 'a,b\n1,"x\n2,y\n'))


def test_csv_matches_padded_headers_and_logs_missing_columns(spark, tmp_path, caplog):
    uri = write_files(tmp_path, " id orden ,Id Cliente\n1,2\n")
    assert_rows(
        ingest_csv(spark, uri, "`id orden` int, id_cliente int, piso int"),
        [(1, 2, None)],
    )
    assert "lacks the declared columns ['piso']" in caplog.text


@parametrize_line_breaks
def test_large_csv_file_is_split_across_partitions(spark, tmp_path, configure, note):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (f'{note}"{n}', f"\\,{note * (n % 7)}" * (900 if n == 50 else 1))
        for n in range(600)
    ]
    csv.writer(buffer := io.StringIO()).writerows([("a", "b"), *rows])
    df = ingest_csv(
        spark, write_files(tmp_path, buffer.getvalue()), "a string, b string"
    )
    assert_rows(df, rows)
    assert df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("n_rows", [300, 1500])
def test_csv_partition_size_stays_bounded_as_file_grows(
    spark, tmp_path, configure, n_rows
):
    line_bytes, lines_per_split = 20, 100
    configure("spark.sql.files.maxPartitionBytes", line_bytes * lines_per_split)
    rows = [(f"{n:09}", "x" * 9) for n in range(n_rows)]
    body = 'a,b\n0,"two\nlines"\n' + "".join(f"{a},{b}\n" for a, b in rows)
    df = ingest_csv(spark, write_files(tmp_path, body), "a string, b string")
    rows_with_task = df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows_with_task) == [("0", "two\nlines"), *rows]
    assert max(Counter(row.task for row in rows_with_task).values()) <= lines_per_split


def test_multiline_csv_is_scanned_once(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    body = "a,b\n" + "".join(f'{n},"two\nlines"\n' for n in range(2000))
    with counted_work(spark) as metrics:
        df = ingest_csv(spark, write_files(tmp_path, body), "a int, b string")
        assert_rows(df, [(n, "two\nlines") for n in range(2000)])
    assert metrics["scanned"] == pytest.approx(body.count("\n"), rel=0.05)


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_csv_edge_cases_preserve_all_records(
    spark, tmp_path, configure, monkeypatch, max_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    configure("spark.sql.files.maxPartitionNum", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("lakeprep.operators.joins.MAX_BROADCAST_BYTES", max_bytes)
    note = "x\n" + "a,b\n\n" * 100
    body = "\n\r\na,b\n" + f'1,"{note}"\n,\n\n1,NA\n' * 2
    (tmp_path / "with space and 100%.csv").write_bytes(body.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(body.encode()))
    df = ingest_csv(spark, write_files(tmp_path, body, "a,b\n", ""), "a int, b string")
    assert_rows(df, [(1, note), (None, None), (1, None)] * 6)


def test_multiline_csv_error_includes_file_name(spark, tmp_path):
    uri = write_files(tmp_path, 'a,b\n1,"x\ny"\n', 'a,b\n2,"x\n')
    with pytest.raises(TASK_FAILURE_EXCEPTIONS, match="Unbalanced quotes in .*file1"):
        ingest_csv(spark, uri, "a int, b string").collect()


def test_json_columns_are_union_of_keys(spark, tmp_path):
    uri = write_files(tmp_path, '[{"b": "1"},\n {"b": "2", "a": "x"}]', '[{"c": "y"}]')
    df = ingest_json_records(spark, uri)
    assert df.columns == ["a", "b", "c"]
    assert_rows(df, [(None, "1", None), ("x", "2", None), (None, None, "y")])
    assert ingest_json_records(spark, uri, "c string, b string").columns == ["c", "b"]


def test_truncated_json_file_raises(spark, tmp_path):
    with pytest.raises(TASK_FAILURE_EXCEPTIONS):
        ingest_json_records(
            spark, write_files(tmp_path, '[{"a": "1"},'), "a string"
        ).collect()


def test_files_with_different_headers_are_parsed_by_name(spark, tmp_path):
    uri = write_files(
        tmp_path, "id orden,Año\n1,x\n", "\N{BOM}AÑO,extra,ID_ORDEN\r\ny,,2"
    )
    downloads_df = files_as_responses(spark, uri, "file_id")
    parsed_df = parse_downloads(downloads_df, "ID_ORDEN int, `AÑO` string")
    assert_rows(parsed_df.select("ID_ORDEN", "AÑO"), [(1, "x"), (2, "y")])


def test_invalid_downloads_and_records_are_quarantined(
    spark, tmp_path, caplog, either_ansi_mode
):
    responses = [
        (500, "a\n1"),
        (200, None),
        (200, "a,A\n1,2"),
        (200, "a,b\n1\n2,x,y"),
        (200, "a"),
    ]
    downloads_df = from_rows(
        spark,
        SCHEMAS["installation_files"],
        [(file_id, None, *response) for file_id, response in enumerate(responses)],
    )
    with caplog.at_level(logging.WARNING):
        landed_df = land(
            parse_downloads(downloads_df, "A int, B string"), str(tmp_path / "landed")
        )
    assert_rows(loaded_rows(landed_df), [(3, 1, None)])
    assert_rows(
        skipped_rows(landed_df).drop("A", "B"),
        [
            (0, "http_error", None, None),
            (1, "empty", None, None),
            (2, "name_collision", None, None),
            (3, "surplus_fields", 2, "2,x,y"),
        ],
    )
    assert "Skipped 4 " in caplog.text


def test_parse_downloads_matches_stdlib_csv_reader(spark, any_dir):
    columns = ["ID_ORDEN", "CIUDAD", "SERIAL", "OBSERVACIONES"]
    expected = []
    df = read_downloads(spark, any_dir)
    for file_id, body in (
        df.where("http_status = 200").select("file_id", "body").collect()
    ):
        buffer = io.StringIO((body or "").removeprefix("\N{BOM}"), newline="")
        records = filter(None, csv.reader(buffer))
        header = [normalize_name(name) for name in next(records, [])]
        for record in records:
            if len(record) <= len(set(header)) == len(header):
                fields = zip(header, record, strict=False)
                non_null = {
                    name: value for name, value in fields if value not in MISSING_TOKENS
                }
                expected.append((file_id, *map(non_null.get, columns)))
    parsed_df = parse_downloads(df, ", ".join(f"{name} string" for name in columns))
    assert_rows(
        parsed_df.where("skip_reason IS NULL").select("file_id", *columns), expected
    )


def test_skipped_page_yields_one_row_with_skip_reason(spark):
    responses = [
        (503, "[{}]"),
        (200, ""),
        (200, "[{}"),
        (200, "[]"),
        (200, '[{},{"a":"1"}]'),
    ]
    pages_df = from_rows(
        spark,
        SCHEMAS["municipality_pages"],
        [
            (page_number, None, *response)
            for page_number, response in enumerate(responses)
        ],
    )
    assert_rows(
        parse_pages(pages_df).drop("fetched_at"),
        [
            (0, 0, None, "http_error"),
            (1, 0, None, "empty"),
            (2, 0, None, "malformed"),
            (4, 0, {}, None),
            (4, 1, {"a": "1"}, None),
        ],
    )


def test_repartition_if_small_only_affects_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(9, numPartitions=1)
    large_df = spark.range(9, numPartitions=cores + 1)
    assert repartition_if_small(small_df, "id").rdd.getNumPartitions() == cores
    assert repartition_if_small(large_df, "id") is large_df
