import logging
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, upper, when

from lakeprep import publish_files, scan_parquet
from lakeprep.sinks import compaction
from lakeprep.sinks.compaction import CompactionError, compact_files
from lakeprep.sinks.files import overwrite_partitions, summarize_manifest, write_parquet
from lakeprep.storage import checkpoint_root, scratch_uri, stage, unique_name
from tests.compare import assert_rows
from tests.workload import counted_work


def list_parquet_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*.parquet"))


def test_manifest_matches_files_on_disk(spark, tmp_path, caplog):
    publish_files(spark.range(50), str(tmp_path), "numbers")
    df = spark.range(9, numPartitions=3).filter("id > 2")
    with caplog.at_level(logging.INFO, "lakeprep"):
        manifest_df = publish_files(df, str(tmp_path), "numbers")
    files = list_parquet_files(tmp_path / "numbers")
    assert_rows(
        manifest_df.drop("file_path"),
        [
            (file.name, file.stat().st_size, pq.read_metadata(file).num_rows)
            for file in files
        ],
    )
    total_bytes = sum(file.stat().st_size for file in files)
    assert_rows(summarize_manifest(manifest_df), [("published", 6, 3, total_bytes)])
    assert all(file.name in caplog.text for file in files)


def test_append_mode_preserves_existing_files(spark, tmp_path):
    publish_files(spark.range(4), str(tmp_path), "numbers")
    existing_files = list_parquet_files(tmp_path)
    manifest_df = publish_files(spark.range(4), str(tmp_path), "numbers", mode="append")
    assert set(existing_files) < set(list_parquet_files(tmp_path))
    assert summarize_manifest(manifest_df).first().n_rows == 8


def test_publishing_empty_dataframe_reports_no_data(spark, tmp_path, caplog):
    manifest_df = publish_files(spark.range(0), str(tmp_path), "nothing")
    assert summarize_manifest(manifest_df).first()[:2] == ("no_data", 0)
    assert "No rows" in caplog.text


@pytest.fixture
def fragmented(spark, tmp_path):
    """Write a dataset with one large partition, two small ones and one already compacted."""
    id_col = col("id")
    partition_col = (
        when(id_col == 0, 3).when(id_col % 100 == 1, 2).when(id_col % 100 > 2, 1)
    )
    df = spark.range(30_000, numPartitions=12).select(
        md5((id_col % 20_000).cast("string")).alias("text"), partition_col.alias("part")
    )
    df.write.partitionBy("part").parquet(str(tmp_path / "data"))
    return tmp_path / "data"


def test_compaction_reaches_target_file_size_and_preserves_rows(spark, fragmented):
    rows = scan_parquet(spark, str(fragmented)).collect()
    already_compacted_files = list_parquet_files(fragmented / "part=3")
    target_bytes = (
        sum(file.stat().st_size for file in list_parquet_files(fragmented / "part=1"))
        // 3
    )
    report_df = compact_files(spark, str(fragmented), "part", target_bytes)
    assert_rows(
        report_df,
        [(1, 29_100, 12, 3), (2, 300, 12, 1), (None, 599, 12, 1), (3, 1, 1, 1)],
    )
    assert_rows(scan_parquet(spark, str(fragmented)), rows)
    assert list_parquet_files(fragmented / "part=3") == already_compacted_files
    for file in list_parquet_files(fragmented / "part=1"):
        assert file.stat().st_size == pytest.approx(target_bytes, rel=0.1)

    compacted_files = list_parquet_files(fragmented)
    compact_files(spark, str(fragmented), "part", target_bytes)
    assert list_parquet_files(fragmented) == compacted_files


def test_compaction_rebalances_skewed_files_at_target_file_count(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).select(
        md5(col("id").cast("string")).alias("x")
    )
    for batch_df in (df, *[df.limit(1)] * 3):
        batch_df.write.mode("append").parquet(str(tmp_path / "part=1"))
    target_bytes = (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path)) // 4
    )
    assert_rows(
        compact_files(spark, str(tmp_path), "part", target_bytes), [(1, 20_003, 4, 4)]
    )
    for file in list_parquet_files(tmp_path):
        assert file.stat().st_size == pytest.approx(target_bytes, rel=0.1)


def test_compaction_write_plan_has_no_sort(spark, fragmented, monkeypatch):
    table, plans = unique_name("compacted"), []
    spark.sql(
        f"CREATE TABLE {table} (text string) USING parquet PARTITIONED BY (part int)"
    )

    def capture_plan_and_write(df, uri, partition_by):
        explain_sql = f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}"
        plans.append(df.sparkSession.sql(explain_sql, rows=df).first().plan)
        overwrite_partitions(df, uri, partition_by)

    monkeypatch.setattr(compaction, "overwrite_partitions", capture_plan_and_write)
    compact_files(spark, str(fragmented), "part")
    spark.sql(f"DROP TABLE {table}")
    [plan] = plans
    assert "WriteFiles" in plan and "Sort" not in plan


def test_compaction_respects_and_preserves_session_config(spark, fragmented, configure):
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    compact_files(spark, str(fragmented), "part")
    [file] = list_parquet_files(fragmented / "part=1")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
    assert spark.conf.getAll == original_conf


def test_compaction_shuffles_rows_once(spark, fragmented, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    with counted_work(spark) as metrics:
        compact_files(spark, str(fragmented), "part")
    assert 30_000 <= metrics["shuffled"] < 31_000


def test_compaction_report_is_not_recomputed(spark, fragmented):
    report_df = compact_files(spark, str(fragmented), "part")
    with counted_work(spark) as metrics:
        assert sum(row.n_rows for row in report_df.collect()) == 30_000
    assert metrics["scanned"] == 0


@pytest.mark.parametrize("kind", ["string", "date", "timestamp", "timestamp_ntz"])
def test_compaction_handles_null_partitions_and_duplicate_rows(spark, tmp_path, kind):
    partition_col = when(
        col("id") % 2 == 0, lit("2025-03-01 02:30:00").cast(kind)
    ).alias("part")
    df = spark.range(8, numPartitions=2).select(
        lit(None).cast("string").alias("text"), partition_col
    )
    write_parquet(df, str(tmp_path), partition_by=["part"])
    report_df = compact_files(spark, str(tmp_path), "part", schema=df.schema)
    assert report_df.dtypes[0] == ("part", kind)
    assert_rows(report_df, [(row.part, 4, 2, 1) for row in df.distinct().collect()])
    assert_rows(scan_parquet(spark, str(tmp_path), df.schema), df.collect())


def test_compaction_preserves_original_files_if_staged_data_is_incomplete(
    spark, fragmented, monkeypatch
):
    original_files = list_parquet_files(fragmented)
    monkeypatch.setattr(
        compaction, "write_parquet", lambda df, uri: write_parquet(df.limit(9), uri)
    )
    with pytest.raises(CompactionError, match=str(fragmented)):
        compact_files(spark, str(fragmented), "part")
    assert list_parquet_files(fragmented) == original_files


def test_compaction_detects_corrupted_values(spark, fragmented, monkeypatch):
    def write_corrupted_data(df, uri, partition_by):
        overwrite_partitions(df.withColumn("text", upper("text")), uri, partition_by)

    monkeypatch.setattr(compaction, "overwrite_partitions", write_corrupted_data)
    with pytest.raises(CompactionError):
        compact_files(spark, str(fragmented), "part")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    assert scratch_uri(spark, "a") != scratch_uri(spark, "a")
    assert all(root in file for file in stage(spark.range(3), "a").inputFiles())


def test_checkpoint_dir_defaults_to_warehouse_in_local_mode():
    spark_context = mock.Mock(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    root = checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf=conf))
    spark_context.setCheckpointDir.assert_called_once_with(root)
    assert root.startswith("hdfs:///warehouse/")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
