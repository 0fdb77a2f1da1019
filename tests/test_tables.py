from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from lakeprep import (
    Lakehouse,
    create_or_replace_table,
    drop_namespace,
    overwrite_table,
    scan_table,
)
from lakeprep.sinks.tables import (
    set_table_run_id,
    overwrite_table_partitions,
    get_table_run_id,
    write_with_quarantine,
    superseded_files,
)
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows


@pytest.fixture
def table(lake):
    lake.ensure_namespace("gold")
    return lake.qualify("gold.table")


def test_replace_table_replaces_schema_and_rows(spark, table):
    create_or_replace_table(from_rows(spark, "a int, b string", [(1, "x")]), table)
    rows = [("y", None), ("y", None)]
    create_or_replace_table(from_rows(spark, "`No. 'x'` string, a date", rows), table)
    assert scan_table(spark, table).dtypes == [("No. 'x'", "string"), ("a", "date")]
    assert_rows(scan_table(spark, table), rows)


def test_replace_table_from_itself_preserves_reader_snapshot(spark, table):
    create_or_replace_table(spark.range(3), table)
    snapshot_df = scan_table(spark, table)
    create_or_replace_table(snapshot_df.filter("id > 0"), table)
    assert_rows(scan_table(spark, table), [(1,), (2,)])
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_failed_write_preserves_existing_table(spark, table, partition_by):
    df = spark.range(8).withColumn("part", col("id") % 2)
    create_or_replace_table(df, table, partition_by)
    failing_expr = when(col("id") == 7, raise_error("lost")).otherwise(-col("id"))
    with pytest.raises(SparkRuntimeException, match="lost"):
        create_or_replace_table(df.withColumn("id", failing_expr), table, partition_by)
    assert_rows(scan_table(spark, table), df.collect())


def test_externally_created_table_can_be_replaced(spark, table):
    spark.range(5).write.format("json").saveAsTable(table)
    create_or_replace_table(spark.range(1), table)
    assert_rows(scan_table(spark, table), [(0,)])


def test_table_location_supports_special_characters(spark, lake, tmp_path):
    root = tmp_path / "año's 100% lake"
    special_lake = Lakehouse(spark, str(root), namespace_prefix=lake.namespace_prefix)
    for n_rows in (1, 2):
        table_df = special_lake.publish_table(spark.range(n_rows), "gold.table")
        assert table_df.count() == n_rows
        assert all(
            root in Path(unquote(urlparse(f).path)).parents
            for f in table_df.inputFiles()
        )
    df = spark.range(4).withColumn("part", col("id") % 2)
    special_lake.publish_table(df, "gold.parts", ["part"])
    overwrite_table_partitions(
        df.filter("id > 1"), special_lake.qualify("gold.parts"), "part", [0]
    )
    assert_rows(special_lake.read_table("gold.parts"), [(1, 1), (2, 0), (3, 1)])


@pytest.mark.parametrize("reasons", [[None, "bad"], [None, None], ["bad", "worse"]])
def test_rows_are_split_between_target_and_quarantine_tables(spark, lake, reasons):
    rows = list(enumerate(reasons))
    for batch in ([(8, None), (9, "old")], rows):
        accepted_df, quarantined_df = lake.publish_with_quarantine(
            from_rows(spark, "id int, why string", batch),
            "why",
            "gold.table",
            "gold.quarantine",
        )
    assert_rows(accepted_df, [(key,) for key, reason in rows if reason is None])
    assert_rows(quarantined_df, [(key, reason) for key, reason in rows if reason])


def test_relative_root_resolves_to_absolute_path(spark):
    assert Lakehouse(spark, "lake").uri("warehouse") == str(
        Path.cwd() / "lake" / "warehouse"
    )
    assert (
        Lakehouse(spark, "hdfs:///lake/").uri("bronze", "a") == "hdfs:///lake/bronze/a"
    )


@pytest.fixture
def plugin_writes(spark, configure, monkeypatch):
    """Mock a catalog plugin and capture the DataFrame and writer for each table written."""
    writes = {}

    def mock_write_to(df, name):
        writes[name] = df, mock.Mock()
        return writes[name][1]

    configure("spark.sql.catalog.plugin", "org.example.TransactionalCatalog")
    monkeypatch.setattr(type(spark.range(0)), "writeTo", mock_write_to)
    monkeypatch.setattr("lakeprep.sinks.tables._as_rows_of", lambda df, name: df)
    return writes


def test_plugin_catalog_uses_native_create_or_replace(spark, plugin_writes):
    create_or_replace_table(spark.range(1), "plugin.gold.table")
    _, writer = plugin_writes["plugin.gold.table"]
    writer.tableProperty().createOrReplace.assert_called_once()


def test_plugin_catalog_writes_target_and_quarantine_tables(spark, plugin_writes):
    df = from_rows(spark, "id int, why string", [(1, None), (2, "bad")])
    write_with_quarantine(df, "why", "plugin.gold.table", "plugin.gold.rest")
    assert_rows(plugin_writes["plugin.gold.table"][0], [(1,)])
    assert_rows(plugin_writes["plugin.gold.rest"][0], [(2, "bad")])


def test_plugin_catalog_overwrites_all_rows(spark, plugin_writes):
    overwrite_table(spark.range(2), "plugin.gold.table")
    written_df, writer = plugin_writes["plugin.gold.table"]
    assert_rows(written_df, [(0,), (1,)])
    assert spark.range(5).filter(*writer.overwrite.call_args.args).count() == 5


def test_plugin_catalog_overwrites_only_specified_partitions(spark, plugin_writes):
    overwrite_table_partitions(spark.range(3), "plugin.gold.table", "id", [1, 4])
    written_df, writer = plugin_writes["plugin.gold.table"]
    assert_rows(written_df, [(1,)])
    assert_rows(spark.range(9).filter(*writer.overwrite.call_args.args), [(1,), (4,)])


def test_lakehouses_with_shared_namespace_write_to_separate_roots(spark, tmp_path):
    df = spark.range(2).withColumns({"part": lit(0), "why": lit("bad")})
    for root in (tmp_path / "scratch", tmp_path / "real"):
        lake = Lakehouse(spark, str(root))
        lake.publish_table(df, "gold.shared", ["part"])
        overwrite_table(df, "gold.shared")
        overwrite_table_partitions(df, "gold.shared", "part", [0])
        lake.publish_with_quarantine(df, "why", "gold.shared_good", "gold.shared_bad")
        for name in ("gold.shared", "gold.shared_bad"):
            assert (
                str(root)
                in lake.read_table(name).select("_metadata.file_path").first()[0]
            )


def test_replace_table_clears_run_id(spark, table):
    assert get_table_run_id(spark, table) is None
    create_or_replace_table(spark.range(1), table)
    set_table_run_id(spark, table, "first")
    assert get_table_run_id(spark, table) == "first"
    create_or_replace_table(spark.range(2), table)
    assert get_table_run_id(spark, table) is None


def test_overwrite_resolves_columns_by_name_and_preserves_schema(spark, table):
    create_or_replace_table(from_rows(spark, "a bigint, b string", [(1, "x")]), table)
    overwrite_table(
        from_rows(spark, "B string, surplus int, a int", [("y", 0, 2)]), table
    )
    assert scan_table(spark, table).dtypes == [("a", "bigint"), ("b", "string")]
    assert_rows(scan_table(spark, table), [(2, "y")])
    overwrite_table(from_rows(spark, "a bigint, b string", []), table)
    assert_rows(scan_table(spark, table), [])


def test_overwrite_preserves_format_of_externally_created_table(spark, table):
    spark.range(5).write.format("json").saveAsTable(table)
    overwrite_table(spark.range(1), table)
    assert_rows(scan_table(spark, table), [(0,)])
    assert all(file.endswith(".json") for file in scan_table(spark, table).inputFiles())


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_removes_stale_partitions(spark, table, configure, mode):
    configure("spark.sql.sources.partitionOverwriteMode", mode)
    create_or_replace_table(
        from_rows(spark, "part int, a int", [(1, 1), (2, 2)]), table, ["part"]
    )
    overwrite_table(from_rows(spark, "part int, a int", [(2, 3)]), table)
    assert_rows(scan_table(spark, table), [(3, 2)])


def test_overwrite_rejects_missing_table_or_column(spark, table):
    with pytest.raises(ValueError, match="does not exist"):
        overwrite_table(spark.range(1), table)
    create_or_replace_table(from_rows(spark, "id int, b string", [(1, "x")]), table)
    with pytest.raises(ValueError, match=r"lack the columns \['b'\]"):
        overwrite_table(spark.range(1), table)
    assert_rows(scan_table(spark, table), [(1, "x")])


def test_only_specified_partitions_are_overwritten(spark, table):
    intact, replaced, emptied, added, absent = (
        date(2025, 1, day) for day in range(1, 6)
    )
    initial_rows = [(0, None), (1, intact), (2, replaced), (3, emptied)]
    create_or_replace_table(
        from_rows(spark, "id int, day date", initial_rows), table, ["day"]
    )

    def get_unaffected_files():
        metadata_df = scan_table(spark, table).filter("id < 2").select("_metadata.*")
        return set(metadata_df.select("file_path", "file_modification_time").collect())

    files_before = get_unaffected_files()
    updates_df = from_rows(
        spark, "day date, id int", [(replaced, 20), (added, 40), (intact, 10)]
    )
    for _ in range(2):
        overwrite_table_partitions(
            updates_df, table, "day", [replaced, emptied, added, absent]
        )
        assert_rows(
            scan_table(spark, table),
            [(0, None), (1, intact), (20, replaced), (40, added)],
        )
    assert get_unaffected_files() == files_before


def test_partition_overwrite_rejects_unpartitioned_table(spark, table):
    df = spark.range(2).withColumn("part", lit(0))
    create_or_replace_table(df, table)
    with pytest.raises(ValueError, match="partitioned by part"):
        overwrite_table_partitions(df, table, "part", [0])


def test_superseded_files_excludes_active_data_files(spark, lake):
    df = from_rows(spark, "id int, why string, part int", [(1, None, 1), (2, "bad", 2)])
    lake.publish_table(df, "gold.parts", ["part"])
    overwrite_table_partitions(df, lake.qualify("gold.parts"), "part", [2])
    for _ in range(2):
        lake.publish_with_quarantine(df, "why", "gold.accepted", "gold.rejected")
    df.write.partitionBy("part").saveAsTable(lake.qualify("gold.foreign"))
    overwrite_table_partitions(df, lake.qualify("gold.foreign"), "part", [1])
    superseded = superseded_files(spark, lake.qualify("gold")).collect()
    assert len(superseded) == 3
    table_names = ("parts", "accepted", "rejected", "foreign")
    tables = [
        lake.read_table(f"gold.{name}").select("_metadata.file_path")
        for name in table_names
    ]
    active_paths = [row.file_path for table in tables for row in table.collect()]
    assert len(active_paths) == 6
    assert not set(active_paths) & {file.file_path for file in superseded}


def test_session_catalog_can_be_specified_explicitly(spark, lake):
    lakehouse = Lakehouse(spark, lake.root, "spark_catalog", lake.namespace_prefix)
    lakehouse.publish_table(spark.range(1), "gold.table")
    assert_rows(
        lakehouse.publish_table(spark.range(2).toDF("key"), "gold.table"), [(0,), (1,)]
    )
    assert [t.name for t in spark.catalog.listTables(lakehouse.qualify("gold"))] == [
        "table"
    ]


def test_drop_non_empty_namespace_requires_cascade(spark, lake, table):
    create_or_replace_table(spark.range(1), table)
    lake.ensure_namespace("gold")
    copy_df = lake.publish_table(scan_table(spark, table), "other.copy")
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_EMPTY"):
        drop_namespace(spark, lake.qualify("gold"))
    assert scan_table(spark, table).count() == 1
    for _ in range(2):
        drop_namespace(spark, lake.qualify("gold"), cascade=True)
    assert not spark.catalog.databaseExists(lake.qualify("gold"))
    assert copy_df.count() == 1
