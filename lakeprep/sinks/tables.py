"""Catalog table writers and namespace management.

A catalog plugin replaces tables atomically. Spark's built-in catalog cannot: ``saveAsTable`` drops
the old table before writing the new one. On the built-in catalog, each table version is therefore
written to its own directory, and the table location is updated only after the write completes.
"""

import hashlib
import json
from collections.abc import Collection, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeprep.functions.names import column, quote
from lakeprep.operators.columns import find_field
from lakeprep.sinks.files import rebalance_partitions, write_parquet
from lakeprep.sources.files import list_files, scan_table
from lakeprep.storage import join_uri, unique_name

_LAYOUT_PROPERTY = "lakeprep.layout"
_RUN_PROPERTY = "lakeprep.run"
_VERSIONS_SUFFIX = ".versions"


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace unless it exists; an existing one keeps its location and tables."""
    location_clause = "" if location is None else "LOCATION :location"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
        args={"name": name, "location": location},
    )


def drop_namespace(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a namespace if it exists. Fails if it contains tables, unless ``cascade`` is set."""
    drop_mode = "CASCADE" if cascade else "RESTRICT"
    spark.sql(
        f"DROP NAMESPACE IF EXISTS IDENTIFIER(:name) {drop_mode}", args={"name": name}
    )


def create_or_replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    base_uri: str | None = None,
) -> None:
    """Create a table, or replace both its schema and its rows.

    The old table stays readable until the write completes and is unchanged if it fails, and ``df``
    may read from it. Its files are not deleted, as running queries may still be using them.
    On the built-in catalog, new files are written under ``base_uri``. By default they go alongside
    the previous versions, or under the namespace location.
    """
    spark = df.sparkSession
    if _in_plugin_catalog(spark, name):
        writer = df.writeTo(name).tableProperty(_RUN_PROPERTY, "")
        if partition_by:
            writer = writer.partitionedBy(*map(column, partition_by))
        writer.createOrReplace()
        return
    location = _new_version_uri(spark, name, base_uri)
    write_parquet(
        rebalance_partitions(df, partition_by), location, "errorifexists", partition_by
    )
    _register_table_location(df, name, location, partition_by)


def write_with_quarantine(
    df: DataFrame,
    reason_col: str,
    name: str,
    quarantine_name: str,
    base_uri: str | None = None,
) -> None:
    """Create or replace a table and its quarantine table, which must share a namespace.

    Rows with a non-null ``reason_col`` go to ``quarantine_name``; the rest go to ``name``, without
    that column. On the built-in catalog, both are written in a single pass over ``df``.
    """
    if name.rpartition(".")[0] != quarantine_name.rpartition(".")[0]:
        raise ValueError(f"{name} and {quarantine_name} are in different namespaces")
    has_reason = column(reason_col).isNotNull()
    accepted = df.filter(~has_reason).drop(reason_col)
    quarantined = df.filter(has_reason)
    if _in_plugin_catalog(df.sparkSession, name):
        create_or_replace_table(quarantined, quarantine_name)
        create_or_replace_table(accepted, name)
        return
    location = _new_version_uri(df.sparkSession, name, base_uri)
    write_parquet(
        df.withColumn("set_aside", has_reason), location, "errorifexists", ["set_aside"]
    )
    _register_table_location(
        quarantined, quarantine_name, join_uri(location, "set_aside=true"), ()
    )
    _register_table_location(accepted, name, join_uri(location, "set_aside=false"), ())


def versions_uri(spark: SparkSession, name: str) -> str | None:
    """Return a table's versions directory, or ``None`` if this module does not manage it."""
    if _in_plugin_catalog(spark, name) or _LAYOUT_PROPERTY not in _get_table_properties(
        spark, name
    ):
        return None
    return (
        _describe_table(spark, name)["location"].rpartition(_VERSIONS_SUFFIX)[0]
        + _VERSIONS_SUFFIX
    )


def _new_version_uri(
    spark: SparkSession, name: str, base_uri: str | None = None
) -> str:
    if base_uri is None and (versions_dir := versions_uri(spark, name)):
        return join_uri(versions_dir, unique_name("version"))
    namespace, _, table = name.rpartition(".")
    base_uri = base_uri or _namespace_uri(
        spark, namespace or spark.catalog.currentDatabase()
    )
    return join_uri(base_uri, table + _VERSIONS_SUFFIX, unique_name("version"))


def _namespace_uri(spark: SparkSession, namespace: str) -> str:
    return unquote(spark.catalog.getDatabase(namespace).locationUri)


def _register_table_location(
    df: DataFrame, name: str, location: str, partition_by: Sequence[str]
) -> None:
    """Register ``location`` as table ``name`` with the schema of ``df``, without moving data."""
    spark = df.sparkSession
    name = name.removeprefix("spark_catalog.")
    layout_ddl = f"({df.schema.toNullable().toDDL()}) USING parquet"
    if partition_by:
        layout_ddl += f" PARTITIONED BY ({', '.join(map(quote, partition_by))})"
    layout_id = hashlib.sha256(layout_ddl.encode()).hexdigest()
    staging_table = unique_name(f"{name}_draft")
    args = {
        "name": name,
        "draft": staging_table,
        "location": location,
        "layout_id": layout_id,
    }
    properties = _get_table_properties(spark, name)
    if properties.get(_LAYOUT_PROPERTY) == layout_id and not partition_by:
        if properties.get(_RUN_PROPERTY):
            set_table_run_id(spark, name, "")
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", args=args)
        return
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:draft) {layout_ddl} LOCATION :location "
        f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout_id)",
        args=args,
    )
    if partition_by:
        spark.catalog.recoverPartitions(staging_table)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args=args)
    spark.sql("ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:name)", args=args)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the rows of an existing table, keeping its schema.

    Columns are resolved by name. Raises before writing if the table does not exist or ``df`` is
    missing one of its columns. A table created by other code in the built-in catalog keeps its
    format and location, so it is overwritten in place, as with ``INSERT OVERWRITE``.
    """
    spark = df.sparkSession
    rows = _as_rows_of(df, name)
    if _in_plugin_catalog(spark, name):
        rows.writeTo(name).overwrite(lit(True))
    elif _LAYOUT_PROPERTY in _get_table_properties(spark, name):
        create_or_replace_table(
            rows, name, _describe_table(spark, name).get("partition_columns", ())
        )
    else:
        rows.write.insertInto(name, overwrite=True)


def overwrite_table_partitions(
    df: DataFrame, name: str, partition: str, values: Collection[int | date]
) -> None:
    """Overwrite the table partitions listed in ``values`` with the matching rows of ``df``.

    A listed partition with no rows in ``df`` becomes empty; unlisted partitions are untouched.
    ``df`` may read from the table. Each partition is replaced atomically, even if the job crashes.
    """
    spark = df.sparkSession
    if not all(type(value) in (int, date) for value in values):
        raise TypeError(f"Partition values must be integers or dates: {values}")
    partition_filter = column(partition).isin(*values)
    rows = _as_rows_of(df, name).filter(partition_filter)
    if _in_plugin_catalog(spark, name):
        rows.writeTo(name).overwrite(partition_filter)
        return
    metadata = _describe_table(spark, name)
    if not _is_parquet(metadata) or metadata.get("partition_columns") != [partition]:
        raise ValueError(f"{name} is not a Parquet table partitioned by {partition}")
    location = _new_version_uri(spark, name)
    write_parquet(rows, location, "errorifexists", [partition])
    spec = f"PARTITION ({quote(partition)} = :value)"
    for value in values:
        args = {
            "name": name,
            "value": value,
            "folder": join_uri(location, f"{partition}={value}"),
        }
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {spec} LOCATION :folder",
            args,
        )
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) {spec} SET LOCATION :folder", args)


def superseded_files(
    spark: SparkSession, namespace: str, base_uri: str | None = None
) -> DataFrame:
    """List the files of old table versions in a namespace of the built-in catalog.

    No table references these files. Files from in-progress writes are included too, so expire them
    by age. ``base_uri`` is the directory to search and defaults to the namespace location.
    """
    is_versioned = col("file_path").contains(f"{_VERSIONS_SUFFIX}/")
    all_files = list_files(spark, base_uri or _namespace_uri(spark, namespace))
    files = all_files.filter(is_versioned).drop("content")
    for table in spark.catalog.listTables(namespace):
        name = f"{namespace}.{table.name}"
        if not table.isTemporary and _is_parquet(_describe_table(spark, name)):
            active_files = (
                scan_table(spark, name).select("_metadata.file_path").distinct()
            )
            files = files.join(active_files, "file_path", "anti")
    return files


def set_table_run_id(spark: SparkSession, name: str, run_id: str) -> None:
    """Store the publishing run's ID as a table property. Replacing the table clears it."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_RUN_PROPERTY}' = :run_id)",
        args={"name": name, "run_id": run_id},
    )


def get_table_run_id(spark: SparkSession, name: str) -> str | None:
    """Return a table's run ID, or ``None`` if it is unset or the table does not exist."""
    return _get_table_properties(spark, name).get(_RUN_PROPERTY) or None


def _describe_table(spark: SparkSession, name: str) -> dict:
    result = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    return json.loads(result.first()[0])


def _is_parquet(metadata: dict) -> bool:
    return metadata.get("provider", "").lower() == "parquet"


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}).collect()
    )


def _as_rows_of(df: DataFrame, name: str) -> DataFrame:
    if not df.sparkSession.catalog.tableExists(name):
        raise ValueError(f"Table {name} does not exist")
    schema = scan_table(df.sparkSession, name).schema
    missing = [
        col_name for col_name in schema.names if find_field(df, col_name) is None
    ]
    if missing:
        raise ValueError(f"The new rows lack the columns {missing} of table {name}")
    return df.to(schema)


def _in_plugin_catalog(spark: SparkSession, name: str) -> bool:
    """Return whether a table name resolves to a catalog configured under ``spark.sql.catalog``."""

    def is_plugin(catalog: str) -> bool:
        return spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin") != "builtin"

    first, *rest = name.split(".")
    if rest and (first == "spark_catalog" or is_plugin(first)):
        return is_plugin(first)
    return is_plugin(spark.catalog.currentCatalog())
