"""Lakehouse layout: storage zones under one root URI and namespaces in one catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators.columns import select_columns
from lakeprep.sinks.files import write_parquet
from lakeprep.sinks.tables import (
    create_or_replace_table,
    ensure_namespace,
    write_with_quarantine,
)
from lakeprep.sources.files import scan_parquet, scan_table
from lakeprep.storage import absolute_uri, join_uri, scratch_uri


@dataclass(frozen=True)
class Lakehouse:
    """The storage location and catalog that load jobs write to.

    ``root`` is a Hadoop-compatible URI. It holds one directory per zone, such as ``bronze``, and
    all table data, regardless of namespace location. Jobs refer to tables as ``namespace.table``;
    ``catalog`` and ``namespace_prefix`` determine how those names resolve in this deployment.
    """

    spark: SparkSession
    root: str
    catalog: str | None = None
    namespace_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, namespace_prefix: str = "") -> Self:
        """Return a lakehouse in a new folder under ``spark.checkpoint.dir``."""
        return cls(
            spark, scratch_uri(spark, "lakehouse"), namespace_prefix=namespace_prefix
        )

    def uri(self, zone: str, *prefix: str) -> str:
        """Return the URI of a zone, or of a prefix within it."""
        return join_uri(absolute_uri(self.root), zone, *prefix)

    def qualify(self, name: str) -> str:
        """Return the qualified name of a namespace or a ``namespace.table``."""
        prefixed = self.namespace_prefix + name
        return f"{self.catalog}.{prefixed}" if self.catalog else prefixed

    def ensure_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist. A named catalog uses its default location."""
        name = self.qualify(namespace)
        ensure_namespace(
            self.spark, name, None if self.catalog else self.uri("warehouse", name)
        )

    def publish_table(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, creating its namespace if needed, and read it back."""
        create_or_replace_table(
            df, self.qualify(table), partition_by, self._prepare_home(table)
        )
        return select_columns(self.read_table(table), *df.columns)

    def publish_with_quarantine(
        self, df: DataFrame, reason: str, table: str, quarantine_table: str
    ) -> tuple[DataFrame, DataFrame]:
        """Publish valid rows, quarantine rows with a ``reason``, and read both tables back."""
        location = self._prepare_home(table)
        write_with_quarantine(
            df, reason, self.qualify(table), self.qualify(quarantine_table), location
        )
        return self.read_table(table), self.read_table(quarantine_table)

    def read_table(self, table: str) -> DataFrame:
        """Read a table's current contents."""
        return scan_table(self.spark, self.qualify(table))

    def store_manifest(self, manifest: DataFrame, zone: str, prefix: str) -> DataFrame:
        """Write the manifest of a published prefix to the ``manifests`` zone and read it back."""
        uri = self.uri("manifests", zone, prefix)
        write_parquet(manifest, uri)
        return scan_parquet(self.spark, uri, manifest.schema)

    def _prepare_home(self, table: str) -> str:
        """Ensure a table's namespace exists and return the namespace's warehouse directory."""
        namespace = table.rpartition(".")[0]
        self.ensure_namespace(namespace)
        return self.uri("warehouse", self.qualify(namespace))
