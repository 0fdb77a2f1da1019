"""Upserts that rewrite only the partitions changed by an incoming batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from lakeprep.functions.names import column
from lakeprep.operators.columns import require_field, select_columns
from lakeprep.operators.groups import latest_per_key
from lakeprep.operators.joins import join_null_safe
from lakeprep.sinks.files import rebalance_partitions
from lakeprep.sinks.tables import overwrite_table_partitions
from lakeprep.sources.files import scan_table
from lakeprep.storage import stage


class StagedRows(NamedTuple):
    """Rows staged on shared storage, with their distinct partition values."""

    rows: DataFrame
    partitions: list


def stage_rows(df: DataFrame, partition: str) -> StagedRows:
    """Stage ``df`` in one pass, collecting its ``partition`` values for partition pruning."""
    observation = Observation()
    rows = stage(
        df.observe(observation, collect_set(column(partition)).alias("values")), "rows"
    )
    return StagedRows(rows, sorted(observation.get["values"]))


@dataclass(frozen=True)
class Upsert:
    """Keeps the latest row per key, ranked by ``order_by``, across all batches.

    Merges are idempotent and independent of batch order, so they are safe to retry.
    ``partition`` must name a non-null, low-cardinality integer column derived from the key.

    Regardless of batch size, only target rows with matching keys are compared and only changed
    partitions are rewritten. The join strategy is left to Spark, which knows the size of a batch
    once it is staged.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    partition: str

    def into_table(
        self, batch: StagedRows, name: str, min_version: str | None = None
    ) -> None:
        """Merge a batch into an existing catalog table; see :meth:`merge` for ``min_version``."""
        rows, partitions = self.merge(
            scan_table(batch.rows.sparkSession, name), batch, min_version
        )
        if partitions:
            overwrite_table_partitions(rows, name, self.partition, partitions)

    def merge(
        self, target: DataFrame, batch: StagedRows, min_version: str | None = None
    ) -> tuple[DataFrame, list]:
        """Return the merged rows of the changed partitions, and those partitions' values.

        ``min_version`` is the batch's :meth:`oldest_version`, if known. Older target rows are
        superseded by any matching batch row, so deduplication does not need to join or shuffle them.
        """
        recent = self._not_older(target, batch, min_version)
        matched = self._by_keys_of(recent, batch, "semi").withColumn(
            "_stored", lit(True)
        )
        # The flag is the final tie-breaker: an existing row takes precedence over a replayed copy.
        candidates = matched.unionByName(batch.rows.withColumn("_stored", lit(False)))
        upserts = latest_per_key(candidates, self.keys, self.order_by).filter(
            ~col("_stored")
        )
        changes = stage_rows(
            self._by_partition(upserts.drop("_stored")), self.partition
        )
        unchanged = self._by_keys_of(target, changes, "anti")
        return unchanged.unionByName(changes.rows), changes.partitions

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, rebalanced for a partitioned write."""
        return self._by_partition(latest_per_key(df, self.keys, self.order_by))

    def oldest_version(self) -> Column:
        """Aggregate the first ``order_by`` column to its minimum, or null if any value is null.

        The result is cast to string because Python would convert a timestamp to its local time zone.
        """
        version = struct(column(self.order_by[0]).alias("value"))
        return F.min(version)["value"].cast("string")

    def _not_older(
        self, target: DataFrame, batch: StagedRows, min_version: str | None
    ) -> DataFrame:
        version_col = self.order_by[0]
        data_type = require_field(target, version_col).dataType
        # A batch column of a different type, such as string, may not sort like the target column.
        if (
            min_version is None
            or require_field(batch.rows, version_col).dataType != data_type
        ):
            return target
        return target.filter(column(version_col) >= lit(min_version).cast(data_type))

    def _by_partition(self, df: DataFrame) -> DataFrame:
        return rebalance_partitions(df, [self.partition])

    def _by_keys_of(self, target: DataFrame, source: StagedRows, how: str) -> DataFrame:
        pruned = target.filter(column(self.partition).isin(source.partitions))
        return join_null_safe(
            pruned, select_columns(source.rows, *self.keys), self.keys, how
        )
