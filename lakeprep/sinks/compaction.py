"""Small-file compaction for partitioned Parquet datasets."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, when
from pyspark.sql.types import StructType

from lakeprep.functions.names import column
from lakeprep.operators.compare import checksum
from lakeprep.operators.joins import join_null_safe
from lakeprep.sessions import copy_session
from lakeprep.sinks.files import overwrite_partitions, write_parquet
from lakeprep.sources.files import scan_parquet
from lakeprep.storage import draft_folder, stage

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when row counts or checksums differ before and after compaction."""


def compact_files(
    spark: SparkSession,
    uri: str,
    partition: str,
    target_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Rewrite each partition into files of about ``target_bytes``, without changing any row.

    A partition is skipped if its files are already near the target size or it has a single smaller
    file. Concurrent writes to the dataset are not safe. Returns ``n_rows``, ``files_before`` and
    ``files_after`` per partition.

    Rows are first written to a staging directory on shared storage, and the original files are
    replaced only if row counts and checksums match. The final files are verified again. Either
    mismatch raises :class:`CompactionError` with the location of the intact data.
    """
    rows = scan_parquet(spark, uri, schema)
    stats_before = stage(_describe_files(rows, partition), "files_before")
    task_plan, n_tasks = _assign_tasks(stats_before, partition, target_bytes)
    if not n_tasks:
        return _compare_partitions(stats_before, stats_before, partition).drop(
            "same_rows"
        )
    # Stage the offsets so Spark knows they are small; otherwise the join shuffles all rows by file.
    file_offsets = stage(
        _compute_file_offsets(stats_before, task_plan, partition), "files_placed"
    )
    with draft_folder(spark, "compaction") as staging_uri:
        assigned = _with_task_ids(rows, file_offsets)
        write_parquet(assigned, staging_uri)
        staged = scan_parquet(spark, staging_uri, assigned.schema)
        expected = join_null_safe(stats_before, task_plan, [partition], "semi")
        _verify_compaction(
            expected, _describe_files(staged.drop("_task"), partition), partition, uri
        )
        verified = scan_parquet(
            _session_without_write_sort(spark), staging_uri, assigned.schema
        )
        repartitioned = verified.repartitionById(n_tasks, "_task").drop("_task")
        overwrite_partitions(repartitioned, uri, [partition])
        compacted = scan_parquet(spark, uri, rows.schema)
        stats_after = stage(_describe_files(compacted, partition), "files_after")
        return _verify_compaction(stats_before, stats_after, partition, staging_uri)


def _session_without_write_sort(spark: SparkSession) -> SparkSession:
    """Return a session copy in which tasks that write a single partition skip the sort.

    By default a task sorts its rows by partition first, which buffers a whole file uncompressed.
    """
    # Spark falls back to sorting as soon as this many writers are open, so the limit must exceed 1.
    return copy_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": 2})


def _verify_compaction(
    before: DataFrame, after: DataFrame, partition: str, recovery_uri: str
) -> DataFrame:
    """Return row and file counts per partition, raising if row counts or checksums differ."""
    comparison = _compare_partitions(before, after, partition)
    counts = comparison.toArrow()
    if not all(counts["same_rows"].to_pylist()):
        raise CompactionError(
            f"Rows changed during compaction; they are intact in {recovery_uri}"
        )
    return before.sparkSession.createDataFrame(counts, comparison.schema).drop(
        "same_rows"
    )


def _describe_files(rows: DataFrame, partition: str) -> DataFrame:
    with_metadata = rows.select("*", "_metadata.file_path", "_metadata.file_size")
    return with_metadata.groupBy(column(partition), "file_path", "file_size").agg(
        count("*").alias("n_rows"), checksum(rows.columns).alias("checksum")
    )


def _assign_tasks(
    files: DataFrame, partition: str, target_bytes: int
) -> tuple[DataFrame, int]:
    """Plan one task per output file for the partitions to compact; return the plan and task count."""
    n_files = greatest(
        F.round(F.sum("file_size") / target_bytes).cast("bigint"), lit(1)
    )
    has_small_file = (F.min("file_size") < target_bytes / 2) & (count("*") > 1)
    needs_rewrite = has_small_file | (F.max("file_size") > 1.5 * target_bytes)
    partition_stats = files.groupBy(column(partition)).agg(
        n_files.alias("_n_files"),
        F.sum("n_rows").alias("_n_rows"),
        needs_rewrite.alias("_uneven"),
    )
    task_plan = partition_stats.filter("_uneven").toArrow()
    *task_offsets, n_tasks = accumulate(task_plan["_n_files"].to_pylist(), initial=0)
    task_plan = task_plan.append_column(
        "_first_task", pa.array(task_offsets, pa.int64())
    )
    return files.sparkSession.createDataFrame(task_plan), n_tasks


def _compute_file_offsets(
    files: DataFrame, task_plan: DataFrame, partition: str
) -> DataFrame:
    """Compute each file's starting row offset within its partition, ordered by file path."""
    running_total = F.sum("n_rows").over(
        Window.partitionBy(column(partition)).orderBy("file_path")
    )
    return join_null_safe(files, task_plan, [partition]).select(
        col("file_path").alias("_path"),
        (running_total - col("n_rows")).alias("_first_row"),
        "_first_task",
        "_n_files",
        "_n_rows",
    )


def _with_task_ids(rows: DataFrame, file_offsets: DataFrame) -> DataFrame:
    """Add a ``_task`` ID that splits each partition into equal, contiguous row ranges."""
    with_metadata = rows.withColumns(
        {"_path": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )
    bucket = floor((col("_first_row") + col("_row")) / col("_n_rows") * col("_n_files"))
    task_id = (col("_first_task") + bucket).cast("int").alias("_task")
    return with_metadata.join(file_offsets, "_path").select(
        *map(column, rows.columns), task_id
    )


def _compare_partitions(
    before: DataFrame, after: DataFrame, partition: str
) -> DataFrame:
    sign = col("sign")
    files = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    is_unchanged = (F.sum(sign * col("n_rows")) == 0) & (
        F.sum(sign * col("checksum")) == 0
    )
    return files.groupBy(column(partition)).agg(
        F.sum(when(sign > 0, col("n_rows"))).alias("n_rows"),
        count_if(sign < 0).alias("files_before"),
        count_if(sign > 0).alias("files_after"),
        is_unchanged.alias("same_rows"),
    )
