"""URI, staging and checkpoint helpers for storage shared by all executors."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def join_uri(base: str, *parts: str) -> str:
    """Append path segments to a local path or a Hadoop-compatible URI."""
    return "/".join([str(base).rstrip("/"), *(part.strip("/") for part in parts)])


def absolute_uri(uri: str) -> str:
    """Resolve a relative path against the working directory; a catalog would use another base."""
    return str(uri) if urlparse(str(uri)).scheme else os.path.abspath(uri)


def resolve_uri(base: str, location: str) -> str:
    """Resolve a relative location against ``base``; return an absolute one unchanged."""
    is_absolute = urlparse(location).scheme or location.startswith("/")
    return location if is_absolute else join_uri(base, location)


def unique_name(label: str) -> str:
    """Return a name that is unique across runs and usable as a directory or SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, as named by ``spark.checkpoint.dir``.

    A local session that leaves it unset gets a folder in its warehouse. A cluster must set it, as
    its default warehouse is a folder of one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = join_uri(spark.conf.get("spark.sql.warehouse.dir"), "lakeprep_scratch")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_uri(spark: SparkSession, label: str) -> str:
    """Return a unique scratch URI on shared storage without creating the directory."""
    return join_uri(checkpoint_root(spark), unique_name(label))


@contextmanager
def draft_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory URI, deleted on success and kept for recovery on failure."""
    uri = scratch_uri(spark, label)
    yield uri
    fs, path = _get_filesystem_and_path(spark, uri)
    fs.delete(path, True)


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at a Hadoop-compatible URI."""
    fs, path = _get_filesystem_and_path(spark, uri)
    return fs.exists(path)


def _get_filesystem_and_path(spark: SparkSession, uri: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    The result survives executor loss and has accurate size statistics, so a join broadcasts it
    only if its actual size is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    uri = scratch_uri(df.sparkSession, label)
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage between iterations."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
