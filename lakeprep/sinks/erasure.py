"""Hard deletion of rows by key from tables and their underlying files."""

import logging
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from lakeprep.concurrency import run_concurrently
from lakeprep.operators.columns import select_columns
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.sinks.files import write_parquet
from lakeprep.sinks.tables import overwrite_table, versions_uri
from lakeprep.sources.files import list_files, scan_parquet, scan_table
from lakeprep.storage import draft_folder, stage

log = logging.getLogger(__name__)


class Erasure:
    """Deletes the rows whose ``key`` appears in ``requests``, which can be of any size.

    Null and duplicate requests are ignored, and rows with a null key are retained. Tables and
    directories with no matching rows are not rewritten, so erasure is idempotent. The key must be
    stored in the files rather than in partition paths. Concurrent reads and writes are not safe.
    """

    def __init__(self, requests: DataFrame, key: str):
        keys_to_erase = select_columns(requests, key).dropna().distinct()
        self._spark = requests.sparkSession
        self._key = key
        self._listed = broadcast_if_small(stage(keys_to_erase, "erasure_requests"))

    def from_table(self, name: str) -> None:
        """Overwrite a table without the matching rows, then purge them from its old versions."""
        versions_dir = versions_uri(self._spark, name)
        if versions_dir is None:
            raise ValueError(
                f"{name} is managed elsewhere, so its retired files are unknown"
            )
        df = scan_table(self._spark, name)
        if self._holds_listed(df):
            overwrite_table(self._without_listed(df), name)
        self.from_files(versions_dir)

    def from_files(self, uri: str) -> None:
        """Delete matching rows from each Parquet directory under ``uri``, preserving its schema."""
        dirs = list_files(self._spark, uri).select(
            regexp_replace("file_path", "/[^/]*$", "")
        )
        paths = [unquote(path) for (path,) in dirs.distinct().collect()]
        run_concurrently(self._spark, [partial(self._rewrite, path) for path in paths])

    def _rewrite(self, uri: str) -> None:
        df = scan_parquet(self._spark, uri)
        if self._key.lower() in map(str.lower, df.columns) and self._holds_listed(df):
            with draft_folder(self._spark, "remaining_rows") as staging_uri:
                write_parquet(self._without_listed(df), staging_uri)
                log.warning(
                    "Rewriting %s; should this stop, restore it from %s",
                    uri,
                    staging_uri,
                )
                write_parquet(scan_parquet(self._spark, staging_uri, df.schema), uri)

    def _holds_listed(self, df: DataFrame) -> bool:
        return not df.join(self._listed, self._key, "semi").isEmpty()

    def _without_listed(self, df: DataFrame) -> DataFrame:
        return select_columns(df.join(self._listed, self._key, "anti"), *df.columns)
