"""Load data into catalog tables without cleaning it."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.columns import apply_schema, cast_failure_counts
from lakeprep.sources.files import scan_parquet

log = logging.getLogger(__name__)


def promote_to_table(lake: Lakehouse, uri: str, table: str) -> DataFrame:
    """Copy a Parquet dataset unchanged into a table, and return the published table."""
    df = scan_parquet(lake.spark, uri)
    log.info("Promoting %s to %s with schema %s", uri, table, df.schema.simpleString())
    return lake.publish_table(df, table)


def promote_deliveries(
    lake: Lakehouse, uris: Sequence[str], schema: StructType | str, table: str
) -> DataFrame:
    """Load Parquet deliveries into one table with ``schema``, handling schema drift.

    ``mergeSchema`` fails when a column changes type, so each delivery is read with its own schema
    and then cast to the target schema by column name.
    """
    if not uris:
        raise ValueError(f"No deliveries to load into {table}")
    deliveries = [apply_schema(scan_parquet(lake.spark, uri), schema) for uri in uris]
    return lake.publish_table(reduce(DataFrame.unionByName, deliveries), table)


def load_raw_table(
    df: DataFrame, schema: StructType | str, lake: Lakehouse, table: str
) -> DataFrame:
    """Publish all rows with the declared schema, and return the published table.

    Values that fail to cast become null. They are counted during the write and logged per column.
    """
    observation = Observation()
    cast_failures = struct(*cast_failure_counts(df, schema)).alias("misfits")
    published_df = lake.publish_table(
        apply_schema(df.observe(observation, cast_failures), schema), table
    )
    failure_counts = {
        name: count
        for name, count in observation.get["misfits"].asDict().items()
        if count
    }
    level = logging.WARNING if failure_counts else logging.INFO
    log.log(
        level,
        "%d values did not fit the schema of %s: %s",
        sum(failure_counts.values()),
        table,
        failure_counts,
    )
    return published_df
