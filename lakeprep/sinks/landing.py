"""Write parsed records and skipped input in a single pass.

Parsers describe skipped input in columns prefixed with ``skip_``. Valid rows are written to the
``outcome=loaded`` partition and the rest to ``outcome=skipped``.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from lakeprep.sinks.files import write_parquet
from lakeprep.sources.files import scan_parquet

log = logging.getLogger(__name__)


def land(parsed: DataFrame, uri: str) -> DataFrame:
    """Write parsed rows under ``uri``, log how many were skipped and read the dataset back."""
    outcome = when(col("skip_reason").isNull(), "loaded").otherwise("skipped")
    observation = Observation()
    df = parsed.withColumn("outcome", outcome).observe(
        observation, count("*").alias("n_rows"), count("skip_reason").alias("n_skipped")
    )
    write_parquet(df, uri, partition_by=["outcome"])
    n_rows = observation.get["n_rows"]
    n_skipped = observation.get["n_skipped"]
    log.info("Loaded %d records into %s", n_rows - n_skipped, uri)
    if n_skipped:
        log.warning(
            "Skipped %d responses or records; see %s/outcome=skipped", n_skipped, uri
        )
    return scan_parquet(parsed.sparkSession, uri, df.schema)


def loaded_rows(landed: DataFrame) -> DataFrame:
    """Return the loaded records of a landed dataset, without the outcome and skip columns."""
    skip_columns = [name for name in landed.columns if name.startswith("skip_")]
    return landed.filter(col("outcome") == "loaded").drop("outcome", *skip_columns)


def skipped_rows(landed: DataFrame) -> DataFrame:
    """Return the skipped rows of a landed dataset, with their skip reasons."""
    return landed.filter(col("outcome") == "skipped").drop("outcome")
