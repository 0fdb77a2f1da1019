"""Read raw tables as streams and run streaming queries with the ``availableNow`` trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeprep.lakehouse import Lakehouse
from lakeprep.sessions import copy_session
from lakeprep.sources.files import require_input
from lakeprep.sources.raw import SCHEMAS, raw_uri


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a raw table as a stream using its declared schema.

    By default all new files form one micro-batch, which is cheapest for jobs that read their own
    output. Set ``batch_bytes`` (approximate batch size) to commit more often on a large backlog.
    """
    require_input(spark, raw_uri(data_dir, table))
    # By default, Spark ignores new files timestamped more than a week before the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a directory or glob; a glob also supports single-file tables.
    return reader.parquet(raw_uri(data_dir, f"{{{table}}}"))


def stateful_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Copy a session so that a stateful query can use its own shuffle partition count."""
    return copy_session(spark, {"spark.sql.shuffle.partitions": state_partitions})


def run_available_now(
    writer: DataStreamWriter, lake: Lakehouse, checkpoint_name: str
) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer = writer.option(
        "checkpointLocation", lake.uri("checkpoints", checkpoint_name)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
