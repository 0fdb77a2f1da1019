"""Build small DataFrames from in-memory rows, such as model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeprep.operators.columns import parse_data_type


def from_rows(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``, matching values to ``schema`` by position.

    Unlike a plain list, an Arrow table starts no Python workers and provides Spark with size
    statistics.
    """
    schema = parse_data_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
