"""Readers for Parquet, CSV and JSON files and for catalog tables.

Every reader fails fast with :class:`MissingInputError` if its location does not exist.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, count, count_if, when
from pyspark.sql.types import StringType, StructField, StructType

from lakeprep.functions.csv_text import (
    MISSING_TOKENS,
    is_single_record,
    null_if_missing,
    split_fields,
)
from lakeprep.functions.labels import first_matching_label
from lakeprep.functions.names import column, normalize_name
from lakeprep.functions.numbers import is_number, parse_integer
from lakeprep.operators.cleaning import cast_columns
from lakeprep.operators.columns import apply_schema, parse_data_type
from lakeprep.sources.csv_records import parse_lines, extra_fields_error

log = logging.getLogger(__name__)

_CORRUPT_RECORD_COLUMN = "_ragged_record"


class MissingInputError(FileNotFoundError):
    """An input location does not exist."""


def require_input(spark: SparkSession, uri: str) -> None:
    """Raise :class:`MissingInputError` unless ``uri`` exists."""
    _load(spark.read.format("binaryFile"), uri)


def scan_parquet(
    spark: SparkSession, uri: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory, using its stored schema unless one is given."""
    return _load(spark.read.format("parquet"), uri, schema)


def scan_parquet_or_empty(
    spark: SparkSession, uri: str, schema: StructType | str
) -> DataFrame:
    """Read an incremental Parquet dataset, or return an empty DataFrame if it does not exist yet."""
    try:
        return scan_parquet(spark, uri, schema)
    except MissingInputError:
        return apply_schema(spark.range(0).select(), schema).limit(0)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the current contents of a catalog table."""
    return spark.read.table(name)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the data files under ``uri``; ``content`` is read only if it is used.

    Marker and checksum files, whose names start with ``_`` or ``.``, are excluded.
    """
    files = _load(
        spark.read.format("binaryFile").option("recursiveFileLookup", True), uri
    )
    return files.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_size",
        col("modificationTime").alias("modified_at"),
        "content",
    )


def ingest_csv(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    na_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read UTF-8 CSV files of any size with a common header, splitting each file across tasks.

    A mismatched header or a record with extra fields is an error. Missing fields and values in
    ``na_values`` become null. Columns are matched to ``schema`` by normalized name, and schema
    columns missing from the files are logged. Without a schema, column types are inferred in an
    extra pass over all values. For files whose headers vary, see :mod:`lakeprep.sources.downloads`.
    """
    raw_df = _csv_fields(spark, uri)
    df = raw_df.select(
        *(
            null_if_missing(column(name), na_values).alias(name)
            for name in raw_df.columns
        )
    )
    if schema is not None:
        schema_names = {
            normalize_name(name): name for name in parse_data_type(schema).names
        }
        resolved_names = [
            schema_names.get(normalize_name(name), name) for name in df.columns
        ]
        if missing := [
            name for name in schema_names.values() if name not in resolved_names
        ]:
            log.warning(
                "%s lacks the declared columns %s, which are left null", uri, missing
            )
        return apply_schema(df.toDF(*resolved_names), schema)
    types = df.agg(
        *(inferred_type(column(name)).alias(name) for name in df.columns)
    ).first()
    return cast_columns(df, types.asDict())


def _csv_fields(spark: SparkSession, uri: str) -> DataFrame:
    """Read all fields as strings. Multiline files, which Spark cannot split, use ``parse_lines``."""
    reader = spark.read.format("csv").options(
        header=True,
        enforceSchema=False,
        escape='"',
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    schema = _load(reader, uri).schema
    lines = _load(spark.read.format("text").option("lineSep", "\n"), uri)
    line = col("value")
    if not lines.filter(line.contains('"') & ~is_single_record(line)).isEmpty():
        return parse_lines(lines, schema.names, list_files(spark, uri))
    df = _load(
        reader,
        uri,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
    )
    has_extra_fields = array_size(split_fields(col(_CORRUPT_RECORD_COLUMN))) > len(
        schema
    )
    known_fields = concat_ws(",", *map(column, schema.names))
    return df.filter(
        when(has_extra_fields, extra_fields_error(known_fields)).otherwise(True)
    ).drop(_CORRUPT_RECORD_COLUMN)


def type_inference_counts(text: Column) -> dict[str, Column]:
    """Return aggregates that count a string column's non-null, integer and numeric values."""
    return {
        "n_values": count(text),
        "n_integers": count(parse_integer(text)),
        "n_numbers": count_if(is_number(text)),
    }


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest of ``bigint``, ``double`` and ``string`` that fits all values."""
    n_values, n_integers, n_numbers = type_inference_counts(text).values()
    rules = {
        "string": n_values == 0,
        "bigint": n_integers == n_values,
        "double": n_numbers == n_values,
    }
    return first_matching_label(rules, otherwise="string")


def ingest_json_records(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read JSON records into a DataFrame, failing on malformed files.

    Each file is an array of objects or, with ``multiline=False``, has an object or array on each
    line. Without a ``schema`` the columns are the union of all keys, in alphabetical order. Missing
    keys become null. To skip malformed pages instead, see :mod:`lakeprep.sources.pages`.
    """
    reader = spark.read.format("json").options(multiLine=multiline, mode="FAILFAST")
    return _load(reader, uri, schema)


def _load(
    reader: DataFrameReader, uri: str, schema: StructType | str | None = None
) -> DataFrame:
    try:
        return reader.load(str(uri), schema=schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"Input does not exist: {uri}") from error
        raise
