"""Read and parse landed pages of JSON records. A page is an HTTP response keyed by ``page_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
    when,
)

from lakeprep.functions.json_text import extract_object_array, parse_document
from lakeprep.functions.labels import first_matching_label
from lakeprep.sources.raw import read_raw
from lakeprep.sources.responses import repartition_if_small, is_successful


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed pages of the municipality register."""
    return repartition_if_small(
        read_raw(spark, data_dir, "municipality_pages"), "page_id"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row per object, with its ``position`` on the page and its ``record`` as a map.

    A page that is not a well-formed array of objects is skipped entirely. It produces a single row
    with a null record and a ``skip_reason`` of ``http_error``, ``empty`` or ``malformed``.
    """
    is_empty = coalesce(octet_length("body"), lit(0)) == 0
    documents = pages.select(
        "page_id",
        "fetched_at",
        when(is_successful(), parse_document(col("body"))).alias("document"),
        first_matching_label(
            {"http_error": ~is_successful(), "empty": is_empty}, "malformed"
        ).alias("fault"),
    )
    objects = coalesce(extract_object_array(col("document")), array(lit(None)))
    return documents.select(
        "*", posexplode(objects).alias("position", "record")
    ).select(
        "page_id",
        "fetched_at",
        "position",
        "record",
        when(col("record").isNull(), col("fault")).alias("skip_reason"),
    )
