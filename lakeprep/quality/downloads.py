"""Data quality audits of the raw CSV downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lakeprep.functions.csv_text import (
    null_if_missing,
    split_fields,
    split_records,
    unquote,
)
from lakeprep.operators.groups import with_group_min_and_size
from lakeprep.sources.downloads import explode_records, read_downloads, with_headers
from lakeprep.sources.files import inferred_type, type_inference_counts
from lakeprep.sources.raw import read_raw
from lakeprep.sources.responses import body_digest
from lakeprep.storage import stage

REQUIRED_COLUMNS = [
    "DEPARTAMENTO",
    "CIUDAD",
    "PRODUCTO",
    "SERIAL",
    "FECHA_INSTALACION",
    "FECHA_TERMINACION",
]


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report each download's ``outcome``, malformed record counts and ``first_copy_id``.

    A record is malformed if it has fewer or more fields than the header. Bodies are read once;
    only their digests are shuffled to detect duplicates.
    """
    has_header = col("names").isNotNull()
    has_required_columns = array_size(array_except(lit(REQUIRED_COLUMNS), "names")) == 0
    outcome = coalesce(
        "skip_reason", when(has_required_columns, "ok"), lit("missing_column")
    )
    field_count_diffs = transform(
        split_records(col("body")),
        lambda record: array_size(split_fields(record)) - array_size("names"),
    )
    diffs_by_metric = {
        "n_records": col("extra_fields"),
        "n_short": F.filter("extra_fields", lambda diff: diff < 0),
        "n_surplus": F.filter("extra_fields", lambda diff: diff > 0),
    }
    findings = (
        with_headers(downloads)
        .withColumn("extra_fields", when(has_header, field_count_diffs))
        .select(
            "file_id",
            outcome.alias("outcome"),
            *(
                array_size(diffs).cast("bigint").alias(name)
                for name, diffs in diffs_by_metric.items()
            ),
            when(has_header, body_digest()).alias("digest"),
        )
    )
    with_duplicate_info = with_group_min_and_size(
        stage(findings, "download_findings"), "digest", "file_id"
    )
    return with_duplicate_info.drop("digest", "group_size").withColumnRenamed(
        "leader", "first_copy_id"
    )


def header_spellings(downloads: DataFrame) -> DataFrame:
    """Count the files that use each raw header name, and those where it collides once normalized."""
    fields = zip_with(
        "header",
        "names",
        lambda raw_name, name: struct(
            raw_name.alias("raw_name"),
            name.alias("column_name"),
            (size("names") - size(array_remove("names", name)) > 1).alias("collides"),
        ),
    )
    spellings = with_headers(downloads).select(inline(array_distinct(fields)))
    return spellings.groupBy("raw_name", "column_name").agg(
        F.count("*").alias("n_files"), count_if("collides").alias("n_colliding_files")
    )


def infer_column_types(downloads: DataFrame) -> DataFrame:
    """Infer each column's data type from all of its values in the loadable downloads."""
    files = with_headers(downloads).withColumn("loadable", col("skip_reason").isNull())
    column_names = when(col("loadable"), col("names"))
    cells = explode_records(files).select(
        posexplode(column_names).alias("position", "column_name"),
        "fields",
        "skip_reason",
    )
    field = when(col("skip_reason").isNull(), get("fields", "position"))
    values = cells.withColumn("text", unquote(field)).select(
        "column_name", null_if_missing(col("text")).alias("value")
    )
    return values.groupBy("column_name").agg(
        *(
            count.alias(name)
            for name, count in type_inference_counts(col("value")).items()
        ),
        inferred_type(col("value")).alias("inferred_type"),
    )


def csv_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for failed, empty or duplicate downloads, invalid headers and malformed records."""
    return audit_downloads(read_downloads(spark, data_dir))


def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header name to its normalized column name and report collisions."""
    return header_spellings(read_raw(spark, data_dir, "installation_files"))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV downloads and infer each column's data type without sampling."""
    return infer_column_types(read_downloads(spark, data_dir))
