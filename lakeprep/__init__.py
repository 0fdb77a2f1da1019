"""PySpark jobs that turn raw CSV, JSON and Parquet files into published tables."""

from lakeprep.lakehouse import Lakehouse
from lakeprep.operators.cleaning import (
    cast_columns,
    fill_missing,
    normalize_dates,
    stamp_load_date,
    to_int_with_default,
)
from lakeprep.operators.columns import (
    apply_schema,
    drop_columns,
    filter_equals,
    normalize_columns,
    select_columns,
)
from lakeprep.operators.inspection import preview, profile_columns
from lakeprep.operators.joins import enrich_join
from lakeprep.plans.installations import clean_installations, load_installations
from lakeprep.plans.municipalities import prepare_municipalities
from lakeprep.plans.promotion import load_raw_table, promote_to_table
from lakeprep.sinks.files import publish_files, write_parquet
from lakeprep.sinks.tables import (
    create_or_replace_table,
    drop_namespace,
    ensure_namespace,
    overwrite_table,
)
from lakeprep.sources.files import (
    MissingInputError,
    ingest_csv,
    ingest_json_records,
    scan_parquet,
    scan_table,
)

__all__ = [
    "Lakehouse",
    "MissingInputError",
    "apply_schema",
    "cast_columns",
    "clean_installations",
    "create_or_replace_table",
    "drop_columns",
    "drop_namespace",
    "enrich_join",
    "ensure_namespace",
    "fill_missing",
    "filter_equals",
    "ingest_csv",
    "ingest_json_records",
    "load_installations",
    "load_raw_table",
    "normalize_columns",
    "normalize_dates",
    "overwrite_table",
    "prepare_municipalities",
    "preview",
    "profile_columns",
    "promote_to_table",
    "publish_files",
    "scan_parquet",
    "scan_table",
    "select_columns",
    "stamp_load_date",
    "to_int_with_default",
    "write_parquet",
]
