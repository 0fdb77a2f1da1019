"""Source data profiling: column statistics, samples, cardinalities and frequent values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from lakeprep.operators.groups import sample_per_group
from lakeprep.operators.inspection import preview, profile_columns
from lakeprep.operators.sketches import estimate_cardinalities, frequent_values
from lakeprep.plans.all_loads import INPUTS
from lakeprep.sources.raw import read_raw


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, type and non-null count of every column that the loads read."""
    profiles = {
        name: profile_columns(read_raw(spark, data_dir, name)) for name in INPUTS
    }
    labeled_profiles = [
        df.select(lit(name).alias("table_name"), "*") for name, df in profiles.items()
    ]
    return reduce(DataFrame.unionByName, labeled_profiles)


def preview_taxi_trips(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return a preview of up to ``n`` taxi trips."""
    return preview(read_raw(spark, data_dir, "taxi_trips"), n)


def sample_installations_by_department(
    spark: SparkSession, data_dir: str, *, n: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of installations, stratified by department.

    Rows are identified by file metadata and row index, so the same files and seed give the same
    sample.
    """
    row_id_columns = [
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    ]
    installations = read_raw(spark, data_dir, "installations")
    return sample_per_group(installations, ["departamento"], n, row_id_columns, seed)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every installations column, per year and overall."""
    return estimate_cardinalities(
        read_raw(spark, data_dir, "installations"), year("recibido_en")
    )


def approx_hot_cities(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find frequent city names (hot keys) in the installations that skew the geocoding join."""
    return frequent_values(read_raw(spark, data_dir, "installations"), "ciudad", share)
