"""Test physical plan properties that affect job scalability."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lakeprep.defaults import DEPARTMENT, RUN_DATE
from lakeprep.jobs import JOBS
from lakeprep.operators.groups import with_group_min_and_size
from lakeprep.plans.geocoding import geocode_folded_names
from lakeprep.plans.installations import geocode_installations
from lakeprep.plans.municipalities import municipality_history
from lakeprep.plans.sql import NORMALIZED_GEOCODING_SQL
from lakeprep.quality.downloads import infer_csv_column_types
from lakeprep.quality.profiles import sample_installations_by_department
from lakeprep.reports.coverage import installations_within_radius
from lakeprep.reports.services import cohort_retention
from lakeprep.reports.taxi import taxi_daily_summary
from lakeprep.sinks.files import rebalance_partitions
from lakeprep.sources.raw import read_installations_and_towns
from tests.compare import assert_matches_sql


def only_reads(job) -> bool:
    return not {"lake", "partition"} & inspect.signature(job).parameters.keys()


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job", list(filter(only_reads, JOBS)), ids=lambda job: job.__name__
)
def test_plan_has_no_cross_joins_or_scalar_python_udfs(
    spark, awkward_dir, explain, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", explain(job(spark, awkward_dir))
    )


def test_geocoding_pushes_down_filters_and_does_not_shuffle(spark, data_dir, explain):
    inputs = read_installations_and_towns(spark, data_dir)
    plan = explain(geocode_installations(*inputs, DEPARTMENT, RUN_DATE))
    assert f"EqualTo(departamento,{DEPARTMENT})" in plan
    assert f"EqualTo(nom_dpto,{DEPARTMENT})" in plan
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_register_is_broadcast_only_if_small(
    spark, awkward_dir, explain, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "SortMergeJoin" not in explain(geocode_folded_names(spark, awkward_dir))
    monkeypatch.setattr("lakeprep.operators.joins.MAX_BROADCAST_BYTES", 100)
    geocoded_df = geocode_folded_names(spark, awkward_dir)
    assert "Broadcast" not in explain(geocoded_df)
    assert_matches_sql(geocoded_df, awkward_dir, NORMALIZED_GEOCODING_SQL)


def test_current_orders_are_partially_aggregated_before_shuffle(
    spark, data_dir, explain
):
    plan = explain(cohort_retention(spark, data_dir))
    assert "partial_max" in plan
    assert "observaciones" not in plan


def test_sample_limit_is_applied_before_shuffle(spark, data_dir, explain):
    assert "100, Partial" in explain(
        sample_installations_by_department(spark, data_dir)
    )


def test_filters_do_not_reparse_response_bodies(spark, data_dir, explain):
    assert explain(municipality_history(spark, data_dir)).count("from_json") == 1
    assert (
        explain(infer_csv_column_types(spark, data_dir)).count(
            "regexp_extract_all(body"
        )
        == 1
    )


def test_footprint_column_is_pruned_before_area_join(spark, awkward_dir, explain):
    plan = explain(installations_within_radius(spark, awkward_dir))
    join_lines = [
        line for line in plan.splitlines() if "cod_mpio" in line and "digest" in line
    ]
    assert join_lines and not any("footprint" in line for line in join_lines)


def test_daily_summary_does_not_rescan_trips(spark, awkward_dir, explain):
    assert "taxi_trips" not in explain(taxi_daily_summary(spark, awkward_dir))


def test_skewed_key_is_split_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(80_000, numPartitions=8).withColumn(
        "key", (col("id") < 8).cast("int")
    )
    assert (
        get_max_partition_fraction(
            with_group_min_and_size(df, "key", "id").filter("leader <= id")
        )
        < 0.25
    )
    assert (
        get_max_partition_fraction(
            rebalance_partitions(df, ["key"]).filter("id >= rand()")
        )
        < 0.25
    )
