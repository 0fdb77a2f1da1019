import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, current_date, desc, lit

from lakeprep import (
    apply_schema,
    cast_columns,
    clean_installations,
    drop_columns,
    enrich_join,
    fill_missing,
    filter_equals,
    normalize_columns,
    normalize_dates,
    prepare_municipalities,
    preview,
    profile_columns,
    select_columns,
    stamp_load_date,
    to_int_with_default,
)
from lakeprep.sources.raw import read_raw
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows


def test_column_names_are_normalized(spark):
    df = from_rows(spark, "` Fecha  x ` int, `año` int, `No. x` int", [(1, 2, 3)])
    assert normalize_columns(df).columns == ["FECHA__X", "AÑO", "NO._X"]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="A_B"):
        normalize_columns(from_rows(spark, "`a b` int, A_B int", []))


def test_operators_treat_dotted_column_names_literally(spark):
    df = from_rows(spark, "`No. x` string, `a.b` string", [("7", None), ("8", "y")])
    assert_rows(select_columns(df, "No. x"), [("7",), ("8",)])
    assert_rows(drop_columns(df, "No. x", "absent"), [(None,), ("y",)])
    assert_rows(filter_equals(df, "a.b", "y"), [("8", "y")])
    assert_rows(fill_missing(df, {"a.b": "z"}), [("7", "z"), ("8", "y")])
    assert_rows(to_int_with_default(df, "No. x"), [(7, None), (8, "y")])
    assert_rows(apply_schema(df, "`NO. X` double"), [(7.0,), (8.0,)])
    assert_rows(enrich_join(df, df, "a.b", "a.b", []), [("8", "y")])


def test_filter_equals_requires_exact_match(spark):
    df = from_rows(spark, "city string", [("CALI",), ("Cali",), (" CALI",), (None,)])
    assert_rows(filter_equals(df, "city", "CALI"), [("CALI",)])
    assert_rows(filter_equals(df, "city", None), [])


def test_apply_schema_resolves_columns_by_name_and_preserves_rows(
    spark, either_ansi_mode
):
    df = from_rows(
        spark, "B string, a bigint, surplus int", [("2", 1, 0)] * 2 + [("x", 2**31, 0)]
    )
    typed_df = apply_schema(df, "a int, b int, absent date")
    assert typed_df.dtypes == [("a", "int"), ("b", "int"), ("absent", "date")]
    assert_rows(typed_df, [(1, 2, None), (1, 2, None), (None, None, None)])


def test_cast_columns_returns_null_for_malformed_values(spark, either_ansi_mode):
    df = from_rows(spark, "Lat string, other string", [("3.45", "a"), ("3,45", "b")])
    cast_df = cast_columns(df, {"LAT": "double"})
    assert cast_df.columns == ["Lat", "other"]
    assert_rows(cast_df, [(3.45, "a"), (None, "b")])


def test_fill_missing_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="'b' is missing"):
        fill_missing(from_rows(spark, "a int", []), {"b": 0})


def test_normalize_dates_accepts_strings_dates_and_timestamps(spark):
    row = ("2021-3-5 23:00:00", date(2021, 3, 5), datetime(2021, 3, 5, 23))
    df = from_rows(spark, "a string, b date, c timestamp_ntz", [row])
    assert_rows(normalize_dates(df, df.columns), [(date(2021, 3, 5),) * 3])


def test_fill_missing_preserves_empty_strings(spark):
    df = from_rows(spark, "product string", [(None,), ("",)])
    assert_rows(fill_missing(df, {"product": "NONE"}), [("NONE",), ("",)])


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "string",
            [
                (None, -1),
                ("12.7", 12),
                ("x", None),
                ("NaN", None),
                ("3000000000", None),
            ],
        ),
        (
            "double",
            [(None, -1), (math.nan, -1), (-12.7, -12), (3e9, None), (math.inf, None)],
        ),
        ("bigint", [(None, -1), (12, 12), (2**31, None)]),
    ],
)
def test_int_default_applies_only_to_missing_values(
    spark, either_ansi_mode, kind, expected
):
    df = from_rows(
        spark, f"given {kind}, serial {kind}", [(value, value) for value, _ in expected]
    )
    assert_rows(to_int_with_default(df, "serial", default=-1), expected)


def test_load_date_defaults_to_current_date(spark):
    stamped_df = stamp_load_date(spark.range(1))
    assert stamped_df.filter(col("f_actual") == current_date()).count() == 1
    assert_rows(
        stamp_load_date(spark.range(1), as_of=date(2020, 2, 29)),
        [(0, date(2020, 2, 29))],
    )


def test_enrich_join_drops_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    fact_df = from_rows(
        spark, "city string", [("CALI",), ("Cali",), (None,), ("BUGA",)]
    )
    towns = [("CALI", 1), ("CALI", 2), (None, 3), ("BUGA", 4)]
    dim_df = from_rows(spark, "name string, lat int", towns)
    joined_df = enrich_join(fact_df, dim_df, "city", "name", ["lat"])
    assert joined_df.columns == ["city", "lat"]
    assert_rows(joined_df, [("CALI", 1), ("CALI", 2), ("BUGA", 4)])
    with pytest.raises(ValueError, match="already have"):
        enrich_join(joined_df, dim_df, "city", "name", ["lat"])


def test_prepare_municipalities_is_idempotent(spark, awkward_dir):
    prepared_df = prepare_municipalities(
        read_raw(spark, awkward_dir, "municipalities"), None
    )
    assert_rows(prepare_municipalities(prepared_df, None), prepared_df.collect())


def test_clean_installations_rerun_only_fills_null_serials(spark, awkward_dir):
    cleaned_df = clean_installations(
        read_raw(spark, awkward_dir, "installations"), None
    )
    assert_rows(
        clean_installations(cleaned_df, None),
        cleaned_df.fillna({"SERIAL": 0}).collect(),
    )


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("installations", clean_installations),
        ("municipalities", prepare_municipalities),
    ],
)
def test_unknown_columns_pass_through(spark, awkward_dir, table, clean):
    cleaned_df = clean(
        read_raw(spark, awkward_dir, table).withColumn("No. x", lit("kept")), None
    )
    assert_rows(select_columns(cleaned_df, "NO._X").distinct(), [("kept",)])


def test_profile_columns_counts_nan_as_missing(spark):
    rows = [(math.nan, "", {"a": None}), (1.0, None, None), (None, "NA", None)]
    assert_rows(
        profile_columns(
            from_rows(spark, "x double, `a.b` string, n_rows struct<a:int>", rows)
        ),
        [
            (1, "x", "double", 1, 3),
            (2, "a.b", "string", 2, 3),
            (3, "n_rows", "struct<a:int>", 1, 3),
        ],
    )


def test_preview_limits_rows_with_optional_ordering(spark):
    assert preview(spark.range(100)).count() == 10
    assert_rows(preview(spark.range(100), 2, [desc("id")]), [(99,), (98,)])
    assert_rows(preview(spark.range(100), 1, "id"), [(0,)])
