"""Test load outputs, idempotency and failure recovery."""

import inspect
import json
import logging
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_date,
    date_diff,
    input_file_name,
    lit,
    pmod,
)

from lakeprep import (
    Lakehouse,
    MissingInputError,
    ingest_csv,
    ingest_json_records,
    load_installations,
    pinned,
    scan_parquet,
)
from lakeprep.jobs import JOBS
from lakeprep.pinned import run_all_loads
from lakeprep.plans import all_loads, extracts, installations, sales, taxi
from lakeprep.plans.landed import landed_files_to_gold, load_landed_files
from lakeprep.plans.maintenance import erase_customers
from lakeprep.plans.municipalities import ATTRIBUTES, upsert_town_records
from lakeprep.plans.orders import (
    bucket_orders,
    merge_delivery,
    read_orders_table,
    start_orders_table,
)
from lakeprep.plans.promotion import promote_deliveries
from lakeprep.plans.sql import (
    CURRENT_ORDERS_SQL,
    GEOCODED_DEPARTMENT_SQL,
    LOAD_REPORT_SQL,
)
from lakeprep.quality.installations import ACCEPTED_TABLE, installations_quarantine
from lakeprep.sources.raw import read_raw
from lakeprep.sources.responses import files_as_responses
from lakeprep.sources.rows import from_rows
from tests.compare import assert_matches_sql, assert_rows
from tests.raw_tables import write_table
from tests.workload import counted_work


def inject_publish_failure(monkeypatch, failing_table):
    original_publish = Lakehouse.publish_table

    def failing_publish(lake, df, table, partition_by=()):
        if table == failing_table:
            raise ConnectionError("stopped")
        return original_publish(lake, df, table, partition_by)

    monkeypatch.setattr(Lakehouse, "publish_table", failing_publish)


def test_bronze_and_gold_writes_are_idempotent(spark, awkward_dir, lake):
    for _ in range(2):
        pinned.installations_to_gold(spark, awkward_dir, lake=lake)
    bronze = scan_parquet(spark, lake.uri("bronze", "clientes_inst"))
    for target in (bronze, lake.read_table("gold.clientes_inst")):
        assert_matches_sql(target, awkward_dir, GEOCODED_DEPARTMENT_SQL)


def test_load_accepts_any_department_and_defaults_to_current_date(
    spark, awkward_dir, lake
):
    inputs = [
        read_raw(spark, awkward_dir, table)
        for table in ("installations", "municipalities")
    ]
    gold = load_installations(*inputs, lake, "NARIÑO")
    actual = gold.select(
        "DEPARTAMENTO", date_diff(current_date(), "f_actual").between(0, 1)
    )
    assert_rows(actual.distinct(), [("NARIÑO", True)])


def test_failed_load_preserves_gold_and_can_be_retried(
    spark, awkward_dir, lake, monkeypatch
):
    initial_rows = installations.installations_to_gold(
        spark, awkward_dir, lake=lake, run_date=date(2025, 1, 1)
    ).collect()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_publish_failure(patch, installations.GOLD_TABLE)
        pinned.installations_to_gold(spark, awkward_dir, lake=lake)
    assert_rows(lake.read_table(installations.GOLD_TABLE), initial_rows)
    gold = pinned.installations_to_gold(spark, awkward_dir, lake=lake)
    assert_matches_sql(gold, awkward_dir, GEOCODED_DEPARTMENT_SQL)


def test_pipeline_runs_on_plain_csv_and_json_files(spark, tmp_path, lake):
    town = {
        "cod_mpio": "1",
        "nom_dpto": "D",
        "nom_mpio": "C",
        "latitud": "3.5",
        "longitud": "x",
    }
    (tmp_path / "towns.json").write_text(json.dumps([town], indent=2))
    (tmp_path / "export.csv").write_text(
        "Departamento,Ciudad,Fecha Instalacion\nD,C,5/3/2021\nD"
    )
    gold = load_landed_files(
        files_as_responses(spark, str(tmp_path / "export.csv"), "file_id"),
        files_as_responses(spark, str(tmp_path / "towns.json"), "page_id"),
        lake,
        department="D",
    )
    assert_rows(
        gold.select(
            "CIUDAD", "PRODUCTO", "SERIAL", "FECHA_INSTALACION", "LATITUD", "LONGITUD"
        ),
        [("C", "NO_ESPECIFICA", 0, date(2021, 3, 5), 3.5, None)],
    )


def test_pipeline_logs_skipped_pages(spark, tmp_path, lake, caplog):
    responses = [(200, '[{"cod_mpio": "1"}]'), (200, "{}"), (503, None)]
    pages = [
        {"page_id": page_id, "http_status": status, "body": body}
        for page_id, (status, body) in enumerate(responses)
    ]
    write_table(tmp_path, "installation_files", [])
    landed_files_to_gold(
        spark, write_table(tmp_path, "municipality_pages", pages), lake=lake
    )
    assert "Skipped 2 pages" in caplog.text
    assert "No rows" in caplog.text


def test_load_accepts_ingested_files_with_inferred_types(spark, tmp_path, lake):
    town = {"nom_dpto": "D", "nom_mpio": "C", "latitud": "3.5", "longitud": "-76"}
    (tmp_path / "towns.json").write_text(json.dumps([town]))
    header = "Departamento,Ciudad,Producto,Serial,Fecha Instalacion,Fecha Terminacion ,No. Piso\n"
    (tmp_path / "export.csv").write_text(
        header + "D,C,NA,12.7,5/3/2021,,4\nD,C,TV,,2021-3-5,,\n"
    )
    export_df = ingest_csv(spark, str(tmp_path / "export.csv"))
    towns_df = ingest_json_records(spark, str(tmp_path / "towns.json"))
    assert_rows(
        load_installations(export_df, towns_df, lake, "D").drop("f_actual"),
        [
            ("D", "C", "NO_ESPECIFICA", 12, date(2021, 3, 5), None, 4, 3.5, -76.0),
            ("D", "C", "TV", 0, date(2021, 3, 5), None, None, 3.5, -76.0),
        ],
    )


@pytest.mark.parametrize("job", [run_all_loads, landed_files_to_gold])
def test_missing_input_fails_before_any_write(spark, tmp_path, lake, job):
    for table in (
        "installations",
        "municipalities",
        "taxi_trips",
        "installation_files",
    ):
        input_dir = write_table(tmp_path, table, [])
    with pytest.raises(MissingInputError):
        job(spark, input_dir, lake=lake)
    assert not Path(lake.root).exists()


def test_restart_runs_only_incomplete_loads(spark, awkward_dir, lake, monkeypatch):
    def list_gold_files():
        return set(lake.read_table(installations.GOLD_TABLE).inputFiles())

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_publish_failure(patch, taxi.GOLD_TABLE)
        run_all_loads(spark, awkward_dir, lake=lake)
    files_before = list_gold_files()
    assert spark.catalog.tableExists(lake.qualify(sales.RAW_TABLE))
    assert_matches_sql(
        run_all_loads(spark, awkward_dir, lake=lake), awkward_dir, LOAD_REPORT_SQL
    )
    assert list_gold_files() == files_before

    run_all_loads(spark, awkward_dir, lake=lake, force=True)
    assert list_gold_files() != files_before

    installations.installations_to_gold(
        spark, awkward_dir, lake=lake, department="NARIÑO"
    )
    assert_matches_sql(
        run_all_loads(spark, awkward_dir, lake=lake), awkward_dir, LOAD_REPORT_SQL
    )


def test_extract_rerun_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, lake
):
    def list_january_files():
        return set(Path(lake.uri("bronze")).glob("*/f_actual=2025-01-01/*.parquet"))

    report = pinned.bronze_append_loads(spark, awkward_dir, lake=lake).collect()
    files_before = list_january_files()
    march = date(2025, 3, 1)
    rerun_report = extracts.bronze_append_loads(
        spark, awkward_dir, lake=lake, run_dates=[march]
    )
    assert_rows(rerun_report, report)
    assert files_before and list_january_files() == files_before


def test_raw_sales_load_keeps_all_rows_and_logs_cast_failures(
    spark, tmp_path, lake, caplog
):
    rows = [{"order_id": 1, "quantity": 2**31}] * 2 + [
        {"order_id": 2, "order_date": "soon"}
    ]
    with caplog.at_level(logging.WARNING):
        table = sales.sales_raw_load(
            spark, write_table(tmp_path, "sales_raw", rows), lake=lake
        )
    assert_rows(
        table.select("order_id", "quantity", "order_date"),
        [(1, None, None), (1, None, None), (2, None, "soon")],
    )
    assert "2 values did not fit" in caplog.text and "{'quantity': 2}" in caplog.text


def test_clean_and_rejected_sales_counts_reconcile_with_input(spark, awkward_dir, lake):
    [n_clean] = (
        sales.sales_clean_load(spark, awkward_dir, lake=lake)
        .agg(F.sum("n_copies"))
        .first()
    )
    reasons = dict(
        lake.read_table(sales.QUARANTINE_TABLE).groupBy("reason").count().collect()
    )
    assert reasons.keys() == {"missing_value", "bad_quantity", "bad_price", "bad_date"}
    assert (
        n_clean + sum(reasons.values())
        == read_raw(spark, awkward_dir, "sales_raw").count()
    )


def test_valid_and_quarantined_trips_reconcile_with_input(spark, awkward_dir, lake):
    taxi.taxi_validated_load(spark, awkward_dir, lake=lake)
    rejected_df = lake.read_table(taxi.QUARANTINE_TABLE).drop("verdict")
    combined_df = lake.read_table(taxi.VALID_TABLE).unionByName(rejected_df)
    assert_rows(combined_df, read_raw(spark, awkward_dir, "taxi_trips").collect())


def test_accepted_and_quarantined_installations_reconcile_with_input(
    spark, awkward_dir, lake
):
    rejected_df = installations_quarantine(spark, awkward_dir, lake=lake).drop(
        "reasons"
    )
    combined_df = lake.read_table(ACCEPTED_TABLE).unionByName(rejected_df)
    assert_rows(combined_df, read_raw(spark, awkward_dir, "installations").collect())


def test_quarantine_raises_on_row_count_mismatch(spark, awkward_dir, lake, monkeypatch):
    original_publish = Lakehouse.publish_with_quarantine

    def lossy_publish(lake, df, *args):
        return original_publish(lake, df.distinct(), *args)

    monkeypatch.setattr(Lakehouse, "publish_with_quarantine", lossy_publish)
    with pytest.raises(RuntimeError, match="the two tables hold"):
        installations_quarantine(spark, awkward_dir, lake=lake)


def test_deliveries_merge_into_current_orders(spark, awkward_dir, lake):
    df = read_raw(spark, awkward_dir, "installations")
    split_col = pmod(F.hash("serial"), lit(3))
    start_orders_table(df.filter(split_col == 0), lake)
    for delivery_id in (2, 1):
        merge_delivery(
            df.filter(split_col == delivery_id), lake, f"delivery_{delivery_id}"
        )
    files_before_replay = set(read_orders_table(lake).inputFiles())
    merge_delivery(df.filter(split_col == 2), lake, "delivery_2")
    assert set(read_orders_table(lake).inputFiles()) == files_before_replay
    assert_matches_sql(read_orders_table(lake), awkward_dir, CURRENT_ORDERS_SQL)
    rejected = scan_parquet(spark, lake.uri("quarantine", "unidentified_orders")).drop(
        "delivery"
    )
    assert_rows(rejected, df.filter("id_orden IS NULL").collect())


def test_order_bucket_width_grows_with_id(spark):
    lower_bounds = {
        0: 0,
        2**20 - 1: 0,
        2**20: 2**20,
        2**40 + 2**34 - 1: 2**40,
        -1: -(2**57),
    }
    orders = from_rows(
        spark, "id_orden bigint", [(key,) for key in [*lower_bounds, None]]
    )
    assert_rows(bucket_orders(orders), lower_bounds.items())


def test_late_arriving_page_does_not_overwrite_newer_record(spark):
    def make_town(time_column, name, day):
        fields_ddl = ", ".join(
            f"{attribute} string" for attribute in ("cod_mpio", *ATTRIBUTES)
        )
        row = ("1", name, *[None] * (len(ATTRIBUTES) - 1), datetime(2025, 1, day))
        return from_rows(spark, f"{fields_ddl}, {time_column} timestamp_ntz", [row])

    merged = upsert_town_records(
        make_town("as_of", "NEW", 2), make_town("fetched_at", "OLD", 1)
    )
    assert_rows(
        merged.select("nom_mpio", "merge_action", "as_of"),
        [("NEW", "unchanged", datetime(2025, 1, 2))],
    )


def test_deliveries_with_schema_drift_load_into_one_table(spark, lake):
    old = lake.uri("bronze", "old")
    new = lake.uri("bronze", "new")
    from_rows(spark, "Fee float, riders string", [(1.5, "2")]).write.parquet(old)
    from_rows(
        spark, "riders int, fee double, toll double", [(3, 2.5, 0.75)]
    ).write.parquet(new)
    table = promote_deliveries(
        lake, [old, new], "riders bigint, fee double, toll double", "gold.t"
    )
    assert_rows(table, [(2, 1.5, None), (3, 2.5, 0.75)])


def test_rerun_publishes_new_input_and_skips_unchanged_loads(spark, tmp_path, lake):
    for table in ("installations", "municipalities", "taxi_trips"):
        write_table(tmp_path, table, [{}])
    input_dir = write_table(tmp_path, "sales_raw", [{"order_id": 1}], part="first")
    run_all_loads(spark, input_dir, lake=lake)
    taxi_files = lake.read_table(taxi.GOLD_TABLE).inputFiles()
    write_table(tmp_path, "sales_raw", [{"order_id": 2}], part="second")
    report = run_all_loads(spark, input_dir, lake=lake).drop("run_date")
    assert (sales.RAW_TABLE, 2, 2) in report.collect()
    assert lake.read_table(taxi.GOLD_TABLE).inputFiles() == taxi_files


def test_run_date_defaults_to_today(spark, awkward_dir, lake):
    run_date_params = (
        inspect.signature(job).parameters.get("run_date") for job in JOBS
    )
    assert {param.default for param in run_date_params if param} == {None}
    report = all_loads.run_all_loads(spark, awkward_dir, lake=lake).first()
    assert abs((report.run_date - date.today()).days) <= 1
    assert lake.read_table(installations.GOLD_TABLE).first().f_actual == report.run_date


@pytest.mark.parametrize(
    ("departments", "partition"),
    [
        (["a/b=%", "007"], "DEPARTAMENTO"),
        (
            ["", "__HIVE_DEFAULT_PARTITION__", "Ñ" * 300, "D"],
            installations.DEPARTMENT_FOLDER,
        ),
    ],
)
def test_partitioning_preserves_department_names(
    spark, tmp_path, lake, departments, partition
):
    orders = [{"departamento": department, "ciudad": "C"} for department in departments]
    write_table(tmp_path, "installations", orders)
    towns = [{"nom_dpto": department, "nom_mpio": "C"} for department in departments]
    input_dir = write_table(tmp_path, "municipalities", towns)
    result_df = installations.geocode_all_departments(spark, input_dir, lake=lake)
    for table in (result_df, lake.read_table(installations.NATIONAL_TABLE)):
        assert_rows(
            table.select("DEPARTAMENTO"), [(department,) for department in departments]
        )
    columns = spark.catalog.listColumns(lake.qualify(installations.NATIONAL_TABLE))
    assert [column.name for column in columns if column.isPartition] == [partition]


def test_merge_reads_delivery_once_and_rewrites_only_changed_buckets(
    spark, lake, configure
):
    def get_order_files():
        return dict(
            read_orders_table(lake).select("id_orden", input_file_name()).collect()
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    n_read = spark.sparkContext.accumulator(0)
    schema = "id_orden long, recibido_en timestamp_ntz"
    existing = [(bucket * 2**20, datetime(2025, 1, 1)) for bucket in range(4)]
    start_orders_table(from_rows(spark, schema, existing), lake)
    before = get_order_files()
    merge_delivery(from_rows(spark, schema, existing), lake, "replay")
    assert get_order_files() == before

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    delivery = from_rows(spark, schema, [*existing, (0, datetime(2025, 2, 1))])
    merge_delivery(delivery.mapInArrow(count_rows_read, schema), lake, "update")
    assert [
        order for order, file in get_order_files().items() if file != before[order]
    ] == [0]
    assert n_read.value == 5


def test_change_detection_does_not_shuffle_orders_older_than_delivery(
    spark, lake, configure
):
    def make_orders(count, day):
        received_at = lit(day).cast("timestamp_ntz").alias("recibido_en")
        return spark.range(count).select(col("id").alias("id_orden"), received_at)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    start_orders_table(make_orders(5000, "2025-01-01"), lake)
    merge_delivery(make_orders(10, "2025-02-01"), lake, "update")
    with counted_work(spark) as metrics:
        merge_delivery(make_orders(10, "2025-02-01"), lake, "replay")
    assert 0 < metrics["shuffled"] < 100
    assert_rows(
        read_orders_table(lake).groupBy("recibido_en").count(),
        [(datetime(2025, 1, 1), 4990), (datetime(2025, 2, 1), 10)],
    )


def test_merge_resolves_tied_and_null_timestamps(spark, lake):
    schema = "id_orden long, serial string, recibido_en timestamp_ntz"
    # These timestamps fall in a daylight saving time gap in the session time zone.
    early, tie, late = (datetime(2025, 3, 9, 2, 30, 0, micros) for micros in range(3))
    existing = [
        (1, "b", tie),
        (2, "b", tie),
        (3, "b", early),
        (4, "b", late),
        (5, "b", None),
    ]
    unchanged = [(6, "b", early), (7, "b", None)]
    deliveries = {
        "timed": [
            (1, "a", tie),
            (2, "c", tie),
            (3, None, tie),
            (4, "c", tie),
            (5, "a", late),
        ]
        * 2,
        "untimed": [(6, "c", None), (7, "a", None), (8, "a", late), (9, None, None)],
        "unidentified": [(None, "a", late)],
        "empty": [],
    }
    start_orders_table(from_rows(spark, schema, existing + unchanged), lake)
    for name, rows in deliveries.items():
        merge_delivery(from_rows(spark, schema, rows), lake, name)
    merged = [
        (1, "b", tie),
        (2, "c", tie),
        (3, None, tie),
        (4, "b", late),
        (5, "a", late),
    ]
    assert_rows(
        read_orders_table(lake), [*merged, *unchanged, (8, "a", late), (9, None, None)]
    )


def test_merge_casts_string_timestamps_before_comparing(spark, lake):
    existing = [(1, datetime(2025, 9, 15))]
    start_orders_table(
        from_rows(spark, "id_orden long, recibido_en timestamp_ntz", existing), lake
    )
    incoming = [(1, "2025-9-1"), (2, "2025-10-1")]
    merge_delivery(
        from_rows(spark, "id_orden long, recibido_en string", incoming), lake, "texts"
    )
    assert_rows(read_orders_table(lake), [*existing, (2, datetime(2025, 10, 1))])


def test_erasure_purges_customers_from_all_table_versions(spark, lake):
    def erase(*customers):
        requests = from_rows(
            spark, "id_cliente long", [(customer,) for customer in customers]
        )
        return erase_customers(requests, lake, "orders", "gold.orders")

    def list_files():
        return set(Path(lake.root).rglob("*.parquet"))

    rows = [
        (1, 7, "a b"),
        (1, 7, "a b"),
        (1, 8, "a b"),
        (2, None, "c"),
        (3, 9, "d"),
        (4, 8, "d"),
    ]
    orders_df = from_rows(spark, "id_orden long, ID_CLIENTE long, zone string", rows)
    orders_df.write.partitionBy("zone").parquet(lake.uri("bronze", "orders"))
    for version in (orders_df.select("zone"), orders_df.drop("zone"), orders_df):
        lake.publish_table(version, "gold.orders")
    erase(7, 7, None, 99)
    remaining = [row for row in rows if row[1] not in (7, 9)]
    assert_rows(erase(9), remaining)
    assert_rows(scan_parquet(spark, lake.uri("bronze", "orders")), remaining)
    rows_on_disk = [
        row for file in list_files() for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row.get("ID_CLIENTE") for row in rows_on_disk} == {8, None}

    files_after_erasure = list_files()
    assert_rows(erase(7, 9), remaining)
    assert list_files() == files_after_erasure
