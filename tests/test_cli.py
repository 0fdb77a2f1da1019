from datetime import date
from pathlib import Path

import pytest

from lakeprep import MissingInputError
from lakeprep.cli import build_parser, main
from lakeprep.jobs import JOBS
from tests.compare import assert_rows
from tests.raw_tables import ARRIVAL_TIMESTAMPS, write_table


def run(job, data_dir, lake, *options):
    path_args = ["--input", data_dir, "--output", lake.root]
    main([job, *path_args, "--namespace-prefix", lake.namespace_prefix, *options])


def test_cli_options_are_passed_to_load_job(awkward_dir, lake, capsys):
    run(
        "run_all_loads",
        awkward_dir,
        lake,
        "--department",
        "NARIÑO",
        "--run-date",
        "2024-02-29",
    )
    gold_df = lake.read_table("gold.clientes_inst").select("DEPARTAMENTO", "f_actual")
    assert_rows(gold_df.distinct(), [("NARIÑO", date(2024, 2, 29))])
    assert "gold.yellowtrip" in capsys.readouterr().out


def test_report_is_published_as_table(awkward_dir, lake):
    run("taxi_top_routes", awkward_dir, lake, "--n", "2")
    ranks_df = (
        lake.read_table("reports.taxi_top_routes").select("route_rank").distinct()
    )
    assert_rows(ranks_df, [(1,), (2,)])


def test_deliveries_are_merged_incrementally(tmp_path, lake):
    for name, city, arrival_index, flags in [
        ("first", "CALI", 2, ["--initial"]),
        ("late", "BUGA", 1, []),
    ]:
        rows = [
            {
                "id_orden": key,
                "ciudad": city,
                "recibido_en": ARRIVAL_TIMESTAMPS[arrival_index],
            }
            for key in (0, arrival_index)
        ]
        data_dir = write_table(tmp_path / name, "installations", rows)
        run("merge_installation_delivery", data_dir, lake, "--name", name, *flags)
    orders_df = lake.read_table("gold.current_orders").select("id_orden", "ciudad")
    assert_rows(orders_df, [(0, "CALI"), (1, "BUGA"), (2, "CALI")])


def test_gold_is_verified_against_source(tmp_path, lake):
    data_dir = write_table(
        tmp_path / "raw", "taxi_trips", [{"vendorid": 1}], part="early"
    )
    run("load_taxi_deliveries", data_dir, lake, "--deliveries", "taxi_trips.parquet")
    write_table(tmp_path / "raw", "taxi_trips", [{"vendorid": 1}], part="late")
    run("verify_taxi_gold", data_dir, lake)
    diff_df = lake.read_table("reports.yellowtrip_differences")
    assert_rows(diff_df.select("vendorid", "n_bronze", "n_gold"), [(1, 2, 1)])


def test_dataset_is_compacted_in_place(spark, lake):
    uri = lake.uri("bronze", "numbers")
    spark.range(6, numPartitions=3).write.parquet(f"{uri}/year=2024")
    run("compact_dataset", uri, lake, "--partition", "year")
    assert_rows(lake.read_table("reports.compact_dataset"), [(2024, 6, 3, 1)])


def test_load_plain_files_then_erase_customer(spark, tmp_path, lake):
    (tmp_path / "towns.json").write_text(
        '[{"nom_dpto": "D", "nom_mpio": "C", "latitud": "3.5"}]'
    )
    header = "Id Cliente,Departamento,Ciudad,Observaciones\n"
    (tmp_path / "export.csv").write_text(
        header + '1,D,C," a\n""b"""\n2,D,C,NA\n3,D,X,\n'
    )
    options = [
        "--register",
        str(tmp_path / "towns.json"),
        "--department",
        "D",
        "--export",
    ]
    with pytest.raises(MissingInputError):
        run("load_plain_files", str(tmp_path), lake, *options, "absent.csv")
    run("load_plain_files", str(tmp_path), lake, *options, "export.csv")
    gold_df = lake.read_table("gold.clientes_inst").select(
        "ID_CLIENTE", "OBSERVACIONES", "LATITUD"
    )
    assert_rows(gold_df, [(1, ' a\n"b"', 3.5), (2, None, 3.5)])

    spark.range(1, 2).toDF("id_cliente").write.parquet(str(tmp_path / "requests"))
    run("erase_listed_customers", str(tmp_path / "requests"), lake)
    assert_rows(lake.read_table("gold.clientes_inst").select("ID_CLIENTE"), [(2,)])


def test_parquet_locations_are_promoted_to_named_tables(spark, tmp_path, lake):
    spark.range(3).write.parquet(str(tmp_path / "day=1"))
    mappings = ["day=1=north.numbers", f"file://{tmp_path}/day=1=south.numbers"]
    with pytest.raises(MissingInputError):
        run(
            "promote_named_datasets",
            str(tmp_path),
            lake,
            "--datasets",
            *mappings,
            "absent=a.b",
        )
    with pytest.raises(ValueError, match="once per table"):
        run(
            "promote_named_datasets",
            str(tmp_path),
            lake,
            "--datasets",
            *mappings,
            mappings[0],
        )
    assert not Path(lake.root).exists()
    run("promote_named_datasets", str(tmp_path), lake, "--datasets", *mappings)
    for table in ("north.numbers", "south.numbers"):
        assert_rows(lake.read_table(table), [(0,), (1,), (2,)])


def test_options_are_typed_and_run_date_defaults_to_today():
    def parse_args(*args):
        return build_parser().parse_args([*args, "--input", "in", "--output", "out"])

    assert parse_args("taxi_reload_days", "--days", "2025-01-02").days == [
        date(2025, 1, 2)
    ]
    assert parse_args("stream_sales_dedup", "--batch-bytes", "64").batch_bytes == 64
    assert parse_args("run_all_loads", "--force").force is True
    assert abs((parse_args("run_all_loads").run_date - date.today()).days) <= 1


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_is_documented(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
    assert f"`{job.__name__}`" in (Path(__file__).parents[1] / "README.md").read_text()
