"""Test that streams reach the same state regardless of batching, arrival order and crashes."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lakeprep import MissingInputError, scan_parquet, write_parquet
from lakeprep.pinned import stream_installations_to_gold
from lakeprep.plans.sql import GEOCODED_DEPARTMENT_SQL
from lakeprep.sinks.landing import skipped_rows
from lakeprep.sinks.merge import Upsert
from lakeprep.sources.rows import from_rows
from lakeprep.streaming import batches, sql
from lakeprep.streaming.batches import append_deduplicated, upsert_batch
from lakeprep.streaming.downloads import RECORDS_PREFIX, stream_csv_downloads
from lakeprep.streaming.installations import stream_current_orders, read_current_orders
from lakeprep.streaming.runner import stateful_session
from lakeprep.streaming.sales import stream_sales_dedup
from lakeprep.streaming.taxi import stream_taxi_hourly_pickups
from tests.compare import assert_matches_sql, assert_rows
from tests.raw_tables import ARRIVAL_TIMESTAMPS, generate_edge_case_rows, write_table

STREAMS = {
    stream_installations_to_gold: ("installations", GEOCODED_DEPARTMENT_SQL),
    stream_current_orders: ("installations", sql.ORDERS_PER_CITY_SQL),
    stream_csv_downloads: ("installation_files", sql.DEDUPLICATED_RECORDS_SQL),
    stream_taxi_hourly_pickups: ("taxi_trips", sql.HOURLY_PICKUPS_SQL),
    stream_sales_dedup: ("sales_raw", sql.DISTINCT_SALES_SQL),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def delete_last_checkpoint_commit(lake) -> int:
    """Delete the latest checkpoint commit to simulate a crash after a batch's output is written."""
    [commits_dir] = Path(lake.uri("checkpoints")).glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)
    return last_batch_id


@parametrize_streaming_jobs
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, lake, job):
    table, expected_sql = STREAMS[job]
    tables = generate_edge_case_rows(seed=1)
    rows = random.Random(0).sample(tables[table], len(tables[table]))
    data_dir = write_table(tmp_path, "municipalities", tables["municipalities"])

    write_table(tmp_path, table, rows[0::3], part="first")
    write_table(tmp_path, table, rows[1::3], part="second")
    assert_matches_sql(
        job(spark, data_dir, lake=lake, batch_bytes=1), data_dir, expected_sql
    )

    assert delete_last_checkpoint_commit(lake) == 1
    write_table(tmp_path, table, rows[2::3], part="third")
    assert_matches_sql(job(spark, data_dir, lake=lake), data_dir, expected_sql)

    assert_matches_sql(job(spark, data_dir, lake=lake), data_dir, expected_sql)
    assert not spark.streams.active


@parametrize_streaming_jobs
def test_stream_with_missing_input_fails_fast(spark, tmp_path, lake, job):
    with pytest.raises(MissingInputError):
        job(spark, str(tmp_path), lake=lake)


@pytest.mark.parametrize("threshold", [-1, 2**20], ids=["shuffled", "broadcast"])
def test_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(1)
    keys = [rng.choice([None, *range(30)]) for _ in range(120)]
    rows = [
        (key, rng.randrange(3), rng.randrange(3), (key or 0) % 3 - 1) for key in keys
    ]
    upsert = Upsert(["key"], ["version"], "part")
    staging_dir = tmp_path / "drafts"
    schema = "key int, version int, value int, part int"
    uri = str(tmp_path / "state")
    final_update = (3, 9, None, -1)
    input_batches = [rows[80:], rows[:40], [], rows[40:80], rows[80:], [final_update]]
    for batch_id, batch_rows in enumerate(input_batches, start=5):
        upsert_batch(
            upsert,
            from_rows(spark, schema, batch_rows),
            uri,
            str(staging_dir),
            batch_id,
        )
    expected = {row[0]: row for row in sorted(rows, key=lambda row: row[1:])} | {
        3: final_update
    }
    assert_rows(scan_parquet(spark, uri), expected.values())
    assert not list(staging_dir.glob("batch=9/rows/part=*"))
    assert [path.name for path in staging_dir.glob("batch=10/rows/part=*")] == [
        "part=-1"
    ]


@pytest.mark.parametrize(
    "step", ["write_parquet", "overwrite_partitions"], ids=["draft", "swap"]
)
def test_batch_retry_recovers_from_partial_write(spark, tmp_path, monkeypatch, step):
    def fail_after_partial_write(df, uri, partition_by):
        write_parquet(df.filter("key = 2"), uri, partition_by=partition_by)
        raise ConnectionError("stopped")

    def write_batch(rows, batch_id):
        batch_df = from_rows(spark, "key int, version int, part int", rows)
        upsert_batch(upsert, batch_df, uri, str(tmp_path / "drafts"), batch_id)

    upsert = Upsert(["key"], ["version"], "part")
    uri = str(tmp_path / "state")
    write_batch([(1, 0, 0), (2, 0, 0)], 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(batches, step, fail_after_partial_write)
        write_batch([(2, 1, 0)], 1)
    write_batch([(2, 1, 0)], 1)
    assert_rows(scan_parquet(spark, uri), [(1, 0, 0), (2, 1, 0)])


def count_shuffle_write_records(spark) -> int:
    """Return the total shuffle write records for all jobs in the current job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
    stage_ids = {stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds}
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stage_ids
    )


def test_incremental_batches_do_not_shuffle_existing_rows(spark, tmp_path):
    def write_batch(keys_df, batch_id):
        df = keys_df.withColumns({"version": lit(batch_id), "part": col("id") % 2})
        upsert_batch(
            Upsert(["id"], ["version"], "part"), df, state_uri, staging_uri, batch_id
        )
        append_deduplicated(df, log_uri, batch_id, ["id"], "part")

    state_uri, staging_uri, log_uri = (
        str(tmp_path / name) for name in ("state", "drafts", "log")
    )
    write_batch(spark.range(50_000), 0)
    spark.sparkContext.setJobGroup(str(tmp_path), "later batches")
    for batch_id in range(1, 5):
        write_batch(spark.range(49_990, 50_000 + batch_id), batch_id)
    assert 0 < count_shuffle_write_records(spark) < 1000
    assert (
        scan_parquet(spark, state_uri).count()
        == scan_parquet(spark, log_uri).count()
        == 50_004
    )


def test_stateful_session_does_not_modify_caller_config(spark):
    session = stateful_session(spark, 3)
    shuffle_partitions = [
        s.conf.get("spark.sql.shuffle.partitions") for s in (spark, session)
    ]
    assert shuffle_partitions == ["8", "3"]
    assert session.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path, lake):
    data_dir = write_table(tmp_path, "sales_raw", [{"order_id": 1}], part="recent")
    stream_sales_dedup(spark, data_dir, lake=lake)
    write_table(tmp_path, "sales_raw", [{"order_id": 2}], part="restored")
    os.utime(tmp_path / "sales_raw.parquet" / "restored.parquet", (10**9, 10**9))
    assert_rows(
        stream_sales_dedup(spark, data_dir, lake=lake).select("order_id"), [(1,), (2,)]
    )


def test_late_arriving_record_does_not_revert_order_city_change(spark, tmp_path, lake):
    def ingest(file_name, city, received_at):
        order = {"id_orden": 1, "ciudad": city, "recibido_en": received_at}
        data_dir = write_table(tmp_path, "installations", [order], part=file_name)
        return stream_current_orders(spark, data_dir, lake=lake)

    assert_rows(
        ingest("first", "CALI", ARRIVAL_TIMESTAMPS[1]),
        [(None, "CALI", 1, 1, ARRIVAL_TIMESTAMPS[1])],
    )
    assert_rows(
        ingest("moved", "BUGA", ARRIVAL_TIMESTAMPS[2]),
        [(None, "BUGA", 1, 1, ARRIVAL_TIMESTAMPS[2])],
    )
    assert_rows(
        ingest("late", "CALI", ARRIVAL_TIMESTAMPS[0]),
        [(None, "BUGA", 1, 1, ARRIVAL_TIMESTAMPS[2])],
    )
    assert_rows(read_current_orders(lake).select("id_orden", "ciudad"), [(1, "BUGA")])


def test_failed_and_duplicate_downloads_are_reported(spark, tmp_path, lake):
    for file_id, status in enumerate([500, 200, 200]):
        download = {"file_id": file_id, "http_status": status, "body": "Serial\n7"}
        data_dir = write_table(
            tmp_path, "installation_files", [download], part=str(file_id)
        )
        records_df = stream_csv_downloads(spark, data_dir, lake=lake)
    assert_rows(records_df.select("SERIAL"), [("7",)])
    skipped_df = skipped_rows(spark.read.parquet(lake.uri("bronze", RECORDS_PREFIX)))
    assert_rows(
        skipped_df.select("file_id", "skip_reason"),
        [(0, "http_error"), (2, "repeated_download")],
    )
