"""Tests for stream output tables and recovery from a crash between batch write and commit."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartscore.jobs.scoring import read_responses
from cartscore.plans.cleaning import CLEAN_ORDERS_SQL
from cartscore.plans.inputs import model_path, store_path
from cartscore.plans.orders import ORDER_PAYMENTS_SUMMARY_SQL
from cartscore.plans.profiles import CUSTOMER_PROFILES_SQL
from cartscore.plans.requests import VALIDATION_RESULTS_SQL, RESPONSES_SQL
from cartscore.plans.streams import DAILY_CAMPAIGN_SQL, LATEST_SCORES_SQL
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.upsert_table import BatchId, UpsertTable
from cartscore.streaming import commands
from cartscore.streaming.feeds import FileStreamSource
from cartscore.streaming.orders import (
    get_payment_summaries_table,
    update_payment_summaries,
)
from cartscore.streaming.requests import (
    get_daily_summaries_table,
    get_latest_scores_table,
)
from tests.comparing import assert_matches_sql
from tests.rows import generate_dirty_tables, write_rows

OLD_TIMESTAMP = datetime(2018, 10, 1).timestamp()


@pytest.fixture
def run_with_crash(spark, tmp_path: Path):
    """Return a runner that streams a dirty table as two files with a simulated crash in between.

    Deleting the checkpoint commits forces a replay of the first file. The second file arrives
    late, with an old modification time.
    """

    def run(run_stream, table_name: str, *input_paths: str) -> str:
        source_dir, checkpoint_dir, output_dir = (
            tmp_path / name for name in ("inbox", "progress", "output")
        )
        rows = generate_dirty_tables()[table_name]
        write_rows(source_dir / "first.parquet", table_name, rows[len(rows) // 2 :])
        run_stream(
            spark, str(source_dir), str(checkpoint_dir), *input_paths, str(output_dir)
        )
        for commit_file in (checkpoint_dir / "commits").iterdir():
            commit_file.unlink()
        late_file = write_rows(
            source_dir / "second.parquet", table_name, rows[: len(rows) // 2]
        )
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
        run_stream(
            spark, str(source_dir), str(checkpoint_dir), *input_paths, str(output_dir)
        )
        return str(output_dir)

    return run


def test_clean_orders(spark, odd_dir, run_with_crash):
    output_dir = run_with_crash(commands.run_clean_orders, "shop_orders")
    assert_matches_sql(spark.read.parquet(output_dir), CLEAN_ORDERS_SQL, odd_dir)


def test_payment_summaries(spark, odd_dir, run_with_crash):
    output_dir = run_with_crash(commands.run_payment_summaries, "order_payments")
    assert_matches_sql(
        get_payment_summaries_table(spark, output_dir).read(),
        ORDER_PAYMENTS_SUMMARY_SQL,
        odd_dir,
    )


def test_stream_with_new_checkpoint_rejects_existing_table(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    write_rows(
        Path(source_dir, "a.parquet"),
        "order_payments",
        [{"order_id": "a", "payment_value": 1}],
    )
    commands.run_payment_summaries(
        spark, source_dir, str(tmp_path / "progress"), output_dir
    )
    with pytest.raises(StreamingQueryException, match="without the progress folder"):
        commands.run_payment_summaries(
            spark, source_dir, str(tmp_path / "new"), output_dir
        )


def test_profiles(spark, odd_dir, run_with_crash):
    output_dir = run_with_crash(commands.run_profiles, "shop_orders", odd_dir)
    assert_matches_sql(read_profiles(spark, output_dir), CUSTOMER_PROFILES_SQL, odd_dir)


def test_responses_and_quarantine(spark, odd_dir, run_with_crash):
    output_dir = run_with_crash(
        commands.run_answers, "score_requests", model_path(odd_dir)
    )
    assert_matches_sql(
        read_responses(spark, f"{output_dir}/responses"), RESPONSES_SQL, odd_dir
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").drop(
        "sent_at", "batch_no"
    )
    rejected_sql = f"""SELECT DISTINCT request_id, status, bad_field, body
        FROM ({VALIDATION_RESULTS_SQL}) JOIN score_requests USING (request_id) WHERE status != 'ok'"""
    assert_matches_sql(quarantine_df, rejected_sql, odd_dir)


def test_daily_summaries(spark, odd_dir, run_with_crash):
    output_dir = run_with_crash(
        commands.run_daily_summaries, "score_requests", model_path(odd_dir)
    )
    assert_matches_sql(
        get_daily_summaries_table(spark, output_dir).read(), DAILY_CAMPAIGN_SQL, odd_dir
    )


def test_latest_scores(spark, odd_dir, run_with_crash):
    input_paths = store_path(odd_dir), model_path(odd_dir)
    output_dir = run_with_crash(
        commands.run_latest_scores, "score_requests", *input_paths
    )
    assert_matches_sql(
        get_latest_scores_table(spark, output_dir).read(), LATEST_SCORES_SQL, odd_dir
    )


def test_stream_with_trigger_interval_keeps_running(spark, odd_dir, tmp_path):
    (source_dir := tmp_path / "inbox").mkdir()
    source = FileStreamSource(
        spark, str(source_dir), str(tmp_path / "progress"), interval="200 milliseconds"
    )
    rows = generate_dirty_tables()["order_payments"]
    output_dir = str(tmp_path / "output")
    query = update_payment_summaries(source, output_dir)
    try:
        for batch_index in range(2):
            write_rows(
                staging_file := tmp_path / "upload.parquet",
                "order_payments",
                rows[batch_index::2],
            )
            staging_file.rename(source_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
            # The first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        get_payment_summaries_table(spark, output_dir).read(),
        ORDER_PAYMENTS_SUMMARY_SQL,
        odd_dir,
    )


def test_upserts_survive_compaction_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id", "id bigint, version int", most_parts=3
    )
    expected = {}
    for version in range(8):
        ids_df = spark.range(version, 40, version) if version else spark.range(9000)
        updates_df = ids_df.selectExpr("id", f"{version} AS version").coalesce(1)
        table.upsert(updates_df, BatchId("test", version))
        table.upsert(
            updates_df.selectExpr("id", "-1 AS version"), BatchId("test", version)
        )
        expected |= dict(updates_df.collect())
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(table.near(spark.range(5, 8)).collect()) == [(5, 5), (6, 6), (7, 7)]
    assert str(tmp_path / "1-1") in table.superseded()
    assert str(tmp_path / "0-0") not in table.superseded()
    with pytest.raises(ValueError, match="lacks the previous batch"):
        table.upsert(table.read(), BatchId("test", 9))
