"""Tests for a profile store shared by multiple writers and the read cost of small batches."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cartscore.jobs import ingest
from cartscore.jobs.deliveries import IncrementalProfileStore, merge_delivery
from cartscore.operators.orders import build_order_deltas, join_orders
from cartscore.operators.skew import key_filter
from cartscore.plans.inputs import stored_profiles
from cartscore.plans.profiles import CUSTOMER_PROFILES_SQL
from cartscore.plans.streams import STORE_STAGES_SQL, shared_profile_store_job
from cartscore.schemas import CUSTOMER_KEY, PROFILE_SCHEMA, RAW_TABLE_SCHEMAS
from cartscore.session import configured
from cartscore.sources.profile_store import read_profiles, save_profiles
from cartscore.sources.tables import PROFILE_SOURCES, read_table, read_tables
from cartscore.sources.upsert_table import BatchId, UpsertTable
from cartscore.streaming.commands import run_profiles
from cartscore.streaming.orders import OrderLookups, prepare_lookups
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    frame,
    generate_dirty_tables,
    make_profile,
    write_data_dir,
    write_rows,
)

MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_ingest_streams_and_merge_write_to_same_store_sequentially(spark, tmp_path):
    tables = generate_dirty_tables()
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "exports")
    order_batches = [tables["shop_orders"][start::4] for start in range(4)]
    snapshot_dirs = [
        write_data_dir(
            tmp_path / f"seen{n}",
            **tables | {"shop_orders": sum(order_batches[:n], [])},
        )
        for n in range(5)
    ]

    def assert_store_matches_snapshot(num_batches: int) -> None:
        assert_matches_sql(
            read_profiles(spark, store_dir),
            CUSTOMER_PROFILES_SQL,
            snapshot_dirs[num_batches],
        )

    def run_stream(name: str, batch_index: int) -> None:
        write_rows(
            tmp_path / name / f"{batch_index}.parquet",
            "shop_orders",
            order_batches[batch_index],
        )
        run_profiles(
            spark,
            f"{tmp_path}/{name}",
            f"{tmp_path}/{name}_progress",
            snapshot_dirs[4],
            store_dir,
        )

    ingest.export_tables(spark, snapshot_dirs[1], export_dir, RAW_TABLE_SCHEMAS)
    ingest.ingest_profiles(spark, export_dir, store_dir)
    assert_store_matches_snapshot(1)
    run_stream("first", 1)
    assert_store_matches_snapshot(2)
    delivery_dir = write_data_dir(tmp_path / "delivery", shop_orders=order_batches[2])
    merge_delivery(spark, snapshot_dirs[2], delivery_dir, store_dir, 1)
    assert_store_matches_snapshot(3)
    run_stream("second", 3)
    assert_store_matches_snapshot(4)
    ingest.ingest_profiles(spark, export_dir, store_dir)
    with pytest.raises(StreamingQueryException, match="lacks the previous batch"):
        run_stream("first", 2)
    with pytest.raises(ValueError, match="holds profiles_as_of_2018-10-01"):
        merge_delivery(
            spark, snapshot_dirs[1], delivery_dir, store_dir, 1, cutoff=date(2019, 1, 1)
        )
    assert_store_matches_snapshot(1)


def test_profiles_without_totals_reject_updates_but_remain_readable(spark, tmp_path):
    profiles_df = frame(spark, "stored_profiles", [make_profile("p")])
    profiles_df.write.parquet(parquet_dir := str(tmp_path / "plain"))
    save_profiles(profiles_df, restored_dir := str(tmp_path / "restored"))
    for store_dir, content in {
        parquet_dir: "a plain table",
        restored_dir: "profiles_without_totals",
    }.items():
        with pytest.raises(ValueError, match=f"can't be continued: it holds {content}"):
            IncrementalProfileStore(spark, store_dir).add(
                profiles_df, BatchId("test", 0)
            )
        assert read_profiles(spark, store_dir).count() == 1


def count_scanned_rows(df) -> int:
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_batch_prunes_store_and_lookup_scans(
    spark, small_dir, tmp_path, monkeypatch
):
    lookups_dir = str(tmp_path / "lookups")
    store_dir = str(tmp_path / "store")
    profiles_df = stored_profiles(spark, small_dir)
    with configured(spark, MANY_FILES_CONF):
        prepare_lookups(spark, small_dir, lookups_dir)
        save_profiles(profiles_df, store_dir)
    monkeypatch.delattr(OrderLookups, "from_raw")
    reloaded_lookups = prepare_lookups(spark, small_dir, lookups_dir)

    pruned_lookups = reloaded_lookups.needed_by(
        read_table(spark, small_dir, "shop_orders").limit(3)
    )
    pruned_profiles_df = UpsertTable(
        spark, store_dir, CUSTOMER_KEY, PROFILE_SCHEMA
    ).near(profiles_df.limit(3))
    for pruned_df, full_df in zip(
        [*pruned_lookups, pruned_profiles_df],
        [*reloaded_lookups, profiles_df],
        strict=True,
    ):
        assert 0 < count_scanned_rows(pruned_df) < full_df.count() / 4


def test_lookups_refresh_when_source_tables_change(spark, tmp_path: Path):
    for customer_ids in (["p"], ["p", "q"]):
        customers = [
            {"customer_id": customer_id, CUSTOMER_KEY: customer_id}
            for customer_id in customer_ids
        ]
        data_dir = write_data_dir(tmp_path / "tables", shop_customers=customers)
        assert prepare_lookups(
            spark, data_dir, f"{tmp_path}/lookups"
        ).buyers.count() == len(customer_ids)


def test_all_writers_of_a_store_share_one_set_of_lookups(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        OrderLookups, "from_raw", from_raw_spy := Mock(wraps=OrderLookups.from_raw)
    )
    assert_matches_sql(
        shared_profile_store_job(spark, odd_dir), STORE_STAGES_SQL, odd_dir
    )
    assert from_raw_spy.call_count == 1


@pytest.mark.parametrize("prepared", [False, True])
def test_late_reviews_apply_to_existing_and_new_orders(
    spark, odd_dir, tmp_path, prepared
):
    tables = generate_dirty_tables()
    split_names = ("shop_orders", "order_reviews")
    base_dir = write_data_dir(
        tmp_path / "known", **tables | {t: tables[t][::2] for t in split_names}
    )
    base_tables = read_tables(spark, base_dir, PROFILE_SOURCES)
    lookups = (
        prepare_lookups(spark, base_dir, f"{tmp_path}/lookups") if prepared else None
    )
    store = IncrementalProfileStore(
        spark, store_dir := f"{tmp_path}/store", lookups=lookups
    )
    assert_matches_sql(
        store.build(base_tables).profiles, CUSTOMER_PROFILES_SQL, base_dir
    )
    store.merge(
        base_tables, *(frame(spark, t, tables[t][1::2]) for t in split_names), number=1
    )
    assert_matches_sql(read_profiles(spark, store_dir), CUSTOMER_PROFILES_SQL, odd_dir)


def test_delivery_without_reviews_reads_only_lookups(spark, odd_dir, tmp_path):
    base_tables = read_tables(spark, odd_dir, PROFILE_SOURCES)
    lookups = prepare_lookups(spark, odd_dir, str(tmp_path))
    orders_df = frame(spark, "shop_orders", [{"order_id": "o1", "customer_id": "c1"}])
    deltas_df = build_order_deltas(
        base_tables, orders_df, base_tables["order_reviews"].limit(0), lookups
    )
    assert deltas_df.count() == 1
    assert not [file for file in deltas_df.inputFiles() if odd_dir in file]


def count_file_scans(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan")


def test_scan_count_does_not_grow_with_part_count(spark, tmp_path):
    table_dir = tmp_path / "day=7" / "3-4 my store"
    table = UpsertTable(spark, str(table_dir), "id", "id bigint, version int")
    assert table.near(spark.range(3)).isEmpty()
    for version in range(12):
        ids_df = spark.range(version, 0 if version == 5 else 20, numPartitions=1)
        table.upsert(
            ids_df.selectExpr("id", f"nullif({version}, 3) AS version"),
            BatchId("a", version),
        )
    expected = {key: min(key, 11) for key in range(20)} | {3: None, 5: 4}
    small_lookup_df, large_lookup_df = (
        table.near(spark.range(num_keys)) for num_keys in (20, 2000)
    )
    for df, expected_scans in [
        (small_lookup_df, 1),
        (large_lookup_df, 1),
        (table.read(), 3),
    ]:
        assert count_file_scans(df) == expected_scans
        assert sorted(df.collect()) == list(expected.items())


def test_batch_reads_all_order_summaries_in_one_scan(spark, tmp_path):
    tables = generate_dirty_tables()
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews"):
        tables[name] += [{"order_id": None, "price": 1.0, "payment_value": 1.0}] * 2
    data_dir = write_data_dir(tmp_path / "tables", **tables)
    orders_df = frame(spark, "shop_orders", tables["shop_orders"])
    baseline_lookups = OrderLookups.from_raw(
        read_tables(spark, data_dir, PROFILE_SOURCES)
    )
    with configured(spark, MANY_FILES_CONF):
        lookups = prepare_lookups(spark, data_dir, f"{tmp_path}/lookups")
    joined_df = join_orders(orders_df, *lookups.needed_by(orders_df))
    assert count_file_scans(joined_df) == 2, "one of buyers and one of summaries"
    assert_same_rows(joined_df, join_orders(orders_df, *baseline_lookups))


@pytest.mark.parametrize(
    ("key", "expected", "shuffles"),
    [
        ("id", range(2000), False),
        ("if(id < 1990, NULL, id % 5)", range(5), False),
        ("bigint(NULL)", [], False),
        ("greatest(id, 1997)", range(1997, 2000), True),
        ("greatest(id, 1000)", range(1000, 2000), True),
    ],
)
def test_key_filter_shuffles_only_for_duplicate_keys(
    spark, monkeypatch, key, expected, shuffles
):
    keys_df = spark.range(0, 2000, numPartitions=4).selectExpr(f"{key} AS id")
    if not shuffles:
        monkeypatch.setattr(type(keys_df), "distinct", None)
    filtered_df = key_filter(keys_df, "id")(spark.range(2000))
    assert sorted(row.id for row in filtered_df.collect()) == list(expected)
