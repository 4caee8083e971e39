"""Tests for CSV and JSON exports: round trips of synthetic edge-case text and error reporting."""

import csv
import json
import logging
from pathlib import Path

import pytest

from cartscore.jobs import ingest
from cartscore.plans.exports import INGESTED_PROFILES_SQL, profile_documents_export
from cartscore.plans.inputs import store_path, stored_profiles
from cartscore.schemas import CUSTOMER_KEY, RAW_TABLE_SCHEMAS
from cartscore.session import configured
from cartscore.sources.csv_exports import (
    NULL_MARKERS,
    ExportError,
    read_export,
    write_csv,
)
from cartscore.sources.profile_store import read_profiles, save_profiles
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    to_records,
)
from tests.rows import (
    EDGE_CASE_TEXTS,
    frame,
    generate_dirty_tables,
    make_profile,
    write_data_dir,
)

REVIEW_COLUMNS = RAW_TABLE_SCHEMAS["order_reviews"].names


def make_edge_case_reviews() -> list[dict[str, str]]:
    pairs = (
        first + second
        for first in EDGE_CASE_TEXTS[:-1]
        for second in EDGE_CASE_TEXTS[:-1]
    )
    return [dict.fromkeys(REVIEW_COLUMNS, text) for text in (*EDGE_CASE_TEXTS, *pairs)]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    write_csv(
        frame(spark, "order_reviews", make_edge_case_reviews()).repartition(3),
        str(tmp_path),
    )
    assert_same_rows(
        read_export(spark, str(tmp_path), "order_reviews"), make_edge_case_reviews()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reading_external_csv_preserves_text(spark, tmp_path, line_end):
    path = tmp_path / "reviews.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, REVIEW_COLUMNS, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(make_edge_case_reviews())
    assert_same_rows(
        read_export(spark, str(path), "order_reviews"), make_edge_case_reviews()
    )


@pytest.mark.parametrize("colour", ["red", '"dark\nred"'])
def test_resolves_columns_by_name_and_parses_null_markers(spark, tmp_path, colour):
    lines = [
        "product_weight_g,colour,product_category_name,product_photos_qty,product_id"
    ]
    lines += [f'{marker},{colour},"{marker}",{marker},x' for marker in NULL_MARKERS]
    (path := tmp_path / "products.csv").write_text(
        "\n".join([*lines, "250.0,red, ,many,y"])
    )
    products = read_export(spark, str(path), "products").collect()
    assert products == [("x", None, None, None)] * len(NULL_MARKERS) + [
        ("y", " ", None, 250)
    ]


def test_reads_export_files_with_different_line_endings(spark, tmp_path):
    header = ",".join(RAW_TABLE_SCHEMAS["category_translation"].names)
    files = {
        "a [1].csv": "\na,b\n",
        "b%20*.csv": '\r\nc,"d\r"\r\n',
        "c.csv": '\r\n"e\n",f\r\n',
    }
    for name, body in files.items():
        (tmp_path / name).write_text(header + body, newline="")
    rows = read_export(spark, str(tmp_path), "category_translation").collect()
    assert sorted(rows) == [("a", "b"), ("c", "d\r"), ("e\n", "f")]


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    cities = [text for text in EDGE_CASE_TEXTS if "\n" not in text] * 20
    with (path := tmp_path / "points.csv").open(
        "w", encoding="utf-8", newline=""
    ) as file:
        rows = ([prefix, 0.5, 1.5, city, "SP"] for prefix, city in enumerate(cities))
        csv.writer(file).writerows([RAW_TABLE_SCHEMAS["geolocation"].names, *rows])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        geolocation_df = read_export(spark, str(path), "geolocation")
        assert geolocation_df.rdd.getNumPartitions() > 5
        assert [
            row.geolocation_city for row in sorted(geolocation_df.collect())
        ] == cities


def test_export_error_names_missing_file_or_column(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    with pytest.raises(ExportError, match="sellers is missing"):
        read_export(spark, str(path), "sellers")
    path.write_text("seller_id,seller_city,seller_state\ns,town,SP\n")
    with pytest.raises(ExportError, match="lacks the columns seller_zip_code_prefix"):
        read_export(spark, str(path), "sellers")


def test_ingest_overwrites_store_and_logs_row_counts(spark, odd_dir, tmp_path, caplog):
    export_dir = str(tmp_path / "exports")
    store_dir = str(tmp_path / "store")
    save_profiles(
        frame(spark, "stored_profiles", [make_profile("outdated")]), store_dir
    )
    ingest.export_tables(spark, odd_dir, export_dir, RAW_TABLE_SCHEMAS)
    with caplog.at_level(logging.INFO, "cartscore"):
        ingest.ingest_profiles(spark, export_dir, store_dir)
    assert "outdated" not in index_by_key(read_profiles(spark, store_dir), CUSTOMER_KEY)
    assert "'sellers': 3" in caplog.text
    assert "'shop_orders': 190" in caplog.text


def test_ingest_reports_data_quality_and_falls_back_to_csv_by_default(spark, tmp_path):
    base_order = {"customer_id": "c", "order_purchase_timestamp": "2018-01-02 00:00:00"}
    negative_delivery_order = base_order | {
        "order_id": "c",
        "order_delivered_customer_date": "2018-01-01 23:00:00",
    }
    data_dir = write_data_dir(
        tmp_path / "tables",
        shop_customers=[{"customer_id": "c", CUSTOMER_KEY: "p"}],
        shop_orders=[
            base_order | {"order_id": "a", "order_approved_at": "2018-01-02 00:00:01"},
            base_order | {"order_id": "b", "order_approved_at": "soon"},
            negative_delivery_order,
            negative_delivery_order,
        ],
        order_payments=[
            {"order_id": "a", "payment_value": value} for value in (-1.0, 0.0)
        ],
    )
    paths = {table: str(tmp_path / f"my {table[::-1]}") for table in RAW_TABLE_SCHEMAS}
    ingest.export_tables(spark, data_dir, paths, RAW_TABLE_SCHEMAS)
    (invalid_store := tmp_path / "store").write_text("not a folder")
    run = ingest.ingest_profiles(spark, paths, str(invalid_store))
    assert run.saved[:2] == ("csv", f"{invalid_store}_backup")
    assert sorted(run.report().filter("section != 'rows'").collect()) == [
        ("dirty", "approval_missing", 3, 0.75),
        ("dirty", "delivery_negative", 2, 0.5),
        ("dirty", "payment_reversal", 1, 0.5),
        ("labels", "0", 1, 1.0),
        ("labels", "1", 0, 0.0),
        ("preview", "p", 4, None),
    ]
    del paths["sellers"]
    with pytest.raises(ExportError, match="sellers is missing"):
        ingest.ingest_profiles(spark, paths, str(invalid_store))


@pytest.mark.parametrize("repeats", [0, 40])
def test_ingest_counts_all_geolocations_but_deduplicates_by_prefix_and_state(
    spark, tmp_path, monkeypatch, repeats
):
    location_keys = [
        (1, "SP"),
        (2, "RS"),
        (2, "BA"),
        (3, None),
        (4, "sp"),
        (None, "SP"),
        (None, None),
    ]
    points = [
        dict(
            zip(
                RAW_TABLE_SCHEMAS["geolocation"].names,
                (prefix, n / 7, -n / 3, f"town {n}", state),
            )
        )
        for n in range(repeats)
        for prefix, state in location_keys
    ]
    data_dir = write_data_dir(
        tmp_path / "tables", **generate_dirty_tables() | {"geolocation": points}
    )
    ingest.export_tables(
        spark, data_dir, export_dir := f"{tmp_path}/exports", RAW_TABLE_SCHEMAS
    )
    monkeypatch.setattr(
        ingest, "scratch_folder", lambda _, table: f"{tmp_path}/staged/{table}"
    )
    run = ingest.ingest_profiles(spark, export_dir, f"{tmp_path}/store")
    assert run.rows["geolocation"] == len(points)
    assert spark.read.parquet(f"{tmp_path}/staged/geolocation").count() <= len(
        location_keys
    )
    assert_matches_sql(run.saved.profiles, INGESTED_PROFILES_SQL, data_dir)


def test_failed_save_falls_back_to_restorable_backup(spark, tmp_path, caplog):
    (tmp_path / "file").touch()
    store_dir = str(tmp_path / "file" / "store")
    backup_dir = str(tmp_path / "backup")
    rows = [
        make_profile("NA", ticket_maximo=0.1 + 0.2, region="null"),
        make_profile(" é\n", region=None),
    ]
    profiles_df = frame(spark, "stored_profiles", [*rows, make_profile("")])
    for _ in range(2):
        assert save_profiles(profiles_df, store_dir, backup_dir).sink == "csv"
    assert store_dir in caplog.text and backup_dir in caplog.text
    restored_df = ingest.restore_store(spark, backup_dir, str(tmp_path / "new"))
    assert to_records(restored_df.orderBy(CUSTOMER_KEY)) == to_records(
        profiles_df.orderBy(CUSTOMER_KEY)
    )


def test_failed_save_raises_without_backup(spark, tmp_path):
    (unrelated_file := tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        save_profiles(
            frame(spark, "stored_profiles", [make_profile("p")]), str(tmp_path)
        )
    assert unrelated_file.exists()


def test_partially_written_store_is_not_read_as_empty(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "0-0" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="last write failed"):
        read_profiles(spark, str(tmp_path))
    save_profiles(frame(spark, "stored_profiles", []), str(tmp_path))
    assert read_profiles(spark, str(tmp_path)).isEmpty()


def test_json_documents_match_stored_profiles(spark, odd_dir):
    stored = index_by_key(stored_profiles(spark, odd_dir), CUSTOMER_KEY)
    exported = index_by_key(profile_documents_export(spark, odd_dir), CUSTOMER_KEY)
    assert exported.keys() == stored.keys()
    for customer_key, row in exported.items():
        timestamps = {
            t: stored[customer_key][t] for t in ("primera_compra", "ultima_compra")
        }
        expected = stored[customer_key] | {
            t: v and f"{v:%Y-%m-%d %H:%M:%S}" for t, v in timestamps.items()
        }
        assert json.loads(row.pop("document")) == expected
        assert row.pop("member_count") == 17
        assert row.items() <= expected.items()


def test_export_overwrites_previous_output(spark, tiny_dir, odd_dir, tmp_path: Path):
    ingest.export_store(spark, store_path(tiny_dir), str(tmp_path))
    documents_df = ingest.export_store(spark, store_path(odd_dir), str(tmp_path))
    assert_same_rows(
        documents_df.select(CUSTOMER_KEY),
        stored_profiles(spark, odd_dir).select(CUSTOMER_KEY),
    )
