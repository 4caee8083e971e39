"""Test profiles, snapshots and delivery merges on synthetic data with hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from cartscore.jobs.deliveries import merge_delivery
from cartscore.jobs.ingest import backfill_snapshots
from cartscore.plans.orders import order_items_summary
from cartscore.plans.profiles import customer_profiles
from cartscore.schemas import LABEL_COL, MEASURES, CUSTOMER_KEY
from cartscore.sources import upsert_table
from cartscore.sources.profile_store import read_profiles
from tests.comparing import assert_same_rows, index_by_key, to_records
from tests.rows import write_data_dir


def make_monthly_order_tables(
    prices_by_customer: dict[str, list[float]], paid_by: str = "credit_card"
) -> dict[str, list[dict]]:
    """Build raw tables with one order per customer and price, placed monthly from January 2018."""
    tables = {
        "shop_customers": [],
        "shop_orders": [],
        "order_items": [],
        "order_payments": [],
    }
    for customer, prices in prices_by_customer.items():
        for month, price in enumerate(prices, 1):
            order = {
                "order_id": f"{customer}{month}",
                "customer_id": f"{customer}{month}",
            }
            purchased_at = f"2018-{month:02d}-01 00:00:00"
            tables["shop_customers"].append(order | {CUSTOMER_KEY: customer})
            tables["shop_orders"].append(
                order | {"order_purchase_timestamp": purchased_at}
            )
            tables["order_items"].append(order | {"price": price})
            tables["order_payments"].append(
                order | {"payment_type": paid_by, "payment_value": 1.0}
            )
    return tables


def test_label_compares_order_values_exactly(spark, tmp_path):
    prices = {
        "equal": [29.90, 89.70],
        "above": [29.90, 89.71],
        "once": [9.0],
        "free": [0.0, 0.0],
    }
    profiles = customer_profiles(
        spark, write_data_dir(tmp_path, **make_monthly_order_tables(prices))
    ).collect()
    assert [row[CUSTOMER_KEY] for row in profiles if row[LABEL_COL]] == ["above"]


def test_positive_label_requires_credit_card_payment(spark, tmp_path):
    tables = make_monthly_order_tables({"p": [10.0, 900.0]}, paid_by="CREDIT_CARD")
    assert (
        customer_profiles(spark, write_data_dir(tmp_path, **tables)).first()[LABEL_COL]
        == 0
    )


def test_profile_fills_missing_measures_with_zero_and_uses_first_known_region(
    spark, tmp_path
):
    zip_prefixes = {"a": 7, "b": 1, "c": 2}
    data_dir = write_data_dir(
        tmp_path,
        shop_orders=[
            {"order_id": key, "customer_id": key} for key in [*zip_prefixes, "stranger"]
        ],
        shop_customers=[
            {"customer_id": key, CUSTOMER_KEY: "p", "customer_zip_code_prefix": prefix}
            for key, prefix in zip_prefixes.items()
        ],
        geolocation=[
            {"geolocation_zip_code_prefix": 1, "geolocation_state": "RS"},
            {"geolocation_zip_code_prefix": 2, "geolocation_state": "AM"},
        ],
    )
    populated = {CUSTOMER_KEY: "p", "total_ordenes": 3, "region": "Sul", LABEL_COL: 0}
    defaults = dict.fromkeys(MEASURES, 0) | {
        "primera_compra": None,
        "ultima_compra": None,
    }
    assert to_records(customer_profiles(spark, data_dir)) == [defaults | populated]


@pytest.mark.parametrize("count", [63, 64, 65, 200, 600])
def test_counts_distinct_categories_per_order(spark, tmp_path, count):
    names = [f'"{number}" \\ é' for number in range(count)]
    data_dir = write_data_dir(
        tmp_path,
        order_items=[
            {"order_id": "o", "product_id": name}
            for name in [*names, *names, None, "?"]
        ],
        products=[
            {"product_id": name, "product_category_name": name} for name in names
        ],
        category_translation=[
            {"product_category_name": name, "product_category_name_english": name}
            for name in names[1:]
        ],
    )
    assert order_items_summary(spark, data_dir).first().categorias_distintas == count


def test_rerunning_cutoff_overwrites_only_its_snapshot(spark, tmp_path):
    february = date(2018, 2, 1)
    april = date(2018, 4, 1)
    output_path = str(tmp_path / "snapshots")
    before_dir = write_data_dir(
        tmp_path / "before",
        **make_monthly_order_tables({"p": [1.0, 2.0, 3.0], "gone": [1.0]}),
    )
    after_dir = write_data_dir(
        tmp_path / "after", **make_monthly_order_tables({"p": [10.0, 20.0, 30.0]})
    )
    backfill_snapshots(spark, before_dir, output_path, [february, april])
    snapshots_df = backfill_snapshots(spark, after_dir, output_path, [april])
    assert sorted(
        snapshots_df.select(
            "cutoff", CUSTOMER_KEY, "ticket_maximo", "antiguedad_dias"
        ).collect()
    ) == [
        (february, "gone", 1.0, 31),
        (february, "p", 1.0, 31),
        (april, "p", 30.0, 90),
    ]


def test_empty_result_overwrites_existing_snapshot(spark, empty_dir, tmp_path):
    february = date(2018, 2, 1)
    april = date(2018, 4, 1)
    output_path = str(tmp_path / "snapshots")
    before_dir = write_data_dir(tmp_path, **make_monthly_order_tables({"p": [1.0]}))
    backfill_snapshots(spark, before_dir, output_path, [february, april])
    snapshots_df = backfill_snapshots(spark, empty_dir, output_path, [february])
    assert [row.cutoff for row in snapshots_df.collect()] == [april]


@pytest.fixture
def deliveries(tmp_path: Path) -> tuple[str, str, str]:
    """Return directories for the base data, an incremental delivery, and the two combined."""
    tables = make_monthly_order_tables(
        {"quiet": [5.0], "buys": [5.0, 50.0], "reviews": [5.0], "new": [5.0]}
    )
    new_orders = [
        o for o in tables["shop_orders"] if o["order_id"] in ("buys2", "new1")
    ]
    base_orders = [order for order in tables["shop_orders"] if order not in new_orders]
    base_reviews = [
        {"order_id": key, "review_score": "5"} for key in ("reviews1", "new1", "quiet1")
    ]
    new_reviews = [
        {"order_id": key, "review_score": "1"}
        for key in ("reviews1", "new1", "buys1", None)
    ]
    return (
        write_data_dir(
            tmp_path / "known",
            **tables | {"shop_orders": base_orders},
            order_reviews=base_reviews,
        ),
        write_data_dir(
            tmp_path / "delivery", shop_orders=new_orders, order_reviews=new_reviews
        ),
        write_data_dir(
            tmp_path / "all", **tables, order_reviews=base_reviews + new_reviews
        ),
    )


def test_delivery_merge_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, deliveries
):
    base_dir, delivery_dir, combined_dir = deliveries
    store_dir = str(tmp_path / "store")
    commit = upsert_table.create_marker

    def commit_first_only(session, path: str) -> None:
        if Path(path).parent.exists():
            raise InterruptedError
        commit(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert_table, "create_marker", commit_first_only)
        merge_delivery(spark, base_dir, delivery_dir, store_dir, 1)
    assert_same_rows(
        read_profiles(spark, store_dir), customer_profiles(spark, base_dir)
    )

    merged = index_by_key(
        merge_delivery(spark, base_dir, delivery_dir, store_dir, 1), CUSTOMER_KEY
    )
    actions = {customer: row["merge_action"] for customer, row in merged.items()}
    assert actions == {
        "quiet": "kept",
        "buys": "updated",
        "reviews": "updated",
        "new": "inserted",
    }
    assert_same_rows(
        read_profiles(spark, store_dir), customer_profiles(spark, combined_dir)
    )
    assert (
        index_by_key(
            merge_delivery(spark, base_dir, delivery_dir, store_dir, 1), CUSTOMER_KEY
        )
        == merged
    )
