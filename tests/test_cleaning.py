"""Boundary tests for the cleaning rules, using synthetic dirty data."""

from datetime import datetime

from cartscore.operators import cleaning
from cartscore.session import configured
from tests.comparing import assert_same_rows, index_by_key
from tests.rows import frame


def test_parses_only_valid_timestamps_in_export_format(spark):
    valid_timestamps = {
        "2018-02-28 23:59:59": datetime(2018, 2, 28, 23, 59, 59),
        "2016-02-29 00:00:00": datetime(2016, 2, 29),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    invalid_timestamps = [
        "2018-02-29 10:00:00",
        "2018-13-01 10:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "2018-01-01",
        "2018-1-1 10:00:00",
        "2018-01-01T10:00:00",
        "2018-01-01 10:00:00.5",
        "2018-01-01 10:00:00\n",
        " 2018-01-01 10:00:00",
        "２０１８-01-01 10:00:00",
        "now",
        "",
    ]
    rows = [
        {"order_id": t, "order_purchase_timestamp": t}
        for t in [*valid_timestamps, *invalid_timestamps]
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        cleaned = index_by_key(
            cleaning.clean_orders(frame(spark, "shop_orders", rows)), "order_id"
        )
    for text, order in cleaned.items():
        assert (
            order["order_purchase_timestamp"]
            == order["order_approved_at"]
            == valid_timestamps.get(text)
        )


def test_day_counts_round_elapsed_time_down(spark):
    delivery_days_and_days_late = {
        "2018-01-10 11:00:00": (None, 0),
        "2018-01-10 12:00:00": (0, 0),
        "2018-01-11 11:59:59": (0, 0),
        "2018-01-11 12:00:00": (1, 0),
        "2018-01-13 23:59:59": (3, 1),
        "lost": (None, None),
    }
    base_order = {
        "order_purchase_timestamp": "2018-01-10 12:00:00",
        "order_estimated_delivery_date": "2018-01-12 00:00:00",
    }
    rows = [
        base_order
        | {"order_id": delivered_at, "order_delivered_customer_date": delivered_at}
        for delivered_at in delivery_days_and_days_late
    ]
    cleaned = cleaning.clean_orders(frame(spark, "shop_orders", rows)).collect()
    actual = {row.order_id: (row.dias_entrega, row.dias_retraso) for row in cleaned}
    assert actual == delivery_days_and_days_late


def test_review_scores_are_clamped_or_imputed(spark):
    expected_scores = {
        "0": 1,
        "-3": 1,
        "2": 2,
        "2.5": 2.5,
        " 4 ": 4,
        "+.5e1": 5,
        "10": 5,
        "1e999": 5,
    }
    expected_scores |= dict.fromkeys(
        [None, "", "n/a", "NaN", "Infinity", "4,5", "1d", "0x1", "\t1", "١"], 3
    )
    rows = [{"review_id": text, "review_score": text} for text in expected_scores]
    cleaned_df = cleaning.clean_reviews(frame(spark, "order_reviews", rows))
    for text, review in index_by_key(cleaned_df, "review_id").items():
        assert review["review_score"] == expected_scores[text]
        assert review["review_negativa"] == (expected_scores[text] <= 2)
        assert review["review_comment_title"] == review["review_comment_message"] == ""
    assert_same_rows(cleaning.clean_reviews(cleaned_df), cleaned_df)


def test_drops_payment_reversals_and_clamps_installments(spark):
    payments = [(10.0, 0), (0.0, None), (10.0, 3), (-10.0, 3), (None, 3)]
    rows = [
        {"payment_value": value, "payment_installments": installments}
        for value, installments in payments
    ]
    cleaned_df = cleaning.clean_payments(frame(spark, "order_payments", rows))
    actual = [
        (row.payment_value, row.payment_installments) for row in cleaned_df.collect()
    ]
    assert actual == [(10.0, 1), (0.0, None), (10.0, 3)]
    assert_same_rows(cleaning.clean_payments(cleaned_df), cleaned_df)


def test_zip_prefix_in_multiple_regions_uses_first_alphabetically(spark):
    points = [
        (1, "RS", 2.0),
        (1, "BA", None),
        (2, "sp", None),
        (2, "SP", None),
        (None, "SP", 1.0),
    ]
    columns = ("geolocation_zip_code_prefix", "geolocation_state", "geolocation_lat")
    geolocation_df = frame(
        spark, "geolocation", [dict(zip(columns, point)) for point in points]
    )
    assert sorted(
        map(tuple, cleaning.locate_zip_prefixes(geolocation_df).collect())
    ) == [
        (1, 2.0, None, "Nordeste"),
        (2, None, None, "Desconocido"),
    ]
