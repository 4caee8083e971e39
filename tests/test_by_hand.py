"""Test reports, features, metrics and campaigns on synthetic rows against hand-computed results."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cartscore.models.checkpoint import Checkpoint
from cartscore.models.feature_space import FeatureSpace
from cartscore.models.network import Network
from cartscore.plans import (
    campaigns,
    evaluation,
    features,
    profiles,
    quality,
    requests,
    scoring,
)
from cartscore.schemas import DERIVED_FEATURES, FEATURES, CUSTOMER_KEY
from tests.rows import make_profile, make_request, write_data_dir

# Customer key -> (probability under the linear checkpoint in `store_dir`, label, profile overrides).
PEOPLE = {
    "a": (
        0.9005,
        1,
        {"cuotas_maximas_historico": 10.0, "ticket_promedio_historico": 200.0},
    ),
    "b": (0.4505, 0, {"ticket_promedio_historico": 100.0}),
    "c": (0.2505, 1, {"total_ordenes": 3, "region": None}),
    "d": (0.1005, 0, {"uso_credito_historico": 0.0}),
    "e": (0.1005, 0, {}),
}


def make_linear_checkpoint(**weights: float) -> dict:
    """Build a checkpoint with no hidden layers whose logit is a weighted sum of the given features."""
    feature_space = FeatureSpace(
        list(FEATURES), [0.0] * 17, [1.0] * 17, ["Desconocido", "Sul"]
    )
    output_weights = np.array([*(weights.get(name, 0.0) for name in FEATURES), 0.0])
    return Checkpoint(
        0, feature_space, Network(np.zeros((2, 1)), [], output_weights, np.array(0.0))
    ).to_record()


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    actual = sorted(df.collect())
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert tuple(row) == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory) -> str:
    profile_rows = [
        make_profile(
            key,
            dias_entrega_promedio=math.log(p / (1 - p)),
            propenso_credito=label,
            **overrides
        )
        for key, (p, label, overrides) in PEOPLE.items()
    ]
    request_rows = [
        make_request(
            1, {CUSTOMER_KEY: "x", "total_ordenes": 2}, datetime(2018, 10, 7, 23, 59)
        ),
        make_request(2, {CUSTOMER_KEY: "y"}, datetime(2018, 10, 1)),
        make_request(3, "broken", datetime(2018, 10, 8)),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("store"),
        stored_profiles=profile_rows,
        score_requests=request_rows + request_rows[:1],
        model_checkpoints=[make_linear_checkpoint(dias_entrega_promedio=1.0)],
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    def make_order(
        order_id: str, customer_id: str | None, purchased_at: str, **timestamps: str
    ) -> dict:
        return {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_purchase_timestamp": purchased_at,
            **timestamps,
        }

    before_purchase = "2018-03-31 23:00:00"
    location = {"geolocation_zip_code_prefix": 1, "geolocation_state": "SP"}
    item = {"order_id": "o2", "product_id": "gone", "price": 45.0, "freight_value": 6.0}
    return write_data_dir(
        tmp_path_factory.mktemp("shop"),
        shop_customers=[
            {"customer_id": "c", CUSTOMER_KEY: "p", "customer_zip_code_prefix": 1}
        ],
        shop_orders=[
            make_order(
                "o1",
                "c",
                "2017-12-05 00:00:00",
                order_approved_at="2017-12-05 00:00:00",
            ),
            make_order(
                "o2",
                "c",
                "2018-04-01 00:00:00",
                order_delivered_customer_date=before_purchase,
            ),
            make_order("o3", None, "yesterday"),
            make_order("o4", "stranger", "2018-01-01 00:00:00"),
        ],
        order_items=[
            {"order_id": "o1", "price": 10.0, "freight_value": 8.0},
            item,
            item,
        ],
        order_payments=[
            {"order_id": "o2", "payment_type": "credit_card", "payment_value": 90.0},
            {"order_id": "o2", "payment_installments": 0, "payment_value": -5.0},
        ],
        order_reviews=[
            {"review_id": "r", "review_score": score} for score in ("10", "good")
        ],
        geolocation=[location, location, location, {"geolocation_state": "sp"}],
        products=[{"product_id": "x"}],
        model_checkpoints=[make_linear_checkpoint()],
    )


def test_data_quality_report(spark, shop_dir):
    assert_rows(
        quality.data_quality_report(spark, shop_dir),
        ("approval_missing", 4, 3, 0.75),
        ("category_unknown", 1, 1, 1),
        ("comment_missing", 2, 2, 1),
        ("delivery_missing", 4, 3, 0.75),
        ("delivery_negative", 4, 1, 0.25),
        ("installments_low", 2, 1, 0.5),
        ("payment_reversal", 2, 1, 0.5),
        ("score_out_of_range", 2, 1, 0.5),
        ("score_unreadable", 2, 1, 0.5),
        ("state_unknown", 4, 1, 0.25),
        ("time_unreadable", 4, 1, 0.25),
    )


def test_key_integrity_report(spark, shop_dir):
    report = {
        row[:2]: row[2:]
        for row in quality.key_integrity_report(spark, shop_dir).collect()
    }
    assert report["shop_orders", "shop_customers"] == (4, 1, 1, 1)
    assert report["shop_orders", "order_items"] == (4, 0, 2, 2)
    assert report["order_items", "products"] == (3, 1, 2, 1)
    assert report["shop_customers", "geolocation"] == (1, 0, 0, 0)


def test_repeated_rows_report(spark, shop_dir):
    report = {
        row[0]: row[1:]
        for row in quality.repeated_rows_report(spark, shop_dir).collect()
    }
    assert report["geolocation"] == (4, 2, 2, 1, 3)
    assert report["order_items"] == (3, 2, 1, 2, 2)
    assert report["order_reviews"] == (2, 2, 0, 1, 2)


def test_freight_ratio_and_derived_features(spark, shop_dir):
    assert_rows(profiles.customer_freight_ratio(spark, shop_dir), ("p", 10, 50, 0.2))
    derived_df = features.freight_training_features(spark, shop_dir).select(
        *DERIVED_FEATURES
    )
    assert_rows(derived_df, (0.2, 2 / 10, 0.3 + 0.3 * 2 / 10, 1, 1))


def test_backtest(spark, shop_dir):
    backtest_df = campaigns.campaign_backtest_job(spark, shop_dir)
    assert backtest_df.count() == 15
    assert sorted(backtest_df.filter("customers > 0").collect()) == [
        (date(2018, 1, 1), "CANDIDATO", 1, 0, 0, 0, 1, 0, 0),
        (date(2018, 4, 1), "CANDIDATO", 1, 1, 1, 90, 1, 1, 1),
        (date(2018, 7, 1), "CANDIDATO", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_region_behaviour(spark, store_dir):
    assert_rows(
        profiles.region_behaviour(spark, store_dir).drop("mean_delivery_days"),
        ("Desconocido", 1, 1, 1, 80, 80, 1),
        ("Sul", 4, 1, 0.25, 115, 90, 0.75),
    )


def test_training_and_serving_features_and_skew(spark, tmp_path):
    rows = [
        make_profile(
            "a", ticket_promedio_historico=10.0, ticket_maximo=20.0, total_ordenes=4
        ),
        make_profile("b", antiguedad_dias=5, retrasos_promedio=6.0),
        make_profile(
            "c",
            ticket_promedio_historico=500.0,
            ticket_maximo=500.0,
            antiguedad_dias=60,
        ),
    ]
    checkpoint = make_linear_checkpoint(alto_valor=-2.0)
    data_dir = write_data_dir(
        tmp_path, stored_profiles=rows, model_checkpoints=[checkpoint]
    )
    shared_features = [
        ("a", 0, 0.6, 2.48, 1),
        ("b", 0, 1, 2.35, 0),
        ("c", 0, 0.5, 2.45, 0),
    ]
    for query, high_value_flags in [
        (features.training_features, "001"),
        (features.serving_features, "100"),
    ]:
        expected = (
            (*row, int(flag)) for row, flag in zip(shared_features, high_value_flags)
        )
        assert_rows(
            query(spark, data_dir).select(CUSTOMER_KEY, *DERIVED_FEATURES), *expected
        )
    shift = 0.5 - 1 / (1 + math.exp(2))
    skew_df = scoring.train_serve_skew(spark, data_dir)
    assert_rows(
        skew_df,
        (0, 0, 1, 0, 0),
        (0, 1, 1, 1, shift),
        (1, 0, 1, 1, shift),
        (1, 1, 0, 0, 0),
    )


def test_class_metrics_and_baseline(spark, store_dir):
    assert_rows(
        evaluation.class_metrics_report(spark, store_dir),
        ("No Propenso", 2 / 3, 2 / 3, 2 / 3, 3),
        ("Propenso Crédito", 0.5, 0.5, 0.5, 2),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        ("weighted avg", 0.6, 0.6, 0.6, 5),
    )
    comparison_df = evaluation.baseline_comparison(spark, store_dir)
    assert_rows(
        comparison_df, ("majority", 0.6, 0, 0, 2, 0), ("model", 0.6, 0.5, 1 / 3, 1, 1)
    )


def test_weighted_log_loss(spark, tmp_path):
    rows = [make_profile(str(n), propenso_credito=int(n == 0)) for n in range(4)]
    checkpoint = make_linear_checkpoint(total_ordenes=-math.log(3))
    data_dir = write_data_dir(
        tmp_path, stored_profiles=rows, model_checkpoints=[checkpoint]
    )
    positive_loss = math.log(4)
    negative_loss = 3 * math.log(4 / 3)
    expected = (
        4,
        3,
        (positive_loss + negative_loss) / 4,
        (3 * positive_loss + negative_loss) / 4,
    )
    assert_rows(evaluation.weighted_log_loss(spark, data_dir), expected)


def test_threshold_sweep_and_recall_cutoffs(spark, store_dir):
    assert_rows(
        evaluation.threshold_sweep(spark, store_dir).filter(
            "threshold_pct IN (0, 25, 26, 100)"
        ),
        (0, 2, 3, 0, 0, 0.4, 1, 1),
        (25, 2, 1, 0, 2, 2 / 3, 1, 1 / 3),
        (26, 1, 1, 1, 2, 0.5, 0.5, 1 / 3),
        (100, 0, 0, 2, 3, 0, 0, 0),
    )
    for target_recall, *cutoff_metrics in evaluation.score_cut_for_recall(
        spark, store_dir
    ).collect():
        assert cutoff_metrics == (
            [900, 1, 1, 0, 0.5] if target_recall <= 50 else [250, 3, 2, 1, 1]
        )


def test_campaign_gains_and_score_bands(spark, store_dir):
    assert_rows(
        campaigns.campaign_gains(spark, store_dir),
        (20, 1, 1, 900, 1, 1, 0.5, 2.5),
        (40, 1, 0, 450, 2, 1, 0.5, 1.25),
        (60, 1, 1, 250, 3, 2, 1, 5 / 3),
        (80, 1, 0, 100, 4, 2, 1, 1.25),
        (100, 1, 0, 100, 5, 2, 1, 1),
    )
    assert_rows(
        campaigns.score_bands(spark, store_dir).filter(
            "customers > 0 OR band_start = 0"
        ),
        (0, 0, 0, 0, None, None),
        (100, 2, 0, 0, 0.1005, 0),
        (200, 1, 0, 1, 0.2505, 1),
        (400, 1, 1, 0, 0.4505, 0),
        (900, 1, 1, 1, 0.9005, 1),
    )


def test_segment_threshold_scenarios(spark, store_dir):
    scenarios_df = campaigns.segment_threshold_scenarios(spark, store_dir)
    assert_rows(
        scenarios_df.filter("customers > 0 AND threshold_pct IN (20, 50)"),
        (20, "CANDIDATO", 2, 1),
        (20, "NO_CANDIDATO", 2, 0),
        (20, "PREMIUM", 1, 0),
        (50, "NO_CANDIDATO", 3, 1),
        (50, "POTENCIAL", 1, 0),
        (50, "PREMIUM", 1, 0),
    )


def test_segment_migration(spark, tmp_path):
    rows = [
        make_profile("a"),
        make_profile("b", total_ordenes=2),
        make_profile("c", total_ordenes=0),
    ]
    checkpoints = [
        make_linear_checkpoint(),
        make_linear_checkpoint(total_ordenes=-1.0) | {"epoch_no": 1},
    ]
    data_dir = write_data_dir(
        tmp_path, stored_profiles=rows, model_checkpoints=checkpoints
    )
    assert_rows(
        campaigns.segment_migration(spark, data_dir),
        ("CANDIDATO", "CANDIDATO", 1, 0, 0),
        ("CANDIDATO", "NO_CANDIDATO", 2, (268 + 119) / 2 - 500, 500 - 119),
    )


def test_trial_reports(spark, store_dir):
    top_customers = [("a", 900, "PREMIUM"), ("b", 450, "CANDIDATO")]
    assert sorted(campaigns.trial_campaign_report(spark, store_dir, 3).collect()) == [
        (
            1,
            3,
            3,
            [("CANDIDATO", 1), ("POTENCIAL", 1), ("PREMIUM", 1)],
            2,
            0.6667,
            top_customers,
        ),
        (2, 2, 2, [("NO_CANDIDATO", 2)], 0, 0, []),
    ]
    [full_report] = campaigns.trial_campaign_report(spark, store_dir, 0).collect()
    assert (*full_report[:3], *full_report[4:]) == (1, 5, 5, 2, 0.4, top_customers)
    with pytest.raises(ValueError, match="up to 500"):
        campaigns.trial_campaign_report(spark, store_dir, 501)


def test_drift(spark, store_dir):
    report = {
        row.variable: row
        for row in requests.drift_monitoring_job(spark, store_dir).collect()
    }
    assert {(row.week_start, row.requests) for row in report.values()} == {
        (date(2018, 10, 1), 2)
    }
    orders_psi = -0.3 * math.log(0.5 / 0.8) + 0.3 * math.log(0.5 / 0.2)
    region_psi = 0.8 * math.log(1 / 0.2) - 0.7999 * math.log(0.0001 / 0.8)
    assert (report["total_ordenes"].psi, report["region"].psi) == pytest.approx(
        (orders_psi, region_psi)
    )
    assert (report["region"].drifted, report["reviews_negativas"][3:]) == (
        True,
        (0, False),
    )
    assert len(report) == 14
