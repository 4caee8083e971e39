"""Tests that compare approximate query results with exact values."""

import pytest

from cartscore.plans.evaluation import BEST_CHECKPOINT_SQL, ranking_metrics_approx
from cartscore.plans.features import IS_SCORABLE_SQL, median_ticket_approx
from cartscore.plans.quality import distinct_keys_approx
from tests.comparing import index_by_key, to_records, run_sql
from tests.rows import generate_dirty_tables, write_data_dir


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sources = {
        "people": "customer_unique_id AS k FROM shop_customers",
        "orders": "order_id AS k FROM shop_orders",
        "products_sold": "product_id AS k FROM order_items",
        "orders_reviewed": "order_id AS k FROM order_reviews",
        "zip_prefixes": "geolocation_zip_code_prefix AS k FROM geolocation",
    }
    estimates = index_by_key(distinct_keys_approx(spark, data_dir), "entity")
    assert estimates.keys() == sources.keys()
    for entity, source in sources.items():
        keys = run_sql(f"SELECT {source} WHERE k IS NOT NULL", data_dir)[
            "k"
        ].to_pylist()
        assert estimates[entity]["rows_with_key"] == len(keys)
        assert estimates[entity]["distinct_estimate"] == pytest.approx(
            len(set(keys)), rel=0.05
        )


def test_approx_median_ticket_is_within_rank_tolerance(spark, data_dir):
    profiles = run_sql("FROM stored_profiles", data_dir)
    tickets = profiles["ticket_promedio_historico"].drop_null().to_pylist()
    count, median, flagged_count = median_ticket_approx(spark, data_dir).first()
    assert count == len(tickets)
    assert (median is None) == (count == 0)
    assert sum(ticket < median for ticket in tickets) <= 0.501 * count
    assert sum(ticket > median for ticket in tickets) <= 0.501 * count
    assert flagged_count == sum(
        max_ticket > median
        for max_ticket in profiles["ticket_maximo"].drop_null().to_pylist()
    )


def assert_close_to_exact_quality(spark, data_dir: str) -> None:
    estimates = index_by_key(ranking_metrics_approx(spark, data_dir), "epoch_no")
    labels = run_sql(f"FROM stored_profiles WHERE {IS_SCORABLE_SQL}", data_dir)[
        "propenso_credito"
    ]
    exact_metrics = to_records(run_sql(BEST_CHECKPOINT_SQL, data_dir))
    assert len(estimates) == len(exact_metrics)
    for exact in exact_metrics:
        estimate = estimates[exact["epoch_no"]]
        assert (estimate["profiles"], estimate["positives"]) == (
            len(labels),
            sum(labels.to_pylist()),
        )
        assert estimate["auroc"] == pytest.approx(exact["auroc"], abs=0.005)
        assert estimate["auprc"] == pytest.approx(exact["auprc"], abs=0.02)


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir):
    assert_close_to_exact_quality(spark, data_dir)


def test_logits_closer_than_histogram_resolution_are_ranked_exactly(
    spark, checkpoint_rows, tmp_path
):
    scaled_checkpoints = [
        row | {"output_weight": [weight / 2**24 for weight in row["output_weight"]]}
        for row in checkpoint_rows[:2]
    ]
    data_dir = write_data_dir(
        tmp_path, model_checkpoints=scaled_checkpoints, **generate_dirty_tables()
    )
    assert_close_to_exact_quality(spark, data_dir)
