"""Compare every query expressible in SQL with DuckDB on sample, edge-case and empty tables."""

import pytest

from cartscore.plans import (
    campaigns,
    cleaning,
    evaluation,
    exports,
    features,
    orders,
    profiles,
    quality,
    requests,
    sampling,
    scoring,
    streams,
)
from cartscore.session import configured
from tests.comparing import assert_matches_sql

STATEMENTS = {
    exports.ingest_profiles_job: exports.INGESTED_PROFILES_SQL,
    exports.ingest_run_report: exports.INGEST_REPORT_SQL,
    exports.load_source_files: exports.MISSING_VALUES_SQL,
    exports.reviews_csv_to_table: exports.CONVERTED_REVIEWS_SQL,
    exports.profile_csv_fallback: exports.PROFILE_BACKUP_SQL,
    cleaning.clean_orders: cleaning.CLEAN_ORDERS_SQL,
    cleaning.clean_reviews: cleaning.CLEAN_REVIEWS_SQL,
    cleaning.clean_payments: cleaning.CLEAN_PAYMENTS_SQL,
    cleaning.state_regions: cleaning.STATE_REGIONS_SQL,
    cleaning.geo_by_zip: cleaning.GEO_BY_ZIP_SQL,
    cleaning.product_categories: cleaning.PRODUCT_CATEGORIES_SQL,
    quality.data_quality_report: quality.DATA_QUALITY_SQL,
    quality.key_integrity_report: quality.KEY_INTEGRITY_SQL,
    quality.repeated_rows_report: quality.DUPLICATE_ROWS_SQL,
    orders.order_items_summary: orders.ORDER_ITEMS_SUMMARY_SQL,
    orders.order_payments_summary: orders.ORDER_PAYMENTS_SUMMARY_SQL,
    orders.order_reviews_summary: orders.ORDER_REVIEWS_SUMMARY_SQL,
    orders.orders_enriched: orders.ORDERS_ENRICHED_SQL,
    profiles.customer_history: profiles.CUSTOMER_HISTORY_SQL,
    profiles.customer_profiles: profiles.CUSTOMER_PROFILES_SQL,
    profiles.profile_snapshots: profiles.PROFILE_SNAPSHOTS_SQL,
    profiles.incremental_profile_merge: profiles.MERGED_PROFILES_SQL,
    profiles.label_distribution: profiles.LABEL_DISTRIBUTION_SQL,
    profiles.customer_freight_ratio: profiles.FREIGHT_RATIO_SQL,
    profiles.region_behaviour: profiles.REGION_BEHAVIOUR_SQL,
    features.training_features: features.TRAINING_FEATURES_SQL,
    features.freight_training_features: features.FREIGHT_FEATURES_SQL,
    features.scaler_params: features.SCALER_SQL,
    features.region_encoder: features.REGION_CODES_SQL,
    features.prepare_features_job: features.TRAINING_TABLE_SQL,
    features.serving_features: features.SERVING_FEATURES_SQL,
    features.scaled_serving_inputs: features.SCALED_SERVING_INPUTS_SQL,
    sampling.class_imbalance: sampling.CLASS_IMBALANCE_SQL,
    sampling.class_weights: sampling.CLASS_WEIGHTS_SQL,
    scoring.network_forward: scoring.NETWORK_OUTPUTS_SQL,
    scoring.score_batch_job: scoring.BATCH_SCORES_SQL,
    scoring.score_rejects: scoring.SCORE_REJECTS_SQL,
    scoring.score_sparse_profiles: scoring.SPARSE_SCORES_SQL,
    scoring.score_limited_batch: scoring.TRIAL_SCORES_SQL,
    scoring.train_serve_skew: scoring.TRAIN_SERVE_SKEW_SQL,
    requests.validate_requests: requests.VALIDATION_RESULTS_SQL,
    requests.request_defaults: requests.REQUEST_PROFILES_SQL,
    requests.score_requests_job: requests.RESPONSES_SQL,
    requests.drift_monitoring_job: requests.WEEKLY_DRIFT_SQL,
    evaluation.model_auroc: evaluation.AUROC_SQL,
    evaluation.model_average_precision: evaluation.AVERAGE_PRECISION_SQL,
    evaluation.metrics_by_region: evaluation.METRICS_BY_REGION_SQL,
    evaluation.best_checkpoint: evaluation.BEST_CHECKPOINT_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.confusion_matrix_counts: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.class_metrics_report: evaluation.CLASS_REPORT_SQL,
    evaluation.baseline_comparison: evaluation.BASELINE_COMPARISON_SQL,
    evaluation.weighted_log_loss: evaluation.WEIGHTED_LOG_LOSS_SQL,
    evaluation.score_cut_for_recall: evaluation.SCORE_CUTS_SQL,
    evaluation.release_checks_job: evaluation.RELEASE_CHECKS_SQL,
    campaigns.campaign_report_job: campaigns.CAMPAIGN_REPORT_SQL,
    campaigns.trial_campaign_report: campaigns.TRIAL_REPORTS_SQL,
    campaigns.campaign_backtest_job: campaigns.CAMPAIGN_BACKTEST_SQL,
    campaigns.segment_distribution: campaigns.SEGMENT_DISTRIBUTION_SQL,
    campaigns.segments_by_region: campaigns.SEGMENTS_BY_REGION_SQL,
    campaigns.score_bands: campaigns.SCORE_BANDS_SQL,
    campaigns.top_candidates: campaigns.TOP_CANDIDATES_SQL,
    campaigns.campaign_contact_lists: campaigns.CONTACT_LISTS_SQL,
    campaigns.campaign_gains: campaigns.CAMPAIGN_GAINS_SQL,
    campaigns.segment_threshold_scenarios: campaigns.THRESHOLD_SCENARIOS_SQL,
    campaigns.segment_migration: campaigns.SEGMENT_MIGRATION_SQL,
    streams.stream_clean_orders: cleaning.CLEAN_ORDERS_SQL,
    streams.stream_order_payments: orders.ORDER_PAYMENTS_SUMMARY_SQL,
    streams.stream_customer_profiles: profiles.CUSTOMER_PROFILES_SQL,
    streams.shared_profile_store_job: streams.STORE_STAGES_SQL,
    streams.stream_score_requests: requests.RESPONSES_SQL,
    streams.stream_daily_campaign: streams.DAILY_CAMPAIGN_SQL,
    streams.stream_latest_scores: streams.LATEST_SCORES_SQL,
}

# Force large-table execution paths on small inputs. In this time zone, DST skips midnight on 2017-10-15.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

parametrize_queries = pytest.mark.parametrize("query", STATEMENTS)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), STATEMENTS[query], small_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, odd_dir, query):
    with configured(spark, STRESS_CONF):
        assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)
