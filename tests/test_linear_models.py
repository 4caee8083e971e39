"""Tests for the linear baselines: objective value compared with Spark ML, and holdout metrics."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from cartscore.jobs import baselines
from cartscore.plans import training
from cartscore.plans.features import REGION_CODES_SQL, TRAINING_TABLE_SQL
from cartscore.plans.inputs import create_feature_artefacts, store_path
from cartscore.plans.sampling import stratified_split
from cartscore.schemas import FEATURES, LABEL_COL, CUSTOMER_KEY
from cartscore.sources.artefacts import ArtefactStore
from tests.brute_force import auroc, average_precision
from tests.comparing import assert_same_rows, index_by_key, run_sql
from tests.rows import make_profile, write_data_dir


def test_logistic_objective_is_no_worse_than_spark_ml(spark, odd_dir):
    table = run_sql(TRAINING_TABLE_SQL, odd_dir)
    regions = sorted(run_sql(REGION_CODES_SQL, odd_dir)["region"].to_pylist())
    one_hot_regions = np.eye(len(regions))[table["region_encoded"].to_numpy()]
    inputs = np.column_stack(
        [*(table[name].to_numpy() for name in FEATURES), one_hot_regions]
    )
    labels = table[LABEL_COL].to_numpy()
    sample_weights = np.where(labels == 1, (labels == 0).sum() // labels.sum(), 1.0)

    def compute_objective(intercept: float, coefficients: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * labels) * (intercept + inputs @ coefficients))
        return (
            np.average(losses, weights=sample_weights)
            + 0.0005 * coefficients @ coefficients
        )

    terms = index_by_key(training.logistic_coefficients(spark, odd_dir), "term")
    feature_names = [*FEATURES, *(f"region={region}" for region in regions)]
    assert terms.keys() == {"intercept", *feature_names}
    coefficients = np.array([terms[name]["coefficient"] for name in feature_names])
    objective = compute_objective(terms["intercept"]["coefficient"], coefficients)
    assert [term["objective"] for term in terms.values()] == pytest.approx(
        [objective] * len(terms)
    )
    assert terms["ratio_flete_ticket"]["coefficient"] == 0

    rows = list(
        zip(map(Vectors.dense, inputs), labels.tolist(), sample_weights.tolist())
    )
    estimator = LogisticRegression(
        weightCol="w", regParam=0.001, standardization=False, maxIter=300
    )
    spark_model = estimator.fit(
        spark.createDataFrame(rows, ["features", "label", "w"]).coalesce(1)
    )
    assert objective <= compute_objective(
        spark_model.intercept, spark_model.coefficients.toArray()
    ) * (1 + 1e-6)


def test_holdout_scores_meet_auroc_and_recall_targets(spark, medium_dir):
    scores_df = training.logistic_holdout_scores(spark, medium_dir)
    assert_same_rows(
        scores_df.select(CUSTOMER_KEY, LABEL_COL, "subset"),
        stratified_split(spark, medium_dir),
    )
    rows = scores_df.collect()
    test_rows = [row for row in rows if row.subset == "test"]
    assert all(row.predicted == (row.probability >= 0.3) for row in rows)
    assert auroc([(row.probability, row[LABEL_COL]) for row in test_rows]) >= 0.97
    assert np.mean([row.predicted for row in test_rows if row[LABEL_COL]]) >= 0.9


def test_every_imbalance_strategy_improves_recall(spark, medium_dir):
    rows = training.imbalance_strategy_comparison(spark, medium_dir).collect()
    metrics = {(row.strategy, row.threshold_pct): row for row in rows}
    assert len(rows) == 8
    assert len({(row.tp + row.fn, row.test_rows) for row in rows}) == 1
    for strategy in ("weights", "resample", "both"):
        at_30 = metrics[strategy, 30]
        at_50 = metrics[strategy, 50]
        assert at_30.tp >= 0.9 * (at_30.tp + at_30.fn) > metrics["none", 30].tp
        assert at_30.fp <= 0.25 * (at_30.fp + at_30.tn)
        assert at_30.tp >= at_50.tp and at_30.fp >= at_50.fp


def test_grid_search_logs_all_candidates_and_saves_best_model(spark, small_dir):
    store_dir = store_path(small_dir)
    artefact_dir = create_feature_artefacts(spark, small_dir)
    artefacts = ArtefactStore(spark, artefact_dir)
    candidates = sorted(
        baselines.select_penalty(spark, store_dir, artefact_dir).collect()
    )
    [best] = [row for row in candidates if row.selected]
    assert [row.penalty for row in candidates] == [0.05, 0.005, 0.0005, 0.00005]
    assert best == max(candidates, key=lambda row: row.auprc)
    assert best.auroc >= 0.9
    assert artefacts.run_log.read("candidates").count() == 4

    saved_model = artefacts.load_linear_model()
    refit_scores_df = baselines.score_with_baseline(
        spark, store_dir, artefact_dir, best.penalty
    )
    test_rows = (
        refit_scores_df.filter("subset = 'test'")
        .select("probability", LABEL_COL)
        .collect()
    )
    assert saved_model.terms() == pytest.approx(artefacts.load_linear_model().terms())
    assert (best.auroc, best.auprc) == pytest.approx(
        (auroc(test_rows), average_precision(test_rows))
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_data_yields_constant_predictions(spark, tmp_path, label):
    rows = [
        make_profile(f"p{n}", total_ordenes=n, propenso_credito=label)
        for n in range(10)
    ]
    data_dir = write_data_dir(tmp_path, stored_profiles=rows)
    scores = training.logistic_holdout_scores(spark, data_dir).collect()
    assert [(row.probability, row.predicted) for row in scores] == [(label, label)] * 10
    assert training.logistic_coefficients(spark, data_dir).isEmpty()
    candidates = training.model_grid_selection(spark, data_dir).collect()
    assert [row[2:] for row in candidates] == [(None, None, False)] * 4


def test_imbalance_comparison_lists_all_strategies_for_empty_store(spark, empty_dir):
    rows = training.imbalance_strategy_comparison(spark, empty_dir).collect()
    assert [row.test_rows for row in rows] == [0] * 8
