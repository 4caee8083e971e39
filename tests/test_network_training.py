"""Tests for network training: gradients, holdout metrics, run logging and resuming runs."""

from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest

from cartscore.jobs.scoring import score_store
from cartscore.jobs.training import train_network
from cartscore.models.blocks import in_blocks
from cartscore.models.feature_space import FeatureSpace
from cartscore.models.replica import Replica
from cartscore.models.training import Trainer, TrainingSettings, initialise_network
from cartscore.operators.features import build_training_features
from cartscore.operators.sampling import count_labels
from cartscore.plans import training
from cartscore.plans.inputs import create_feature_artefacts, store_path, stored_profiles
from cartscore.plans.sampling import stratified_split
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.run_log import RunLog
from tests.brute_force import auroc, average_precision
from tests.comparing import assert_same_rows, index_by_key
from tests.rows import make_profile, write_data_dir

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=4)


def test_gradients_match_finite_differences():
    settings = TrainingSettings(widths=(6, 5, 4))
    space = FeatureSpace(["a", "b", "c"], [0.0] * 3, [1.0] * 3, ["north", "south"])
    network = initialise_network(space, settings)
    rng = np.random.default_rng(0)
    weights = network.flat() + rng.normal(0, 0.3, network.flat().size)
    batch = np.hstack([rng.normal(size=(24, 3)), rng.integers(0, 2, (24, 2))])
    replica = Replica(
        network, weights, 0, 0.001, 0, 24, settings.dropout, 7, (1, 1), [0]
    )

    def compute_loss(params: np.ndarray, gradient: np.ndarray) -> float:
        dropout_rng = np.random.default_rng(1)
        return replica.backpropagate(
            network.over(params), network.over(gradient), batch, dropout_rng
        )

    gradient = np.zeros_like(weights)
    unused = np.zeros_like(weights)
    compute_loss(weights.copy(), gradient)
    deltas = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + d, unused) - compute_loss(weights - d, unused)) / 2e-6
        for d in deltas
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_learning_rate_halves_after_four_epoch_loss_plateau():
    rate_after = TrainingSettings().rate_after
    assert rate_after([3, 2, 2, 2, 2]) == rate_after([3, 4, 4, 4, 1, 4, 4]) == 0.001
    assert rate_after([3, 2, 2, 2, 2, 2]) == rate_after([1] * 8) == 0.0005
    assert rate_after([1] * 9) == 0.00025


def test_tree_aggregation_sums_all_partitions(spark):
    df = (
        spark.range(0, 100, numPartitions=11)
        .filter("id > 20")
        .selectExpr("id", "1 AS one")
    )
    with in_blocks(df, fan_in=2) as blocks:
        total = blocks.add_up(
            lambda _, matrices: (matrix.sum(axis=0) for matrix in matrices)
        )
    assert total.tolist() == [sum(range(21, 100)), 79]


def test_holdout_predictions_meet_metric_targets(spark, medium_dir):
    scores_df = training.network_holdout_scores(spark, medium_dir)
    assert_same_rows(
        scores_df.select(CUSTOMER_KEY, LABEL_COL, "subset"),
        stratified_split(spark, medium_dir),
    )
    rows = scores_df.collect()
    test_rows = [row for row in rows if row.subset == "test"]
    assert {row[3:] for row in rows if row.subset == "train"} == {(None, None)}
    assert all(row.predicted == (row.probability >= 0.3) for row in test_rows)
    assert auroc([(row.probability, row[LABEL_COL]) for row in test_rows]) >= 0.97
    assert np.mean([row.predicted for row in test_rows if row[LABEL_COL] == 1]) >= 0.9
    assert np.mean([row.predicted for row in test_rows if row[LABEL_COL] == 0]) <= 0.25


def test_multi_shard_auprc_is_comparable_to_single_shard(spark, medium_dir):
    store_dir = store_path(medium_dir)
    artefact_dir = create_feature_artefacts(spark, medium_dir)
    train_size = 0.8 * stored_profiles(spark, medium_dir).count()
    auprc_scores = []
    for settings in (TrainingSettings(), TrainingSettings(shards=1)):
        run = train_network(spark, store_dir, artefact_dir, settings)
        epochs_df = run.artefacts.run_log.read("epochs", run.run_id)
        auprc, steps = epochs_df.selectExpr("max(auprc)", "max(steps)").first()
        assert steps == pytest.approx(20 * train_size / 512, rel=0.05)
        auprc_scores.append(auprc)
    assert auprc_scores[0] >= max(0.9, auprc_scores[1] - 0.05)


@pytest.mark.parametrize("rows", [1, 100, 385, 1000])
def test_per_shard_batch_size_is_maintained_across_blocks(rows):
    replica = Replica(None, None, 0, 0.001, 0, 512, (), 1, (1, 300), [0], shards=4)
    blocks = [np.ones((1, 3)), *np.array_split(np.zeros((rows, 3)), 7)]
    batch_sizes = [
        len(batch) for batch in replica.batches(blocks, np.random.default_rng(rows))
    ]
    assert set(batch_sizes[:-2]) == {128} and all(
        64 <= size <= 128 for size in batch_sizes[-2:]
    )
    assert sum(batch_sizes) == pytest.approx(300 + rows, rel=0.2)


def test_resumed_run_matches_uninterrupted_run(spark, small_dir):
    uninterrupted = sorted(training.train_network_job(spark, small_dir).collect())
    resumed_df = training.resume_network_training(spark, small_dir).orderBy("epoch_no")
    assert resumed_df.drop("attempt").collect() == uninterrupted
    assert [row.attempt for row in resumed_df.collect()] == [1] * 10 + [2] * 10
    assert [row.epoch_no for row in uninterrupted] == list(range(20))
    assert uninterrupted[-1].loss < uninterrupted[10].loss < uninterrupted[0].loss
    prior_best_auprcs = accumulate((row.auprc for row in uninterrupted), max, initial=0)
    assert all(
        row.saved == (row.auprc > best)
        for row, best in zip(uninterrupted, prior_best_auprcs)
    )
    assert [row for row in uninterrupted if row.saved][-1].auroc >= 0.9


def test_run_writes_log_reports_and_usable_model(spark, odd_dir, tmp_path):
    store_dir = store_path(odd_dir)
    run = train_network(
        spark,
        store_dir,
        create_feature_artefacts(spark, odd_dir),
        SHORT_TRAINING_SETTINGS,
    )
    epochs = sorted(run.epochs().collect())
    log = run.artefacts.run_log
    best = max(epochs, key=lambda row: row.auprc)
    outcome = log.read("outcomes", run.run_id).first()
    assert (outcome.best_epoch, outcome.best_auprc) == (best.epoch_no, best.auprc)
    assert load_active_checkpoint(spark, run.artefacts.model).epoch_no == best.epoch_no
    assert load_active_checkpoint(spark, outcome.final_model).epoch_no == 3
    assert log.read("params", run.run_id).count() == 11

    test_rows = run.holdout().select("probability", LABEL_COL).collect()
    assert epochs[-1].auroc == pytest.approx(auroc(test_rows))
    assert epochs[-1].auprc == pytest.approx(average_precision(test_rows))
    confusion_matrix = spark.read.parquet(run.path("confusion_matrix")).collect()
    assert sum(row.profiles for row in confusion_matrix) == len(test_rows) == 60
    assert spark.read.parquet(run.path("class_report")).count() == 5
    assert (
        not score_store(spark, store_dir, run.artefacts.model, str(tmp_path))
        .dropna()
        .isEmpty()
    )


def test_resume_rejects_changed_settings(spark, odd_dir):
    store_dir = store_path(odd_dir)
    artefact_dir = create_feature_artefacts(spark, odd_dir)
    run = train_network(
        spark, store_dir, artefact_dir, SHORT_TRAINING_SETTINGS, stop_after=1
    )
    with pytest.raises(ValueError, match="began with other"):
        train_network(
            spark,
            store_dir,
            artefact_dir,
            replace(SHORT_TRAINING_SETTINGS, seed=1),
            run.run_id,
        )


def test_holdout_rows_do_not_leak_into_weights(spark, tmp_path):
    rows = [
        make_profile(f"p{n}", total_ordenes=n % 7, propenso_credito=int(n < 2))
        for n in range(900)
    ]
    original_dir = write_data_dir(tmp_path / "original", stored_profiles=rows)
    holdout = index_by_key(
        stratified_split(spark, original_dir).filter("subset = 'test'"), CUSTOMER_KEY
    )
    altered_rows = [
        row | {"total_ordenes": 99} if row[CUSTOMER_KEY] in holdout else row
        for row in rows
    ]
    altered_dir = write_data_dir(
        tmp_path / "altered", stored_profiles=altered_rows[::-1]
    )
    artefact_dir = create_feature_artefacts(spark, original_dir)
    settings = TrainingSettings(epochs=2)
    runs = [
        train_network(spark, store_path(d), artefact_dir, settings)
        for d in (original_dir, altered_dir)
    ]
    first, second = (
        load_active_checkpoint(spark, run.path("final_model")).network for run in runs
    )
    assert np.array_equal(first.flat(), second.flat())


def test_shard_cache_eviction_does_not_change_training_state(
    spark, odd_dir, checkpoint
):
    features_df = build_training_features(stored_profiles(spark, odd_dir), median=80.0)
    trainer = Trainer(
        checkpoint.space,
        SHORT_TRAINING_SETTINGS,
        count_labels(features_df),
        pos_weight=2,
    )
    expected_states = list(
        trainer.epochs(features_df, trainer.initial_state(), until=3)
    )
    for state in trainer.epochs(features_df, trainer.initial_state(), until=3):
        assert state == expected_states.pop(0)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)


def test_training_on_empty_store_yields_null_metrics(spark, empty_dir):
    artefact_dir = create_feature_artefacts(spark, empty_dir)
    settings = TrainingSettings(epochs=1)
    run = train_network(spark, store_path(empty_dir), artefact_dir, settings)
    assert run.epochs().collect() == [(0, 1, None, None, None, False)]


def test_similar_regions_learn_similar_embeddings(spark, tmp_path):
    region_has_positives = {"a": True, "b": False, "c": False, "d": True}
    rows = [
        make_profile(
            f"{region}{n}",
            region=region,
            propenso_credito=int(has_positives and n % 2 == 0),
        )
        for region, has_positives in region_has_positives.items()
        for n in range(400)
    ]
    data_dir = write_data_dir(tmp_path, stored_profiles=rows)
    embeddings = training.learned_region_embeddings(spark, data_dir).collect()
    assert {row.region + row.nearest_region for row in embeddings} == {
        "ad",
        "da",
        "bc",
        "cb",
    }
    assert all(len(row.embedding) == 4 and row.profiles == 400 for row in embeddings)


def test_run_log_retains_previous_runs(spark, tmp_path):
    regions = ["Sul", "sul", None, "Desconocido", *["Sul"] * 7]
    rows = [
        make_profile(f"p{n}", region=r, propenso_credito=int(n < 2))
        for n, r in enumerate(regions)
    ]
    data_dir = write_data_dir(tmp_path, stored_profiles=rows)
    artefact_dir = str(tmp_path / "artefacts")
    first, second = (
        training.training_run_log(spark, data_dir, artefact_dir).collect()
        for _ in range(2)
    )
    assert {row.param: row.param_value for row in second} == {
        "arquitectura": "Embedding + Dense 128-64-32",
        "epochs": "20",
        "batch_size": "512",
        "learning_rate": "0.001",
        "embedding_dim": "4",
        "dropout": "0.4/0.3/0.2",
        "num_features": "17",
        "pos_weight": "4",
        "num_regiones": "3",
        "test_size": "3",
        "train_size": "8",
    }
    assert len({row.run_id for row in first + second}) == 2
    assert set(ArtefactStore(spark, artefact_dir).run_log.read("params").collect()) == {
        *first,
        *second,
    }


def test_run_log_ignores_uncommitted_files_from_failed_append(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.append_params("run", {"attempt": 1})
    [part_file] = tmp_path.glob("params/*/part-*")
    uncommitted_dir = (
        part_file.parent / "_temporary" / "0" / "task_201810010000_0001_m_000000"
    )
    uncommitted_dir.mkdir(parents=True)
    part_file.rename(uncommitted_dir / part_file.name)
    assert not log.has("params", "run")
    log.append_params("run", {"attempt": 2})
    assert log.read("params").collect() == [("run", "attempt", "2")]
