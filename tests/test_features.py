"""Tests for feature preparation and its saved artefacts."""

import numpy as np
import pytest

from cartscore.jobs.baselines import fit_coefficients
from cartscore.jobs.training import train_network
from cartscore.models.training import TrainingSettings
from cartscore.operators import features
from cartscore.plans.features import prepare_features_job
from cartscore.plans.inputs import create_feature_artefacts, store_path, stored_profiles
from cartscore.schemas import FEATURES, LABEL_COL
from cartscore.sources import artefacts
from cartscore.sources.checkpoints import load_active_checkpoint
from tests.comparing import assert_same_rows, index_by_key
from tests.rows import make_profile, write_data_dir


def test_constant_feature_mean_is_exact_across_partitions(spark):
    constants = {name: 0.1 * 7.3**power for power, name in enumerate(FEATURES[1:])}
    features_df = spark.range(0, 5003, numPartitions=11).selectExpr(
        f"1e9 + id / 1000 AS {FEATURES[0]}",
        *(f"{v!r}D AS {k}" for k, v in constants.items()),
    )
    scaler = index_by_key(features.fit_scaler(features_df), "feature")
    assert scaler.pop(FEATURES[0])["scale"] == pytest.approx(
        np.arange(5003).std() / 1000, rel=1e-5
    )
    assert {name: stats["mean"] for name, stats in scaler.items()} == constants
    assert {stats["scale"] for stats in scaler.values()} == {1}


def test_saved_artefacts_reproduce_training_table(spark, odd_dir):
    fitted = artefacts.ArtefactStore(
        spark, create_feature_artefacts(spark, odd_dir)
    ).load_features()
    features_df = features.build_training_features(
        stored_profiles(spark, odd_dir), fitted.median_ticket
    )
    assert fitted.space.feature_names == list(FEATURES)
    assert_same_rows(
        features.build_model_inputs(features_df, fitted.space),
        prepare_features_job(spark, odd_dir).drop(LABEL_COL),
    )


def test_near_constant_feature_is_scaled(spark):
    features_df = spark.range(2).selectExpr(
        *(f"1e15 + 8 * id AS {name}" for name in FEATURES)
    )
    assert {
        (row.mean, row.scale) for row in features.fit_scaler(features_df).collect()
    } == {(1e15 + 4, 4)}


def test_region_cardinality_is_limited_only_by_model_size(spark, tmp_path):
    rows = [
        make_profile(f"p{n}", region=f"r{n}", propenso_credito=int(n < 99))
        for n in range(10_001)
    ]
    data_dir = write_data_dir(tmp_path, stored_profiles=rows)
    artefact_dir = create_feature_artefacts(spark, data_dir)
    store_dir = store_path(data_dir)
    run = train_network(spark, store_dir, artefact_dir, TrainingSettings(epochs=1))
    assert (
        len(load_active_checkpoint(spark, run.artefacts.model).network.region_embedding)
        == 10_001
    )
    assert (
        fit_coefficients(spark, store_dir, artefact_dir).count()
        == 1 + len(FEATURES) + 10_001
    )
    with pytest.raises(ValueError, match="too many to send"):
        run.artefacts.load_features(most_bytes=100_000)
