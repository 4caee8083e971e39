"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs.features import prepare_features
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators.scoring import score_complete_profiles
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.folders import scratch_folder
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import table_path


def store_path(data_dir: str) -> str:
    """Return the path to the profile store."""
    return table_path(data_dir, "stored_profiles")


def model_path(data_dir: str) -> str:
    """Return the path to the model checkpoint table."""
    return table_path(data_dir, "model_checkpoints")


def stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the profile store."""
    return read_profiles(spark, store_path(data_dir))


def get_active_checkpoint(spark: SparkSession, data_dir: str) -> Checkpoint:
    """Load the active model checkpoint."""
    return load_active_checkpoint(spark, model_path(data_dir))


def score_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete profiles with the active checkpoint, retaining all profile columns."""
    return score_complete_profiles(
        stored_profiles(spark, data_dir), get_active_checkpoint(spark, data_dir)
    )


def create_feature_artefacts(spark: SparkSession, data_dir: str) -> str:
    """Write the profile store's scaler and region codes to a new directory and return its path."""
    artefacts_dir = scratch_folder(spark, "artefacts")
    prepare_features(spark, store_path(data_dir), artefacts_dir)
    return artefacts_dir
