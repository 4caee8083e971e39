"""Batch scoring of the profile store and logged requests with the active checkpoint."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from cartscore.functions.columns import named
from cartscore.functions.segments import SEGMENTS
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators import scoring
from cartscore.operators.requests import build_responses, rejected, validate_requests
from cartscore.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA, SCORE_SCHEMA
from cartscore.session import cached, run_in_parallel
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import overwrite_json, replace_table

log = logging.getLogger(__name__)


def score_store(
    spark: SparkSession, store: str, model: str, output: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write profile scores to `<output>/scores` and unscorable profiles to `<output>/rejects`.

    `keep` lists extra columns for the scores table, such as features or the raw `probability`.
    """
    profiles_df = read_profiles(spark, store)
    observation = Observation()

    def write_scores() -> DataFrame:
        scored_df = scoring.score_complete_profiles(
            profiles_df, load_active_checkpoint(spark, model)
        )
        segment_counts = named(
            **{name: f"count_if(segmento = '{name}')" for name in SEGMENTS}
        )
        observed_df = scored_df.selectExpr(*SCORE_SCHEMA.names, *keep).observe(
            observation, *segment_counts
        )
        return replace_table(observed_df, f"{output}/scores")

    scores_df, _ = run_in_parallel(
        spark, [write_scores, lambda: quarantine_profiles(profiles_df, output)]
    )
    log.info(
        "Wrote the scores to %s/scores; their segments: %s", output, observation.get
    )
    return scores_df


def quarantine_profiles(profiles_df: DataFrame, output: str) -> DataFrame:
    """Write unscorable profiles to `rejects` with all columns and their missing feature names."""
    return replace_table(
        scoring.get_unscorable_profiles(profiles_df), f"{output}/rejects"
    )


def score_trial(
    spark: SparkSession, store: str, model: str, limit: int = 200
) -> DataFrame:
    """Score the first profiles in the store as a smoke test for a model."""
    trial_df = scoring.take_trial_batch(read_profiles(spark, store), limit)
    return scoring.select_published_columns(
        scoring.score_complete_profiles(trial_df, load_active_checkpoint(spark, model))
    )


def answer_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Write a JSON response per valid request to `responses`; send invalid ones to `quarantine`."""
    validated_df = validate_requests(
        spark.read.schema(REQUEST_SCHEMA).parquet(requests)
    )
    responses_path = f"{output}/responses"
    write_responses(
        validated_df,
        load_active_checkpoint(spark, model),
        responses_path,
        f"{output}/quarantine",
    )
    return read_responses(spark, responses_path)


def write_responses(
    validated_df: DataFrame,
    checkpoint: Checkpoint,
    responses_path: str,
    quarantine_path: str,
) -> None:
    """Overwrite the responses and quarantine outputs, caching so each body is parsed once."""
    with cached(validated_df):
        overwrite_json(build_responses(validated_df, checkpoint), responses_path)
        replace_table(rejected(validated_df), quarantine_path)


def read_responses(spark: SparkSession, responses_path: str) -> DataFrame:
    """Read responses from a directory of JSON Lines files."""
    return spark.read.json(responses_path, RESPONSE_SCHEMA, mode="FAILFAST").selectExpr(
        *RESPONSE_SCHEMA.names
    )
