"""Compute probabilities, scores and segments from profiles. Scoring itself never shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartscore.functions.columns import named
from cartscore.functions.numbers import sigmoid
from cartscore.functions.segments import credit_score, assign_segment, segment_reason
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators.features import with_serving_features
from cartscore.operators.ordering import range_partition, with_running_totals
from cartscore.schemas import LABEL_COL, MEASURES, CUSTOMER_KEY, SCORE_SCHEMA
from cartscore.session import create_small_df

# Maximum number of profiles that can be requested for a trial batch.
MAX_TRIAL_BATCH_SIZE = 500


def is_scorable() -> Column:
    """Return a condition that is true when all twelve measures are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))


def get_unscorable_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles with any null measure, adding `missing_measures` and `missing_count`."""
    missing_names = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in MEASURES
    )
    return (
        profiles.filter(~is_scorable())
        .selectExpr("*", f"array_compact(array({missing_names})) AS missing_measures")
        .withColumn("missing_count", F.size("missing_measures"))
    )


def build_scorable_features(profiles: DataFrame) -> DataFrame:
    """Filter to profiles with no null measures and add their derived features."""
    return with_serving_features(profiles.filter(is_scorable()))


def with_scores(profiles: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Add the unrounded `logit` and `probability`, and the published score columns, to every row.

    Null measures use the scorer's defaults, and `region` is replaced by the value used for scoring.
    """
    probability = col("probability")
    return (
        with_serving_features(profiles)
        .withColumns(
            {"logit": checkpoint.logit(), "region": checkpoint.space.known_region()}
        )
        .withColumn("probability", sigmoid(col("logit")))
        .withColumns(
            {
                "probabilidad": expr("floor(probability * 10000 + 0.5D) / 10000"),
                "score_credito": credit_score(probability),
                "segmento": assign_segment(probability),
            }
        )
        .withColumn("motivo", segment_reason(col("segmento")))
    )


def score_complete_profiles(profiles: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Score the profiles with no null measures; `get_unscorable_profiles` returns the rest."""
    return with_scores(profiles.filter(is_scorable()), checkpoint)


def select_published_columns(scored: DataFrame) -> DataFrame:
    """Select the nine columns of the published score schema."""
    return scored.select(*SCORE_SCHEMA.names)


def take_trial_batch(profiles: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` profiles by customer key for a model trial; 0 returns them all."""
    _validate_trial_size(limit, least=0)
    return profiles.orderBy(CUSTOMER_KEY).limit(limit) if limit else profiles


def assign_trial_batches(profiles: DataFrame, batch_size: int) -> DataFrame:
    """Split all profiles into trial batches in customer key order, adding a 1-based `batch_no`."""
    _validate_trial_size(batch_size, least=1)
    ranked = with_running_totals(range_partition(profiles, CUSTOMER_KEY))
    return ranked.selectExpr(
        *profiles.columns, f"(running_rows - 1) DIV {batch_size} + 1 AS batch_no"
    )


def _validate_trial_size(size: int, least: int) -> None:
    if not least <= size <= MAX_TRIAL_BATCH_SIZE:
        raise ValueError(
            f"A trial batch takes up to {MAX_TRIAL_BATCH_SIZE} profiles, not {size}."
        )


def score_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], checkpoint: Checkpoint
) -> DataFrame:
    """Score a small number of profiles given as dictionaries. All fields are optional."""
    measure_fields = ", ".join(f"{name} double" for name in MEASURES[1:])
    schema = (
        f"{CUSTOMER_KEY} string, total_ordenes bigint, {measure_fields}, region string"
    )
    profiles = create_small_df(spark, records, schema).fillna("N/A", CUSTOMER_KEY)
    return select_published_columns(with_scores(profiles, checkpoint))


def compute_logits_by_epoch(
    features: DataFrame, checkpoints: Sequence[Checkpoint]
) -> DataFrame:
    """Return the label, `epoch_no` and `logit` for each row and checkpoint, using a single scan."""
    logits = {
        str(checkpoint.epoch_no): checkpoint.logit() for checkpoint in checkpoints
    }
    return (
        features.select(LABEL_COL, *named(**logits))
        .unpivot(LABEL_COL, list(logits), "epoch_no", "logit")
        .withColumn("epoch_no", expr("bigint(epoch_no)"))
    )
