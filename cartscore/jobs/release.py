"""Pre-release jobs that compare saved checkpoints and validate the store, model and scores."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, isnull

from cartscore.functions.segments import MAX_SCORE, SEGMENTS
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators import scoring
from cartscore.operators.quality import count_violations
from cartscore.operators.ranking import (
    compute_binned_ranking_metrics,
    compute_ranking_metrics,
)
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from cartscore.session import create_small_df
from cartscore.sources.checkpoints import (
    iter_checkpoint_batches,
    collect_latest_records,
    read_checkpoint_table,
)
from cartscore.sources.profile_store import read_profiles, get_stored_columns
from cartscore.sources.tables import replace_table

REQUIRED_COLUMNS = (CUSTOMER_KEY, "total_ordenes", LABEL_COL, "region")

# Required model components, mapped to the checkpoint columns that store them.
MODEL_COMPONENTS = {
    "scaler": ("feature_names", "scaler_mean", "scaler_scale"),
    "region names": ("region_names",),
    "network": ("region_embedding", "hidden_layers", "output_weight", "output_bias"),
}

# Maximum approximation error before falling back to the exact metric.
AUROC_TOLERANCE = 0.005
AUPRC_TOLERANCE = 0.02

_MetricsFn = Callable[[DataFrame, Sequence[Checkpoint]], list[Row]]


def select_best_checkpoint(
    spark: SparkSession, store: str, model: str, output: str
) -> DataFrame:
    """Evaluate every checkpoint and write the best by average precision (earliest on a tie)."""
    results, best_epoch, best_auprc = (
        _evaluate_checkpoints(spark, store, model, _compute_exact_metrics),
        None,
        0.0,
    )
    for result in results:
        result["improved"] = (result.get("auprc") or 0) > best_auprc
        if result["improved"]:
            best_epoch, best_auprc = result["epoch_no"], result["auprc"]
    if best_epoch is not None:
        replace_table(
            read_checkpoint_table(spark, model).filter(f"epoch_no = {best_epoch}"),
            output,
        )
    return create_small_df(
        spark,
        (result | {"is_best": result["epoch_no"] == best_epoch} for result in results),
        "epoch_no bigint, auprc double, auroc double, improved boolean, is_best boolean",
    )


def monitor_checkpoints(spark: SparkSession, store: str, model: str) -> DataFrame:
    """Estimate every checkpoint's ranking metrics from a histogram, without sorting the scores."""
    return create_small_df(
        spark,
        _evaluate_checkpoints(spark, store, model, _compute_approx_metrics),
        "epoch_no bigint, profiles bigint, positives bigint, auroc double, auprc double",
    )


def _evaluate_checkpoints(
    spark: SparkSession, store: str, model: str, metrics_fn: _MetricsFn
) -> list[dict[str, Any]]:
    """Return metrics per checkpoint, oldest first. Each batch of checkpoints shares one scan."""
    features = scoring.build_scorable_features(read_profiles(spark, store))
    results = []
    for batch in iter_checkpoint_batches(spark, model):
        metrics_by_epoch = {
            row.epoch_no: row.asDict() for row in metrics_fn(features, batch)
        }
        for checkpoint in batch:
            empty_metrics = {
                "epoch_no": checkpoint.epoch_no,
                "profiles": 0,
                "positives": 0,
            }
            results.append(metrics_by_epoch.get(checkpoint.epoch_no, empty_metrics))
    return results[::-1]


def _compute_exact_metrics(
    features: DataFrame, checkpoints: Sequence[Checkpoint]
) -> list[Row]:
    logits_df = scoring.compute_logits_by_epoch(features, checkpoints)
    return compute_ranking_metrics(logits_df, "logit", ["epoch_no"]).collect()


def _compute_approx_metrics(
    features: DataFrame, checkpoints: Sequence[Checkpoint]
) -> list[Row]:
    logits_df = scoring.compute_logits_by_epoch(features, checkpoints)
    within_tolerance = (
        f"auroc_error <= {AUROC_TOLERANCE} AND auprc_error <= {AUPRC_TOLERANCE}"
    )
    estimates = (
        compute_binned_ranking_metrics(logits_df, "logit", ["epoch_no"])
        .filter(within_tolerance)
        .collect()
    )
    estimated_epochs = {row.epoch_no for row in estimates}
    remaining = [
        checkpoint
        for checkpoint in checkpoints
        if checkpoint.epoch_no not in estimated_epochs
    ]
    return estimates + (
        _compute_exact_metrics(features, remaining) if remaining else []
    )


def check_release(
    spark: SparkSession, store: str, model: str, output: str
) -> DataFrame:
    """Validate the profile store, the active model and its scores, and write the report.

    A failed check doesn't stop the others. If the model is incomplete, the score checks run on an
    empty DataFrame.
    """
    profiles_df = read_profiles(spark, store)
    [record] = collect_latest_records(read_checkpoint_table(spark, model), 1) or [{}]
    missing_columns = set(REQUIRED_COLUMNS) - set(get_stored_columns(spark, store))
    missing_components = _find_missing_components(record)
    is_unknown_region = _is_null_or_not_in("region", record.get("region_names") or [])
    schema_checks = [
        _make_check_result(
            "required_columns", len(REQUIRED_COLUMNS), len(missing_columns)
        ),
        _make_check_result(
            "model_complete", len(MODEL_COMPONENTS), len(missing_components)
        ),
    ]
    scores_df = (
        create_small_df(spark, [], "score_credito int, segmento string, region string")
        if missing_components
        else scoring.score_complete_profiles(
            profiles_df, Checkpoint.from_record(record)
        )
    )
    profile_checks_df = count_violations(
        profiles_df,
        id_present=isnull(CUSTOMER_KEY),
        label_domain=_is_null_or_not_in(LABEL_COL, (0, 1)),
        measures_present=~scoring.is_scorable(),
        profile_region=is_unknown_region,
    )
    score_checks_df = count_violations(
        scores_df,
        score_range=expr(f"(score_credito BETWEEN 0 AND {MAX_SCORE}) IS NOT TRUE"),
        segment_domain=_is_null_or_not_in("segmento", SEGMENTS),
        score_region=is_unknown_region,
    )
    checks_df = create_small_df(spark, schema_checks, profile_checks_df.schema).union(
        profile_checks_df
    )
    report_df = checks_df.union(score_checks_df).toDF("check_name", "checked", "failed")
    return replace_table(report_df.selectExpr("*", "failed = 0 AS passed"), output)


def all_passed(report_df: DataFrame) -> bool:
    """Return whether every check in a `check_release` report passed."""
    return report_df.filter("NOT passed").isEmpty()


def _find_missing_components(record: Mapping[str, Any]) -> list[str]:
    return [
        component
        for component, columns in MODEL_COMPONENTS.items()
        if any(record.get(column) in (None, []) for column in columns)
    ]


def _make_check_result(
    check_name: str, num_checked: int, num_failed: int
) -> dict[str, Any]:
    return {
        "check_name": check_name,
        "total_rows": num_checked,
        "affected_rows": num_failed,
    }


def _is_null_or_not_in(column: str, allowed_values: Sequence[Any]) -> Column:
    return isnull(column) | ~col(column).isin(list(allowed_values))
