"""Ranking metrics for binary classification: AUROC and average precision.

Both are computed from *thresholds*: one row per distinct score, with the label counts at that score
and at or above it. Rows are aggregated by score first, so heavily tied scores don't cause skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, desc, explode, floor, lit

from cartscore.functions.columns import named
from cartscore.functions.segments import MAX_SCORE, THRESHOLD
from cartscore.operators.ordering import range_partition, with_running_totals
from cartscore.schemas import LABEL_COL

# Bins per unit of asinh(logit). Bin width is 0.00025 near 0 and grows with the logit's magnitude.
_BINS_PER_UNIT = 4096

# Concordant pairs for the positives at a threshold, doubled so that a tied pair counts as one.
_CONCORDANT_PAIRS_EXPR = (
    "CAST(pos AS DECIMAL(18)) * (2 * (all_neg - running_neg) + neg)"
)
_PRECISION_EXPR = "running_pos / (running_pos + running_neg)"


def label_count_aggregates() -> list[Column]:
    """Return the `pos` and `neg` aggregates, which count a group's positive and negative rows."""
    return named(pos=f"count_if({LABEL_COL} = 1)", neg=f"count_if({LABEL_COL} = 0)")


def compute_exact_thresholds(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative label counts per threshold for a score of any cardinality.

    Consecutive thresholds with no positives are merged into the lowest one. This doesn't affect
    the metrics and, when positives are rare, greatly reduces the number of rows to sum.
    """

    def merge_negative_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_positives = batch["pos"].to_numpy() > 0
        is_run_end = has_positives[:-1] | has_positives[1:]
        for group_keys in (batch[name].to_numpy(zero_copy_only=False) for name in by):
            is_run_end |= group_keys[:-1] != group_keys[1:]
        keep_mask = np.append(is_run_end, True)
        negatives = np.diff(np.cumsum(batch["neg"].to_numpy())[keep_mask], prepend=0)
        return (
            batch.filter(keep_mask)
            .drop_columns("neg")
            .append_column("neg", pa.array(negatives))
        )

    counts = df.groupBy(*by, score_col).agg(*label_count_aggregates())
    partitioned = range_partition(counts, *by, desc(score_col))
    return with_running_totals(
        partitioned, ["pos", "neg"], by, condense=merge_negative_runs
    )


def compute_coarse_thresholds(
    counts: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute thresholds from `label_count_aggregates`. Distinct scores must fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    running_window = (
        f"{partition_clause} ORDER BY {score_col} DESC ROWS UNBOUNDED PRECEDING"
    )
    return counts.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({running_window}) AS running_{name}"
            for name in ("pos", "neg")
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS all_{name}"
            for name in ("pos", "neg")
        ),
    )


def _auc_aggregates() -> list[Column]:
    # Decimal sums are order-independent, so equally good models get identical metrics.
    precision_sum = f"sum(CAST(pos * ({_PRECISION_EXPR}) AS DECIMAL(36, 18))) FILTER (WHERE pos > 0)"
    concordant_pairs = f"sum({_CONCORDANT_PAIRS_EXPR}) FILTER (WHERE pos > 0)"
    return named(
        profiles="coalesce(sum(pos + neg), 0)",
        positives="coalesce(sum(pos), 0)",
        auroc=f"try_divide(double({concordant_pairs}), 2D * sum(pos) * sum(neg))",
        auprc=f"try_divide(double({precision_sum}), sum(pos))",
    )


def compute_ranking_metrics(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `profiles` and `positives` counts and exact `auroc` and `auprc` per group.

    Ties count half in `auroc`, which is null unless both labels occur. `auprc` is non-interpolated
    average precision, with tied rows sharing a threshold; it is null if there are no positives.
    """
    return (
        compute_exact_thresholds(df, score_col, by).groupBy(*by).agg(*_auc_aggregates())
    )


def compute_binned_ranking_metrics(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate `compute_ranking_metrics` from a histogram of logits.

    Only the histogram is shuffled. The added `auroc_error` and `auprc_error` columns are guaranteed
    error bounds: they hold for any ordering of the rows within a bin.
    """
    bins = df.groupBy(*by, floor(asinh(score_col) * _BINS_PER_UNIT).alias("bin")).agg(
        *label_count_aggregates(), (F.min(score_col) < F.max(score_col)).alias("mixed")
    )
    best_precision = "running_pos / (running_pos + running_neg - neg)"
    worst_precision = "(running_pos - pos + 1) / (running_pos - pos + 1 + running_neg)"
    precision_range = f"{best_precision} - {worst_precision}"
    mixed_filter = "FILTER (WHERE mixed AND pos > 0)"
    error_bounds = named(
        auroc_error=f"try_divide(sum(double(pos) * neg) {mixed_filter}, 2D * sum(pos) * sum(neg))",
        auprc_error=f"try_divide(sum(pos * ({precision_range})) {mixed_filter}, sum(pos))",
    )
    return (
        compute_coarse_thresholds(bins, "bin", by)
        .groupBy(*by)
        .agg(*_auc_aggregates(), *error_bounds)
        .fillna(0, ["auroc_error", "auprc_error"])
    )


def compute_metrics_by_region(scored: DataFrame) -> DataFrame:
    """Compute the ranking metrics and `recall` of the published score for each region."""
    counts = scored.groupBy("region", "score_credito").agg(*label_count_aggregates())
    true_positives = f"sum(if(score_credito >= {THRESHOLD} * {MAX_SCORE}, pos, 0))"
    return (
        compute_coarse_thresholds(counts, "score_credito", ["region"])
        .groupBy("region")
        .agg(
            *_auc_aggregates(), *named(recall=f"try_divide({true_positives}, sum(pos))")
        )
    )


def find_recall_thresholds(scored: DataFrame, target_pcts: Sequence[int]) -> DataFrame:
    """Find the highest score threshold that meets each target recall, with its contact counts."""
    counts = scored.groupBy("score_credito").agg(*label_count_aggregates())
    return (
        compute_coarse_thresholds(counts, "score_credito")
        .withColumn("target_pct", explode(lit(list(target_pcts))))
        .filter("all_pos > 0 AND 100 * running_pos >= target_pct * all_pos")
        .groupBy("target_pct")
        .agg(
            *named(
                score_cut="max(score_credito)",
                contacted="min(running_pos + running_neg)",
                positives_found="min(running_pos)",
                false_positives="min(running_neg)",
                recall="min(running_pos / all_pos)",
            )
        )
    )
