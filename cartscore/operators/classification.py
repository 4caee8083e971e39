"""Classification metrics for a `probability` column at a given threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cartscore.functions.columns import explode_rows, indicator, named
from cartscore.functions.numbers import safe_divide, softplus
from cartscore.functions.segments import THRESHOLD
from cartscore.operators.ranking import (
    compute_coarse_thresholds,
    label_count_aggregates,
)
from cartscore.operators.sampling import class_weight
from cartscore.schemas import LABEL_COL

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("No Propenso", "Propenso Crédito")

# The (actual, predicted) labels of each confusion matrix cell.
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predicted(threshold: Column | float = THRESHOLD) -> Column:
    """Return the predicted label: 1 if the probability is at or above the threshold."""
    return indicator(col("probability") >= threshold)


def count_outcomes(
    df: DataFrame, threshold: Column | float = THRESHOLD, *by: str
) -> DataFrame:
    """Count true and false positives and negatives per group as `tp`, `fp`, `fn` and `tn`."""
    counts = {
        name: f"count_if({LABEL_COL} = {actual} AND predicted = {prediction})"
        for name, (actual, prediction) in _OUTCOMES.items()
    }
    return (
        df.withColumn("predicted", predicted(threshold))
        .groupBy(*by)
        .agg(*named(**counts))
    )


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Unpivot the result of `count_outcomes` to one row per (actual, predicted) label pair."""
    return outcomes.select(
        explode_rows(
            {"actual": actual, "predicted": prediction, "profiles": col(name)}
            for name, (actual, prediction) in _OUTCOMES.items()
        )
    )


def class_report(outcomes: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    tp, fp, fn, tn = map(col, _OUTCOMES)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives

    def class_metrics(
        num_correct: Column, num_predicted: Column, support: Column
    ) -> dict[str, Column]:
        return {
            "precision": safe_divide(num_correct, num_predicted),
            "recall": safe_divide(num_correct, support),
            "f1": safe_divide(2 * num_correct, num_predicted + support),
        }

    neg = class_metrics(tn, tn + fn, negatives)
    pos = class_metrics(tp, tp + fp, positives)
    accuracy = dict.fromkeys(neg, safe_divide(tp + tn, total))
    macro = {name: (neg[name] + pos[name]) / 2 for name in neg}
    weighted = {
        name: safe_divide(neg[name] * negatives + pos[name] * positives, total)
        for name in neg
    }
    report_rows = [
        {"report_line": CLASS_NAMES[0], **neg, "support": negatives},
        {"report_line": CLASS_NAMES[1], **pos, "support": positives},
        {"report_line": "accuracy", **accuracy, "support": total},
        {"report_line": "macro avg", **macro, "support": total},
        {"report_line": "weighted avg", **weighted, "support": total},
    ]
    return outcomes.select(explode_rows(report_rows))


def compare_with_majority(outcomes: DataFrame) -> DataFrame:
    """Compare the model with a majority-class baseline, which predicts 0 on a tie."""
    tp, fp, fn, tn = map(col, _OUTCOMES)
    negatives, positives = tn + fp, tp + fn
    majority_label = indicator(positives > negatives)
    model = {"predictor": "model", "tp": tp, "fp": fp, "fn": fn, "tn": tn}
    baseline = {
        "predictor": "majority",
        "tp": majority_label * positives,
        "fp": majority_label * negatives,
        "fn": (1 - majority_label) * positives,
        "tn": (1 - majority_label) * negatives,
    }
    return outcomes.select(explode_rows([model, baseline])).select(
        "predictor",
        *named(
            accuracy=safe_divide(tp + tn, positives + negatives),
            recall=safe_divide(tp, positives),
            false_positive_rate=safe_divide(fp, negatives),
            missed=fn,
            false_alarms=fp,
        ),
    )


def threshold_sweep(df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent threshold from a 101-bin histogram."""
    # Round and compare with the threshold instead of flooring: 0.29 * 100 is just below 29.
    nearest_pct = "int(rint(probability * 100))"
    threshold_bin = (
        f"{nearest_pct} - if(probability < {nearest_pct} / 100, 1, 0) AS threshold_pct"
    )
    percents = df.sparkSession.range(101, numPartitions=1)
    all_thresholds = percents.selectExpr("int(id) AS threshold_pct")
    counts = (
        df.selectExpr(threshold_bin, LABEL_COL)
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*label_count_aggregates())
    )
    return compute_coarse_thresholds(counts, "threshold_pct").select(
        "threshold_pct",
        *named(
            tp="running_pos",
            fp="running_neg",
            fn="all_pos - running_pos",
            tn="all_neg - running_neg",
            precision=safe_divide("running_pos", expr("running_pos + running_neg")),
            recall=safe_divide("running_pos", "all_pos"),
            false_positive_rate=safe_divide("running_neg", "all_neg"),
        ),
    )


def log_loss() -> Column:
    """Return the per-row log loss, computed from `logit` so that it stays finite."""
    return softplus(expr(f"if({LABEL_COL} = 1, -logit, logit)"))


def mean_log_loss(df: DataFrame, pos_weight: int) -> DataFrame:
    """Compute the mean log loss, both unweighted and with positives weighted by `pos_weight`."""
    return df.withColumn("loss", log_loss()).agg(
        *named(
            profiles="count(*)",
            pos_weight=f"{pos_weight}L",
            log_loss="avg(loss)",
            weighted_loss=f"avg({class_weight(pos_weight)} * loss)",
        )
    )
