"""Evaluation metrics and release checks for saved models on the labelled profiles."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs import release
from cartscore.operators import classification, ranking
from cartscore.operators.sampling import count_labels
from cartscore.plans.features import (
    ACTIVE_CHECKPOINT_SQL,
    IS_SCORABLE_SQL,
    SCORABLE_INPUTS_SQL,
)
from cartscore.plans.inputs import (
    model_path,
    score_stored_profiles,
    store_path,
    stored_profiles,
)
from cartscore.plans.sampling import CLASS_IMBALANCE_SQL
from cartscore.plans.scoring import SCORED_PROFILES_SQL, scores_sql
from cartscore.sources.folders import scratch_folder

RECALL_TARGET_PCTS = (80, 90, 95, 99, 100)


def _ranking_metrics_sql(scored_sql: str, score: str, by: str) -> str:
    """Build a DuckDB query for AUROC (rank-sum formula), average precision and recall per group."""
    desc_window = f"PARTITION BY {by} ORDER BY {score} DESC"
    return f"""
    SELECT {by}, count(*) AS profiles, sum(label)::BIGINT AS positives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2)
            / nullif(positives * (profiles - positives), 0) AS auroc,
        avg(precision_here) FILTER (label = 1) AS auprc,
        avg((score_credito >= 300)::INT) FILTER (label = 1) AS recall
    FROM (
        SELECT {by}, score_credito, propenso_credito AS label,
            avg(propenso_credito) OVER ({desc_window}) AS precision_here,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM ({scored_sql}) WINDOW rising AS (PARTITION BY {by} ORDER BY {score})
    ) GROUP BY {by}"""


_ACTIVE_MODEL_RANKING_SQL = f"""
FROM ({ACTIVE_CHECKPOINT_SQL})
LEFT JOIN ({_ranking_metrics_sql(SCORED_PROFILES_SQL, "logit", "epoch_no")}) USING (epoch_no)
"""


def model_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's exact area under the ROC curve (AUROC)."""
    metrics_df = ranking.compute_ranking_metrics(
        score_stored_profiles(spark, data_dir), "logit"
    )
    return metrics_df.selectExpr(
        "positives", "profiles - positives AS negatives", "auroc"
    )


AUROC_SQL = f"""
SELECT coalesce(positives, 0) AS positives, coalesce(profiles - positives, 0) AS negatives, auroc
{_ACTIVE_MODEL_RANKING_SQL}
"""


def model_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's exact average precision and its lift over a random ranking."""
    metrics_df = ranking.compute_ranking_metrics(
        score_stored_profiles(spark, data_dir), "logit"
    )
    rates_df = metrics_df.selectExpr(
        "auprc", "try_divide(positives, profiles) AS positive_rate"
    )
    return rates_df.selectExpr("*", "try_divide(auprc, positive_rate) AS lift")


AVERAGE_PRECISION_SQL = f"""
SELECT auprc, positives / profiles AS positive_rate, auprc / positive_rate AS lift
{_ACTIVE_MODEL_RANKING_SQL}
"""


def metrics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC, average precision and recall of the published score by region."""
    return ranking.compute_metrics_by_region(score_stored_profiles(spark, data_dir))


METRICS_BY_REGION_SQL = _ranking_metrics_sql(
    SCORED_PROFILES_SQL, "score_credito", "region"
)


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact metrics for every checkpoint and save the best to a separate model directory."""
    output_dir = scratch_folder(spark, "best-model")
    return release.select_best_checkpoint(
        spark, store_path(data_dir), model_path(data_dir), output_dir
    )


_SCORES_BY_EPOCH_SQL = scores_sql(SCORABLE_INPUTS_SQL, "FROM model_checkpoints")

BEST_CHECKPOINT_SQL = f"""
SELECT *, (epoch_no = max(epoch_no) FILTER (improved) OVER ()) IS TRUE AS is_best FROM (
    SELECT epoch_no, auprc, auroc,
        (auprc > coalesce(max(auprc) OVER earlier, 0)) IS TRUE AS improved
    FROM model_checkpoints
    LEFT JOIN ({_ranking_metrics_sql(_SCORES_BY_EPOCH_SQL, "logit", "epoch_no")}) USING (epoch_no)
    WINDOW earlier AS (ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each checkpoint's AUROC to within 0.005 and average precision to within 0.02."""
    return release.monitor_checkpoints(
        spark, store_path(data_dir), model_path(data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and rates at every threshold from 0 to 100 percent."""
    return classification.threshold_sweep(score_stored_profiles(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH scored AS MATERIALIZED ({SCORED_PROFILES_SQL}), counts AS (
    SELECT threshold_pct::INT AS threshold_pct,
        count(*) FILTER (propenso_credito = 1) AS tp, count(*) FILTER (propenso_credito = 0) AS fp,
        (SELECT count(*) FROM scored WHERE propenso_credito = 1) - tp AS fn,
        (SELECT count(*) FROM scored WHERE propenso_credito = 0) - fp AS tn
    FROM range(101) t(threshold_pct) LEFT JOIN scored ON probability >= threshold_pct / 100
    GROUP BY 1
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    fp / greatest(fp + tn, 1) AS false_positive_rate
FROM counts
"""

_CONFUSION_COUNTS_CTE_SQL = f"""
WITH outcomes AS MATERIALIZED (
    SELECT tp, fp, fn, tn FROM ({THRESHOLD_SWEEP_SQL}) WHERE threshold_pct = 30
)"""


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.count_outcomes(score_stored_profiles(spark, data_dir))


def confusion_matrix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix at the business threshold."""
    return classification.confusion_matrix(_compute_confusion_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""{_CONFUSION_COUNTS_CTE_SQL}
SELECT unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS profiles
FROM outcomes
"""


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return classification.class_report(_compute_confusion_counts(spark, data_dir))


CLASS_REPORT_SQL = f"""{_CONFUSION_COUNTS_CTE_SQL}, classes AS (
    SELECT name, hits / greatest(claimed, 1) AS p, hits / greatest(n, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f, n, hits
    FROM (
        SELECT unnest(['No Propenso', 'Propenso Crédito']) AS name, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS claimed, unnest([tn + fp, tp + fn]) AS n
        FROM outcomes
    )
)
SELECT name AS report_line, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'accuracy', sum(hits) / greatest(sum(n), 1) AS a, a, a, sum(n)::BIGINT FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(n * COLUMNS('^[prf]$')) / greatest(sum(n), 1), sum(n)::BIGINT
    FROM classes
"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the active model with a majority-class baseline."""
    return classification.compare_with_majority(
        _compute_confusion_counts(spark, data_dir)
    )


BASELINE_COMPARISON_SQL = f"""{_CONFUSION_COUNTS_CTE_SQL}
SELECT predictor, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
    tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS false_positive_rate,
    fn AS missed, fp AS false_alarms
FROM (
    SELECT 'model' AS predictor, * FROM outcomes
    UNION ALL SELECT 'majority', tp + fn, fp + tn, 0, 0 FROM outcomes WHERE tp + fn > fp + tn
    UNION ALL SELECT 'majority', 0, 0, tp + fn, fp + tn FROM outcomes WHERE tp + fn <= fp + tn
)
"""


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, both unweighted and with the positive class weight used in training."""
    pos_weight = count_labels(stored_profiles(spark, data_dir)).pos_weight
    return classification.mean_log_loss(
        score_stored_profiles(spark, data_dir), pos_weight
    )


WEIGHTED_LOG_LOSS_SQL = f"""
WITH imbalance AS (SELECT pos_weight FROM ({CLASS_IMBALANCE_SQL})), losses AS (
    SELECT propenso_credito, if(propenso_credito = 1, -logit, logit) AS z,
        if(z > 40, z, ln(1 + exp(z))) AS loss
    FROM ({SCORED_PROFILES_SQL})
)
SELECT count(*) AS profiles, (FROM imbalance) AS pos_weight, avg(loss) AS log_loss,
    avg(loss * if(propenso_credito = 1, (FROM imbalance), 1)) AS weighted_loss
FROM losses
"""


def score_cut_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest score threshold meeting each recall target (80-100%), with contact counts."""
    return ranking.find_recall_thresholds(
        score_stored_profiles(spark, data_dir), RECALL_TARGET_PCTS
    )


SCORE_CUTS_SQL = f"""
WITH scored AS MATERIALIZED ({SCORED_PROFILES_SQL}), positives AS (
    SELECT score_credito, row_number() OVER (ORDER BY score_credito DESC) AS found,
        count(*) OVER () AS wanted
    FROM scored WHERE propenso_credito = 1
), cuts AS (
    SELECT target_pct, wanted, max(score_credito) AS score_cut
    FROM unnest([80, 90, 95, 99, 100]) t(target_pct)
    JOIN positives ON 100 * found >= target_pct * wanted GROUP BY 1, 2
)
SELECT target_pct, score_cut, count(*) AS contacted,
    sum(propenso_credito)::BIGINT AS positives_found,
    contacted - positives_found AS false_positives, positives_found / wanted AS recall
FROM cuts JOIN scored ON score_credito >= score_cut GROUP BY target_pct, score_cut, wanted
"""


def release_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine release checks on the profile store, active model and scores, and write a report."""
    output_dir = scratch_folder(spark, "release-checks")
    return release.check_release(
        spark, store_path(data_dir), model_path(data_dir), output_dir
    )


RELEASE_CHECKS_SQL = f"""
WITH model AS ({ACTIVE_CHECKPOINT_SQL}), scored AS MATERIALIZED ({SCORED_PROFILES_SQL}),
listed AS (SELECT unnest(region_names) FROM model), checks(check_name, checked, kept) AS (
    SELECT 'required_columns', 4, count(*) FROM (DESCRIBE stored_profiles)
        WHERE column_name IN ('customer_unique_id', 'total_ordenes', 'propenso_credito', 'region')
    UNION ALL SELECT 'id_present', count(*), count(customer_unique_id) FROM stored_profiles
    UNION ALL SELECT 'label_domain', count(*), count(*) FILTER (propenso_credito IN (0, 1))
        FROM stored_profiles
    UNION ALL SELECT 'measures_present', count(*), count(*) FILTER ({IS_SCORABLE_SQL})
        FROM stored_profiles
    UNION ALL SELECT 'profile_region', count(*), count(*) FILTER (region IN (FROM listed))
        FROM stored_profiles
    UNION ALL SELECT 'model_complete', 3,
        sign(len(scaler_mean)) + sign(len(region_names)) + sign(len(hidden_layers)) FROM model
    UNION ALL SELECT 'score_range', count(*), count(*) FILTER (score_credito BETWEEN 0 AND 1000)
        FROM scored
    UNION ALL SELECT 'segment_domain', count(*), count(*) FILTER (
        segmento IN ('REVISAR', 'PREMIUM', 'CANDIDATO', 'POTENCIAL', 'NO_CANDIDATO')) FROM scored
    UNION ALL SELECT 'score_region', count(*), count(*) FILTER (region IN (FROM listed)) FROM scored
)
SELECT check_name, checked, checked - kept AS failed, checked = kept AS passed FROM checks
"""
