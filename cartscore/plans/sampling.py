"""Train/test splits and class imbalance handling for the profile store."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.operators import sampling
from cartscore.plans.inputs import stored_profiles
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_profiles(spark, data_dir).selectExpr(CUSTOMER_KEY, LABEL_COL)


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, the imbalance ratio and the positive class weight."""
    return sampling.class_imbalance(stored_profiles(spark, data_dir))


CLASS_IMBALANCE_SQL = """
SELECT count(*) FILTER (propenso_credito = 1) AS positives,
    count(*) FILTER (propenso_credito = 0) AS negatives,
    negatives / greatest(positives, 1) AS ratio, floor(ratio)::BIGINT AS pos_weight
FROM stored_profiles
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's training weight and per-draw sampling probability."""
    labels_df = _read_labels(spark, data_dir)
    return sampling.with_class_weights(labels_df, sampling.count_labels(labels_df))


CLASS_WEIGHTS_SQL = f"""
SELECT *, weight / greatest(sum(weight) OVER (), 1) AS draw_probability FROM (
    SELECT customer_unique_id, propenso_credito,
        if(propenso_credito = 1, (SELECT pos_weight FROM ({CLASS_IMBALANCE_SQL})), 1)::DOUBLE
            AS weight
    FROM stored_profiles
)
"""


def weighted_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a class-balanced sample with replacement.

    The result has one row per draw and is approximately the size of the profile store.
    """
    labels_df = _read_labels(spark, data_dir)
    sampled_df = sampling.weighted_resample(labels_df, sampling.count_labels(labels_df))
    return sampled_df.selectExpr(CUSTOMER_KEY, "copy_no", LABEL_COL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each profile a `subset`, holding out exactly 20% of each class for testing."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn("subset", sampling.stratified_split(labels_df).subset())


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign `subset` by hashing the customer ID, so assignments stay stable as the store grows."""
    return _read_labels(spark, data_dir).withColumn(
        "subset", sampling.assign_hash_split()
    )
