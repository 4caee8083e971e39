"""Monitor the active model for data drift between requests and the profile store."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.operators.drift import weekly_drift
from cartscore.operators.requests import accepted, validate_requests
from cartscore.schemas import REQUEST_SCHEMA
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import replace_table


def report_drift(
    spark: SparkSession, store: str, requests: str, model: str, output: str
) -> DataFrame:
    """Compare each week's valid requests with the profile store and overwrite the drift report."""
    valid_df = accepted(
        validate_requests(spark.read.schema(REQUEST_SCHEMA).parquet(requests))
    )
    drift_df = weekly_drift(
        read_profiles(spark, store), valid_df, load_active_checkpoint(spark, model)
    )
    return replace_table(drift_df, output)
