"""Streaming job entry points. Each takes paths and runs until it is caught up or stopped."""

from datetime import date

from pyspark.sql import SparkSession

from cartscore.operators.profiles import DEFAULT_CUTOFF
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.profile_store import read_profiles
from cartscore.streaming import orders, requests
from cartscore.streaming.feeds import FileStreamSource


def run_clean_orders(
    spark: SparkSession,
    inbox: str,
    progress: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Clean incoming orders and append them to a table."""
    orders.append_clean_orders(
        FileStreamSource(spark, inbox, progress, interval), output
    ).awaitTermination()


def run_payment_summaries(
    spark: SparkSession,
    inbox: str,
    progress: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Update each order's payment summary as payments arrive."""
    source = FileStreamSource(spark, inbox, progress, interval)
    orders.update_payment_summaries(source, output).awaitTermination()


def run_profiles(
    spark: SparkSession,
    inbox: str,
    progress: str,
    data_dir: str,
    store: str,
    interval: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Update a profile store as orders arrive."""
    source = FileStreamSource(spark, inbox, progress, interval)
    lookups = orders.prepare_lookups(spark, data_dir, f"{progress}/lookups")
    orders.update_profiles(source, lookups, store, cutoff).awaitTermination()


def run_answers(
    spark: SparkSession,
    inbox: str,
    progress: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score each valid request once as it arrives."""
    source = FileStreamSource(spark, inbox, progress, interval)
    requests.score_request_stream(
        source, load_active_checkpoint(spark, model), output
    ).awaitTermination()


def run_daily_summaries(
    spark: SparkSession,
    inbox: str,
    progress: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Update the daily campaign summaries as requests arrive."""
    source = FileStreamSource(spark, inbox, progress, interval)
    requests.update_daily_summaries(
        source, load_active_checkpoint(spark, model), output
    ).awaitTermination()


def run_latest_scores(
    spark: SparkSession,
    inbox: str,
    progress: str,
    store: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Maintain the latest score for each customer as requests arrive."""
    source = FileStreamSource(spark, inbox, progress, interval)
    profiles_df = read_profiles(spark, store)
    checkpoint = load_active_checkpoint(spark, model)
    requests.update_latest_scores(
        source, profiles_df, checkpoint, output
    ).awaitTermination()
