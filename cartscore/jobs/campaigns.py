"""Credit campaign planning jobs: reports, contact lists and backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartscore.operators import campaigns, scoring
from cartscore.operators.profiles import build_snapshots_with_outcomes
from cartscore.schemas import MEASURES, CUSTOMER_KEY
from cartscore.session import cached
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import (
    PROFILE_SOURCES,
    read_tables,
    overwrite_json,
    replace_table,
)


def publish_report(
    spark: SparkSession, store: str, model: str, output: str, limit: int = 0
) -> DataFrame:
    """Score the store and write the campaign report as one JSON document.

    A non-zero `limit` reports on a trial batch of that size instead of the whole store.
    """
    profiles = scoring.take_trial_batch(read_profiles(spark, store), limit)
    scored_df = scoring.score_complete_profiles(
        profiles, load_active_checkpoint(spark, model)
    )
    with cached(scoring.select_published_columns(scored_df)) as scores:
        return overwrite_json(campaigns.campaign_summary(scores), output)


def publish_trial_reports(
    spark: SparkSession, store: str, model: str, output: str, limit: int = 50
) -> DataFrame:
    """Split the store into trial batches and write a JSON campaign report for each.

    Unscorable profiles still count towards the batch size. A `limit` of 0 produces a single batch.
    """
    profiles = read_profiles(spark, store).select(CUSTOMER_KEY, *MEASURES, "region")
    checkpoint = load_active_checkpoint(spark, model)
    if limit == 0:
        with cached(
            scoring.select_published_columns(
                scoring.score_complete_profiles(profiles, checkpoint)
            )
        ) as scores:
            batch_exprs = "1L AS batch_no", f"{profiles.count()}L AS profiles"
            return overwrite_json(
                campaigns.campaign_summary(scores).selectExpr(*batch_exprs, "*"), output
            )
    batches = scoring.assign_trial_batches(profiles, limit)
    scored_df = scoring.with_scores(
        batches.withColumn("complete", scoring.is_scorable()), checkpoint
    )
    masked_df = scored_df.withColumn("segmento", when(col("complete"), col("segmento")))
    return overwrite_json(campaigns.batch_summaries(masked_df), output)


def backtest_campaign(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str,
    cutoffs: Sequence[date],
    months: int = 3,
) -> DataFrame:
    """Score customer snapshots as of past cutoffs and report subsequent outcomes by segment."""
    snapshots = build_snapshots_with_outcomes(
        read_tables(spark, data_dir, PROFILE_SOURCES), cutoffs, months
    )
    scored_df = scoring.with_scores(snapshots, load_active_checkpoint(spark, model))
    return replace_table(campaigns.backtest(scored_df, cutoffs), output)


def write_contact_lists(
    spark: SparkSession, store: str, model: str, output: str
) -> DataFrame:
    """Rank all credit candidates and overwrite the contact lists, partitioned by region."""
    scored_df = scoring.score_complete_profiles(
        read_profiles(spark, store), load_active_checkpoint(spark, model)
    )
    return replace_table(
        campaigns.contact_ranks(scored_df), output, partition_by="region"
    )
