"""Streaming queries, each run by replaying a full table in several batches with restarts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartscore.functions.columns import indicator
from cartscore.functions.times import parse_timestamp, timestamp_literal
from cartscore.jobs.deliveries import IncrementalProfileStore
from cartscore.jobs.scoring import read_responses
from cartscore.operators.cleaning import clean_orders
from cartscore.plans.campaigns import IS_CANDIDATE_SQL
from cartscore.plans.inputs import get_active_checkpoint, stored_profiles
from cartscore.plans.orders import ORDERS_ENRICHED_SQL
from cartscore.plans.profiles import SNAPSHOT_CUTOFFS, profiles_sql
from cartscore.plans.requests import VALIDATED_REQUESTS_SQL, SCORED_REQUESTS_SQL
from cartscore.plans.scoring import SCORED_PROFILES_SQL
from cartscore.sources.folders import scratch_folder
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import PROFILE_SOURCES, read_table, read_tables
from cartscore.streaming import orders, requests
from cartscore.streaming.replay import replay


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders as a stream and return the cleaned orders table."""
    orders_df = read_table(spark, data_dir, "shop_orders")
    output_dir = scratch_folder(spark, "orders")
    replay(orders_df, lambda source: orders.append_clean_orders(source, output_dir))
    return spark.read.schema(clean_orders(orders_df).schema).parquet(output_dir)


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payments as a stream and return the payment summary per order."""
    payments_df = read_table(spark, data_dir, "order_payments")
    output_dir = scratch_folder(spark, "paid")
    replay(
        payments_df, lambda source: orders.update_payment_summaries(source, output_dir)
    )
    return orders.get_payment_summaries_table(spark, output_dir).read()


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders as a stream and return the resulting customer profiles."""
    orders_df = read_table(spark, data_dir, "shop_orders")
    store_dir = scratch_folder(spark, "profiles")
    lookups = orders.prepare_lookups(spark, data_dir, scratch_folder(spark, "lookups"))
    replay(orders_df, lambda source: orders.update_profiles(source, lookups, store_dir))
    return IncrementalProfileStore(spark, store_dir).read().drop("merge_action")


def shared_profile_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate batch and streaming writes to one store and return a snapshot per `stage`.

    The five stages build the store from pre-2018 orders, stream Q1 2018, merge Q2, ingest the
    remaining orders with a new stream, and roll back to the end of March with a full rebuild.
    """
    raw_tables = read_tables(spark, data_dir, PROFILE_SOURCES)
    store_dir = scratch_folder(spark, "profiles")
    lookups = orders.prepare_lookups(spark, data_dir, scratch_folder(spark, "lookups"))
    store = IncrementalProfileStore(spark, store_dir, lookups=lookups)
    cutoffs = SNAPSHOT_CUTOFFS[:-1]
    purchase_ts = parse_timestamp(col("order_purchase_timestamp"))
    batch_id = len(cutoffs) - sum(
        indicator(purchase_ts < timestamp_literal(cutoff)) for cutoff in cutoffs
    )

    def filter_orders(*batch_ids: int) -> DataFrame:
        return raw_tables["shop_orders"].filter(batch_id.isin(*batch_ids))

    def stream_orders(orders_df: DataFrame) -> None:
        replay(
            orders_df, lambda source: orders.update_profiles(source, lookups, store_dir)
        )

    tables_through_q1 = raw_tables | {"shop_orders": filter_orders(0, 1)}
    stages = [
        lambda: store.build(raw_tables | {"shop_orders": filter_orders(0)}),
        lambda: stream_orders(filter_orders(1)),
        lambda: store.merge(
            tables_through_q1,
            filter_orders(2),
            raw_tables["order_reviews"].limit(0),
            number=1,
        ),
        lambda: stream_orders(filter_orders(3)),
        lambda: store.build(tables_through_q1),
    ]
    snapshots = []
    for stage_number, stage in enumerate(stages, 1):
        stage()
        snapshots.append(
            read_profiles(spark, store_dir).select(
                lit(stage_number).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, snapshots)


def _stage_sql(stage: int, end_date: str | None) -> str:
    where_clause = (
        f"WHERE order_purchase_timestamp < DATE '{end_date}'" if end_date else ""
    )
    orders_sql = f"SELECT *, DATE '2018-10-01' AS cutoff FROM enriched {where_clause}"
    return (
        f"SELECT {stage} AS stage, * EXCLUDE (cutoff) FROM ({profiles_sql(orders_sql)})"
    )


STORE_STAGES_SQL = (
    f"WITH enriched AS MATERIALIZED ({ORDERS_ENRICHED_SQL}) "
    + " UNION ALL ".join(
        _stage_sql(stage, end_date)
        for stage, end_date in enumerate(
            ["2018-01-01", "2018-04-01", "2018-07-01", None, "2018-04-01"], 1
        )
    )
)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scoring requests as a stream and return the responses."""
    requests_df = read_table(spark, data_dir, "score_requests")
    checkpoint = get_active_checkpoint(spark, data_dir)
    output_dir = scratch_folder(spark, "answers")
    replay(
        requests_df,
        lambda source: requests.score_request_stream(source, checkpoint, output_dir),
    )
    return read_responses(spark, f"{output_dir}/responses")


def stream_daily_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scoring requests as a stream and return the daily campaign summaries."""
    requests_df = read_table(spark, data_dir, "score_requests")
    checkpoint = get_active_checkpoint(spark, data_dir)
    output_dir = scratch_folder(spark, "daily-campaign")
    replay(
        requests_df,
        lambda source: requests.update_daily_summaries(source, checkpoint, output_dir),
    )
    return requests.get_daily_summaries_table(spark, output_dir).read()


DAILY_CAMPAIGN_SQL = f"""
SELECT r.sent_at::DATE AS request_day, count(*) AS requests,
    count(*) - count(score_credito) AS rejected, count(score_credito) AS total_evaluados,
    count(*) FILTER ({IS_CANDIDATE_SQL}) AS candidatos_credito,
    floor(10000 * candidatos_credito / greatest(total_evaluados, 1) + 0.5) / 10000
        AS tasa_conversion,
    avg(score_credito) AS mean_score
FROM ({VALIDATED_REQUESTS_SQL}) r LEFT JOIN ({SCORED_REQUESTS_SQL}) USING (request_id) GROUP BY 1
"""


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed request scores over the batch scores and return the latest per customer."""
    requests_df = read_table(spark, data_dir, "score_requests")
    checkpoint = get_active_checkpoint(spark, data_dir)
    profiles_df = stored_profiles(spark, data_dir)
    output_dir = scratch_folder(spark, "latest-scores")
    replay(
        requests_df,
        lambda source: requests.update_latest_scores(
            source, profiles_df, checkpoint, output_dir
        ),
    )
    return requests.get_latest_scores_table(spark, output_dir).read()


LATEST_SCORES_SQL = f"""
SELECT customer_unique_id, request_id, sent_at, round(probability, 4) AS probabilidad,
    score_credito, segmento, region
FROM (({SCORED_REQUESTS_SQL}) UNION ALL BY NAME ({SCORED_PROFILES_SQL}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY sent_at DESC NULLS LAST, request_id DESC
)
"""
