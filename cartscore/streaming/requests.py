"""Scoring request streams: responses, daily summaries and the latest score per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartscore.jobs.scoring import write_responses
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators import requests, scoring
from cartscore.schemas import CUSTOMER_KEY
from cartscore.sources.folders import create_folder
from cartscore.sources.upsert_table import UpsertTable
from cartscore.streaming.feeds import FileStreamSource

_DAILY_SUMMARY_SCHEMA = """
    request_day date, requests bigint, rejected bigint, total_evaluados bigint,
    candidatos_credito bigint, tasa_conversion double, mean_score double
"""

_LATEST_SCORE_COLUMN_TYPES = {
    CUSTOMER_KEY: "string",
    "request_id": "bigint",
    "sent_at": "timestamp_ntz",
    "probabilidad": "double",
    "score_credito": "int",
    "segmento": "string",
    "region": "string",
}


def score_request_stream(
    source: FileStreamSource, checkpoint: Checkpoint, output_path: str
) -> StreamingQuery:
    """Write one response per valid request to `responses` and invalid requests to `quarantine`.

    Each micro-batch adds one partition to both tables; a replayed batch overwrites its partition.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        paths = (
            f"{output_path}/{table}/batch_no={batch_no}"
            for table in ("responses", "quarantine")
        )
        write_responses(batch_df, checkpoint, *paths)

    create_folder(source.spark, f"{output_path}/responses")
    validated_df = requests.validate_requests(source.read("score_requests"))
    return source.start(validated_df.writeStream.foreachBatch(write_batch))


def get_daily_summaries_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the target table of `update_daily_summaries`."""
    return UpsertTable(spark, output_path, "request_day", _DAILY_SUMMARY_SCHEMA)


def update_daily_summaries(
    source: FileStreamSource, checkpoint: Checkpoint, output_path: str
) -> StreamingQuery:
    """Upsert daily campaign summaries by the date each request was sent, including all late data."""
    validated_df = requests.validate_requests(source.read("score_requests"))
    summaries_df = requests.summarise_daily_campaign(validated_df, checkpoint)
    return source.start_upserts(
        summaries_df, get_daily_summaries_table(source.spark, output_path)
    )


def get_latest_scores_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the target table of `update_latest_scores`."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _LATEST_SCORE_COLUMN_TYPES.items()
    )
    return UpsertTable(spark, output_path, CUSTOMER_KEY, schema)


def update_latest_scores(
    source: FileStreamSource,
    profiles_df: DataFrame,
    checkpoint: Checkpoint,
    output_path: str,
) -> StreamingQuery:
    """Seed the table with batch scores, then upsert the score of each customer's latest request.

    The state store holds each customer's latest request, so an older one can't overwrite it.
    """
    table = get_latest_scores_table(source.spark, output_path)
    if table.next_version() == 0:
        initial_df = scoring.score_complete_profiles(
            profiles_df, checkpoint
        ).selectExpr(
            "*", "bigint(NULL) AS request_id", "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at"
        )
        table.replace(initial_df.selectExpr(*_LATEST_SCORE_COLUMN_TYPES))
    latest_df = scoring.with_scores(
        requests.get_latest_requests(source.read("score_requests")), checkpoint
    )
    return source.start_upserts(
        latest_df.selectExpr(*_LATEST_SCORE_COLUMN_TYPES), table
    )
