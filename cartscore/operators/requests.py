"""JSON scoring requests: validation, defaults and responses, for both batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from cartscore.functions.columns import named
from cartscore.functions.request_bodies import REQUEST_FIELDS, with_parsed_body
from cartscore.functions.segments import conversion_rate, is_candidate
from cartscore.models.checkpoint import Checkpoint
from cartscore.operators.scoring import with_scores
from cartscore.operators.skew import deduplicate_by_key
from cartscore.schemas import CUSTOMER_KEY, RESPONSE_SCHEMA

_IS_VALID = "status = 'ok'"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into the `with_parsed_body` fields. Only rejected rows keep `body`."""
    return with_parsed_body(requests).selectExpr(
        "request_id",
        "sent_at",
        f"if(parsed.{_IS_VALID}, NULL, body) AS body",
        "parsed.*",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`, however late duplicates arrive, then apply `parse_requests`."""
    return parse_requests(deduplicate_by_key(requests, "request_id"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(_IS_VALID).drop("status", "bad_field", "body")


def select_validation_results(validated: DataFrame) -> DataFrame:
    """Select each request's validation status and rejection reason, without its profile fields."""
    return validated.selectExpr("request_id", "sent_at", "status", "bad_field", "body")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and rejection reason."""
    return select_validation_results(validated).filter(f"NOT {_IS_VALID}")


def build_responses(validated: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Build the response to each accepted request, using only the values in its body."""
    return with_scores(accepted(validated), checkpoint).select(*RESPONSE_SCHEMA.names)


def summarise_daily_campaign(validated: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Aggregate request counts, rejection counts and score statistics by request date."""
    # Rejected rows are scored too, so a stream needs only one branch. Their scores are ignored.
    is_valid = expr(_IS_VALID)
    daily_stats = (
        with_scores(validated, checkpoint)
        .groupBy(expr("date(sent_at) AS request_day"))
        .agg(
            *named(
                requests="count(*)",
                rejected=count_if(~is_valid),
                total_evaluados=count_if(is_valid),
                candidatos_credito=count_if(is_valid & is_candidate()),
                mean_score=f"avg(if({_IS_VALID}, score_credito, NULL))",
            )
        )
    )
    rate = conversion_rate("candidatos_credito", "total_evaluados").alias(
        "tasa_conversion"
    )
    return daily_stats.select(*daily_stats.columns[:-1], rate, "mean_score")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid request for each customer. Hot keys are aggregated map-side."""
    return (
        accepted(parse_requests(requests))
        .groupBy(CUSTOMER_KEY)
        .agg(
            expr(
                f"max(struct(sent_at, request_id, {', '.join(REQUEST_FIELDS[1:])})) AS latest"
            )
        )
        .select(CUSTOMER_KEY, "latest.*")
    )
