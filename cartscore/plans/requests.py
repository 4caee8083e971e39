"""Validation, default values, scoring and drift monitoring for the JSON request log."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs.monitoring import report_drift
from cartscore.jobs.scoring import answer_requests
from cartscore.operators import requests
from cartscore.plans.cleaning import DECIMAL_PATTERN_SQL
from cartscore.plans.features import serving_inputs_sql
from cartscore.plans.inputs import model_path, store_path
from cartscore.plans.scoring import SCORE_COLUMNS_SQL, SCORED_PROFILES_SQL, scores_sql
from cartscore.schemas import MEASURES
from cartscore.sources.folders import scratch_folder
from cartscore.sources.tables import read_table, replace_table, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's `status` and first `bad_field`, and quarantine rejected requests."""
    output_dir = scratch_folder(spark, "requests")
    validated_df = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    results_df = replace_table(
        requests.select_validation_results(validated_df), f"{output_dir}/verdicts"
    )
    replace_table(requests.rejected(results_df), f"{output_dir}/quarantine")
    return results_df.selectExpr("request_id", "status", "bad_field")


# One row per request and schema field.
_REQUEST_FIELDS_SQL = f"""
WITH bodies AS (
    SELECT DISTINCT request_id, sent_at,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM score_requests
), members AS (
    SELECT request_id, sent_at, body IS NULL AS malformed, name, place,
        json_type(body, name) AS kind, json_extract_string(body, name) AS sent
    FROM (
        SELECT *, unnest({["customer_unique_id", *MEASURES, "region"]}) AS name,
            unnest(range(14)) AS place
        FROM bodies
    )
)
SELECT *,
    CASE WHEN kind IS NULL
            THEN CASE name WHEN 'total_ordenes' THEN 1 WHEN 'score_promedio_historico' THEN 3
            ELSE 0 END
        WHEN kind = 'BOOLEAN' THEN (sent = 'true')::DOUBLE
        WHEN regexp_full_match(sent, {DECIMAL_PATTERN_SQL}) THEN try_cast(trim(sent) AS DOUBLE)
    END AS number,
    CASE name WHEN 'customer_unique_id' THEN kind = 'VARCHAR'
        WHEN 'region' THEN kind IS NULL OR kind = 'VARCHAR'
        WHEN 'total_ordenes' THEN number = floor(number) AND abs(number) < 2 ** 63
        ELSE isfinite(number)
    END IS TRUE AS sound
FROM members
"""

VALIDATED_REQUESTS_SQL = f"""
SELECT request_id, sent_at,
    if(malformed, 'malformed', if(bool_and(sound), 'ok', 'invalid')) AS status,
    arg_min(name, place) FILTER (NOT sound AND NOT malformed) AS bad_field,
    max(sent) FILTER (name = 'customer_unique_id') AS customer_unique_id,
    {", ".join(f"max(number) FILTER (name = '{name}') AS {name}" for name in MEASURES)},
    coalesce(max(sent) FILTER (name = 'region'), 'Desconocido') AS region,
    (count(*) - count(kind))::INT AS defaulted
FROM ({_REQUEST_FIELDS_SQL}) GROUP BY request_id, sent_at, malformed
"""

VALIDATION_RESULTS_SQL = (
    f"SELECT request_id, status, bad_field FROM ({VALIDATED_REQUESTS_SQL})"
)


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed profiles, with `defaulted` counting default-filled fields."""
    validated_df = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return requests.accepted(validated_df).drop("sent_at")


_VALID_REQUESTS_SQL = f"FROM ({VALIDATED_REQUESTS_SQL}) WHERE status = 'ok'"

REQUEST_PROFILES_SQL = f"""
SELECT * EXCLUDE (sent_at, status, bad_field) REPLACE (total_ordenes::BIGINT AS total_ordenes)
{_VALID_REQUESTS_SQL}
"""


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON response per valid request, and quarantine rejected requests."""
    log_path = table_path(data_dir, "score_requests")
    output_dir = scratch_folder(spark, "answers")
    return answer_requests(spark, log_path, model_path(data_dir), output_dir)


SCORED_REQUESTS_SQL = scores_sql(serving_inputs_sql(_VALID_REQUESTS_SQL))

RESPONSES_SQL = f"SELECT request_id, {SCORE_COLUMNS_SQL} FROM ({SCORED_REQUESTS_SQL})"


def drift_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly request drift (PSI) against stored profiles for each measure, region and score."""
    log_path = table_path(data_dir, "score_requests")
    output_dir = scratch_folder(spark, "drift")
    return report_drift(
        spark, store_path(data_dir), log_path, model_path(data_dir), output_dir
    )


_VARIABLES_SQL = f"""
    unnest({[*MEASURES, "score_credito", "region"]}) AS variable,
    unnest([{", ".join(MEASURES)}, score_credito, 0]::DOUBLE[]) AS value, region
"""
_BIN_SQL = "if(variable = 'region', region, len([e FOR e IN edges IF e < value])::VARCHAR) AS bin"

WEEKLY_DRIFT_SQL = f"""
WITH base AS MATERIALIZED (SELECT {_VARIABLES_SQL} FROM ({SCORED_PROFILES_SQL})),
asked AS MATERIALIZED (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, {_VARIABLES_SQL}
    FROM ({SCORED_REQUESTS_SQL})
), deciles AS (
    SELECT variable, len(sorted) AS n, [sorted[(k * n + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT variable, list(value ORDER BY value) AS sorted FROM base GROUP BY 1)
), weeks AS (
    SELECT week_start, variable, count(*) AS requests FROM asked GROUP BY 1, 2
), shares AS (
    SELECT week_start, variable, requests, greatest(sum(b) / n, 0.0001) AS b,
        greatest(sum(r) / requests, 0.0001) AS r
    FROM (
        SELECT *, {_BIN_SQL}
        FROM (
            SELECT *, 1 AS b, 0 AS r FROM base JOIN weeks USING (variable) UNION ALL BY NAME
            SELECT *, 0 AS b, 1 AS r FROM asked JOIN weeks USING (week_start, variable)
        ) JOIN deciles USING (variable)
    ) GROUP BY week_start, variable, requests, n, bin
)
SELECT week_start, variable, requests, sum((r - b) * ln(r / b)) AS psi, psi > 0.25 AS drifted
FROM shares GROUP BY 1, 2, 3
"""
