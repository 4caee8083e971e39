"""Batch scoring of stored profiles with the active model checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs.scoring import quarantine_profiles, score_store, score_trial
from cartscore.operators import comparisons, scoring
from cartscore.plans.features import (
    FEATURE_LIST_SQL,
    ACTIVE_CHECKPOINT_SQL,
    IS_SCORABLE_SQL,
    MEDIAN_TICKET_SQL,
    REGION_POSITION_SQL,
    SCORABLE_INPUTS_SQL,
    serving_inputs_sql,
)
from cartscore.plans.inputs import (
    get_active_checkpoint,
    model_path,
    score_stored_profiles,
    store_path,
    stored_profiles,
)
from cartscore.schemas import MEASURES, CUSTOMER_KEY
from cartscore.sources.folders import scratch_folder


def network_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's unrounded logit and probability for each scorable profile."""
    return score_stored_profiles(spark, data_dir).selectExpr(
        CUSTOMER_KEY, "logit", "probability"
    )


def segment_sql(threshold: str = "0.3") -> str:
    """Build the DuckDB expression that assigns a segment to rows with a `probability` column."""
    return f"""CASE WHEN probability < {threshold}
        THEN if(total_ordenes >= 3 AND probability > 0.15, 'POTENCIAL', 'NO_CANDIDATO')
        WHEN reviews_negativas > 3 THEN 'REVISAR'
        WHEN cuotas_maximas_historico >= 10 THEN 'PREMIUM' ELSE 'CANDIDATO' END"""


def scores_sql(inputs_sql: str, checkpoints: str = ACTIVE_CHECKPOINT_SQL) -> str:
    """Build the DuckDB query that scores unscaled feature rows with each given checkpoint."""
    layer_ctes = ", ".join(f"""layer_{depth} AS (
            SELECT row_no, epoch_no, list(greatest(0, beta + gamma
                * (list_dot_product(weight, x) + bias - mean) / sqrt(var + 0.00001)
            ) ORDER BY unit) AS x
            FROM layer_{depth - 1} JOIN units USING (epoch_no) WHERE depth = {depth} GROUP BY 1, 2
        )""" for depth in (1, 2, 3))
    return f"""
    WITH models AS ({checkpoints}), units AS (
        SELECT epoch_no, depth, generate_subscripts(layer.bias, 1) AS unit,
            unnest(layer.weight)::DOUBLE[] AS weight, unnest(layer.bias)::DOUBLE AS bias,
            unnest(layer.norm_mean)::DOUBLE AS mean, unnest(layer.norm_var)::DOUBLE AS var,
            unnest(layer.norm_gamma)::DOUBLE AS gamma, unnest(layer.norm_beta)::DOUBLE AS beta
        FROM (
            SELECT epoch_no, unnest(hidden_layers) AS layer,
                generate_subscripts(hidden_layers, 1) AS depth
            FROM models
        )
    ), layer_0 AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, epoch_no,
            i.* REPLACE (region_names[{REGION_POSITION_SQL}] AS region),
            list_transform({FEATURE_LIST_SQL}, lambda v, n: (v - scaler_mean[n]) / scaler_scale[n])
                || region_embedding[{REGION_POSITION_SQL}]::DOUBLE[] AS x
        FROM ({inputs_sql}) i, models
    ), {layer_ctes}, outputs AS (
        SELECT row_no, list_dot_product(output_weight::DOUBLE[], x) + output_bias::DOUBLE AS logit,
            1 / (1 + exp(-logit)) AS probability
        FROM layer_3 JOIN models USING (epoch_no)
    )
    SELECT * EXCLUDE (row_no, x), floor(1000 * probability)::INT AS score_credito,
        {segment_sql()} AS segmento
    FROM layer_0 JOIN outputs USING (row_no)"""


SCORED_PROFILES_SQL = scores_sql(SCORABLE_INPUTS_SQL)

NETWORK_OUTPUTS_SQL = (
    f"SELECT customer_unique_id, logit, probability FROM ({SCORED_PROFILES_SQL})"
)


def score_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scorable profile's score, segment and reason, and quarantine the rest."""
    output_dir = scratch_folder(spark, "scores")
    return score_store(spark, store_path(data_dir), model_path(data_dir), output_dir)


SCORE_COLUMNS_SQL = """
    customer_unique_id, round(probability, 4) AS probabilidad, score_credito, segmento,
    CASE segmento
        WHEN 'REVISAR' THEN 'Alta propensión pero historial de insatisfacción'
        WHEN 'PREMIUM' THEN 'Alta propensión y experiencia con crédito a largo plazo'
        WHEN 'CANDIDATO' THEN 'Perfil con alta propensión a crédito'
        WHEN 'POTENCIAL'
            THEN 'Baja propensión actual pero cliente recurrente — seguimiento recomendado'
        WHEN 'NO_CANDIDATO' THEN 'Sin señales suficientes de propensión a crédito'
    END AS motivo,
    region, total_ordenes::BIGINT AS total_ordenes, ticket_maximo, uso_credito_historico
"""

BATCH_SCORES_SQL = f"SELECT {SCORE_COLUMNS_SQL} FROM ({SCORED_PROFILES_SQL})"


def score_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine profiles that cannot be scored and list their missing measures."""
    rejected_df = quarantine_profiles(
        stored_profiles(spark, data_dir), scratch_folder(spark, "scores")
    )
    return rejected_df.selectExpr(CUSTOMER_KEY, "missing_measures", "missing_count")


SCORE_REJECTS_SQL = f"""
SELECT customer_unique_id,
    list_where({list(MEASURES)}, [v IS NULL FOR v IN [{", ".join(MEASURES)}]]) AS missing_measures,
    len(missing_measures)::INT AS missing_count
FROM stored_profiles WHERE NOT {IS_SCORABLE_SQL}
"""


def score_sparse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all profiles, imputing missing measures with the serving defaults."""
    profiles_df = stored_profiles(spark, data_dir)
    return scoring.select_published_columns(
        scoring.with_scores(profiles_df, get_active_checkpoint(spark, data_dir))
    )


SPARSE_SCORES_SQL = f"""
SELECT {SCORE_COLUMNS_SQL} FROM ({scores_sql(serving_inputs_sql("FROM stored_profiles"))})
"""


def score_limited_batch(
    spark: SparkSession, data_dir: str, limite: int = 200
) -> DataFrame:
    """Score a trial batch of the first `limite` profiles by ID (at most 500, or 0 for all)."""
    return score_trial(spark, store_path(data_dir), model_path(data_dir), limite)


TRIAL_SCORES_SQL = f"""
{BATCH_SCORES_SQL}
WHERE customer_unique_id IN (SELECT customer_unique_id FROM stored_profiles ORDER BY 1 LIMIT 200)
"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the high-value flag and its effect on predictions."""
    profiles_df = stored_profiles(spark, data_dir)
    return comparisons.train_serve_skew(
        profiles_df, get_active_checkpoint(spark, data_dir)
    )


_TRAINING_FLAG_INPUTS_SQL = f"""
SELECT * REPLACE ((ticket_maximo > ({MEDIAN_TICKET_SQL}))::DOUBLE AS alto_valor)
FROM ({SCORABLE_INPUTS_SQL})
"""

TRAIN_SERVE_SKEW_SQL = f"""
SELECT training_flag, serving_flag, count(shift) AS profiles,
    count(*) FILTER (changed) AS segment_changes, coalesce(avg(shift), 0) AS mean_shift
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) flags(training_flag, serving_flag) LEFT JOIN (
    SELECT t.alto_valor::INT AS training_flag, s.alto_valor::INT AS serving_flag,
        s.segmento != t.segmento AS changed, abs(s.probability - t.probability) AS shift
    FROM ({SCORED_PROFILES_SQL}) s
    JOIN ({scores_sql(_TRAINING_FLAG_INPUTS_SQL)}) t USING (customer_unique_id)
) USING (training_flag, serving_flag) GROUP BY 1, 2
"""
