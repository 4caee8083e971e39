"""Credit campaign planning queries: segments, score bands and contact lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartscore.jobs.campaigns import (
    backtest_campaign,
    publish_report,
    publish_trial_reports,
    write_contact_lists,
)
from cartscore.operators import campaigns, comparisons
from cartscore.plans.features import SCORABLE_INPUTS_SQL, serving_inputs_sql
from cartscore.plans.inputs import (
    model_path,
    score_stored_profiles,
    store_path,
    stored_profiles,
)
from cartscore.plans.orders import ORDERS_ENRICHED_SQL
from cartscore.plans.profiles import PROFILE_SNAPSHOTS_SQL, SNAPSHOT_CUTOFFS
from cartscore.plans.scoring import (
    SCORE_COLUMNS_SQL,
    SCORED_PROFILES_SQL,
    scores_sql,
    segment_sql,
)
from cartscore.sources.checkpoints import load_latest_checkpoints
from cartscore.sources.folders import scratch_folder

SCENARIO_THRESHOLD_PCTS = (20, 30, 40, 50)

IS_CANDIDATE_SQL = "segmento IN ('CANDIDATO', 'PREMIUM')"
_ORDER_BY_SCORE_SQL = "ORDER BY score_credito DESC, customer_unique_id"


def campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign report as JSON and return it with compact candidate records."""
    output_dir = scratch_folder(spark, "campaign")
    return _compact_top_candidates(
        publish_report(spark, store_path(data_dir), model_path(data_dir), output_dir)
    )


def _compact_top_candidates(report_df: DataFrame) -> DataFrame:
    projection = "c -> struct(c.customer_unique_id, c.score_credito, c.segmento)"
    return report_df.withColumn(
        "top_candidatos", expr(f"transform(top_candidatos, {projection})")
    )


CAMPAIGN_REPORT_SQL = f"""
WITH scored AS MATERIALIZED ({SCORED_PROFILES_SQL}),
sizes AS (SELECT segmento, count(*) AS clientes FROM scored GROUP BY 1),
listed AS (
    SELECT customer_unique_id, score_credito, segmento FROM scored
    WHERE {IS_CANDIDATE_SQL} ORDER BY 1 LIMIT 10
)
SELECT count(*) AS total_evaluados,
    (SELECT coalesce(list(sizes ORDER BY clientes DESC, segmento), []) FROM sizes)
        AS distribucion_segmentos,
    count(*) FILTER ({IS_CANDIDATE_SQL}) AS candidatos_credito,
    floor(10000 * candidatos_credito / greatest(total_evaluados, 1) + 0.5) / 10000
        AS tasa_conversion,
    (SELECT coalesce(list(listed ORDER BY customer_unique_id), []) FROM listed) AS top_candidatos
FROM scored
"""


def trial_campaign_report(
    spark: SparkSession, data_dir: str, limite: int = 50
) -> DataFrame:
    """Publish a campaign report per batch of `limite` consecutive profiles (max 500; 0 for all)."""
    paths = store_path(data_dir), model_path(data_dir), scratch_folder(spark, "trials")
    return _compact_top_candidates(publish_trial_reports(spark, *paths, limite))


TRIAL_REPORTS_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY customer_unique_id) + 49) // 50 AS batch_no,
        customer_unique_id, score_credito, segmento
    FROM stored_profiles LEFT JOIN ({SCORED_PROFILES_SQL}) USING (customer_unique_id)
), sizes AS (
    SELECT batch_no, list(struct_pack(segmento, clientes) ORDER BY clientes DESC, segmento) AS sizes
    FROM (
        SELECT batch_no, segmento, count(*) AS clientes FROM placed
        WHERE segmento IS NOT NULL GROUP BY 1, 2
    ) GROUP BY 1
)
SELECT batch_no, count(customer_unique_id) AS profiles, count(segmento) AS total_evaluados,
    coalesce(any_value(sizes.sizes), []) AS distribucion_segmentos,
    count(*) FILTER ({IS_CANDIDATE_SQL}) AS candidatos_credito,
    floor(10000 * candidatos_credito / greatest(total_evaluados, 1) + 0.5) / 10000
        AS tasa_conversion,
    coalesce(
        list(struct_pack(customer_unique_id, score_credito, segmento) ORDER BY customer_unique_id)
            FILTER ({IS_CANDIDATE_SQL}), []
    )[:10] AS top_candidatos
FROM (FROM placed UNION ALL BY NAME SELECT 1 AS batch_no) LEFT JOIN sizes USING (batch_no)
GROUP BY batch_no
"""


def campaign_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the segments assigned at the start of each 2018 quarter against its outcomes."""
    output_dir = scratch_folder(spark, "backtest")
    return backtest_campaign(
        spark, data_dir, model_path(data_dir), output_dir, SNAPSHOT_CUTOFFS[:-1]
    )


CAMPAIGN_BACKTEST_SQL = f"""
WITH snapshots AS MATERIALIZED ({PROFILE_SNAPSHOTS_SQL}), quarters(cutoff, next_cutoff) AS (
    VALUES (DATE '2018-01-01', DATE '2018-04-01'), (DATE '2018-04-01', DATE '2018-07-01'),
        (DATE '2018-07-01', DATE '2018-10-01')
), later AS (
    SELECT cutoff, customer_unique_id, true AS bought, max(uso_credito) AS card,
        sum(ticket_total) AS spent
    FROM ({ORDERS_ENRICHED_SQL}) JOIN quarters
        ON order_purchase_timestamp >= cutoff AND order_purchase_timestamp < next_cutoff
    GROUP BY 1, 2
), next_labels AS (
    SELECT cutoff AS next_cutoff, customer_unique_id, propenso_credito AS next_label FROM snapshots
), lines AS (
    SELECT *, unnest(['REVISAR', 'PREMIUM', 'CANDIDATO', 'POTENCIAL', 'NO_CANDIDATO']) AS segmento
    FROM quarters
)
SELECT cutoff, segmento, count(customer_unique_id) AS customers, count(bought) AS buyers,
    count(*) FILTER (card = 1) AS card_buyers, coalesce(sum(spent), 0) AS later_value,
    count(*) FILTER (propenso_credito = 0) AS not_yet_prone,
    count(*) FILTER (propenso_credito < next_label) AS became_prone,
    card_buyers / greatest(customers, 1) AS card_rate
FROM lines LEFT JOIN ({scores_sql(serving_inputs_sql("FROM snapshots"))}) USING (cutoff, segmento)
LEFT JOIN later USING (cutoff, customer_unique_id)
LEFT JOIN next_labels USING (next_cutoff, customer_unique_id)
GROUP BY cutoff, segmento
"""


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and rank of each segment."""
    return campaigns.segment_distribution(score_stored_profiles(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segmento, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, segmento))::INT AS size_rank
FROM ({SCORED_PROFILES_SQL}) GROUP BY segmento
"""


def segments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, share, mean score and mean maximum ticket by region."""
    return campaigns.segments_by_region(score_stored_profiles(spark, data_dir))


SEGMENTS_BY_REGION_SQL = f"""
SELECT region, segmento, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
    avg(score_credito) AS mean_score, avg(ticket_maximo) AS mean_ticket_maximo
FROM ({SCORED_PROFILES_SQL}) GROUP BY region, segmento
"""


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and candidate counts and the positive rate per 100-point score band."""
    return campaigns.score_bands(score_stored_profiles(spark, data_dir))


SCORE_BANDS_SQL = f"""
SELECT band_start::INT AS band_start, count(score_credito) AS customers,
    count(*) FILTER ({IS_CANDIDATE_SQL}) AS candidates,
    count(*) FILTER (propenso_credito = 1) AS positives,
    avg(probability) AS mean_probability, avg(propenso_credito) AS positive_rate
FROM range(0, 1000, 100) b(band_start)
LEFT JOIN ({SCORED_PROFILES_SQL}) ON band_start = least(score_credito // 100, 9) * 100 GROUP BY 1
"""


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring credit candidates in the profile store."""
    return campaigns.top_candidates(score_stored_profiles(spark, data_dir))


TOP_CANDIDATES_SQL = f"""
SELECT (row_number() OVER ({_ORDER_BY_SCORE_SQL}))::INT AS place, {SCORE_COLUMNS_SQL}
FROM ({SCORED_PROFILES_SQL}) WHERE {IS_CANDIDATE_SQL} QUALIFY place <= 10
"""


def campaign_contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one contact list per region, with every candidate's overall and regional rank."""
    output_dir = scratch_folder(spark, "contact-lists")
    return write_contact_lists(
        spark, store_path(data_dir), model_path(data_dir), output_dir
    )


CONTACT_LISTS_SQL = f"""
SELECT customer_unique_id, region, segmento, score_credito,
    row_number() OVER ({_ORDER_BY_SCORE_SQL}) AS overall_rank,
    row_number() OVER (PARTITION BY region {_ORDER_BY_SCORE_SQL}) AS region_rank
FROM ({SCORED_PROFILES_SQL}) WHERE {IS_CANDIDATE_SQL}
"""


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gains and lift by percentile of customers, in descending score order."""
    return campaigns.cumulative_gains(score_stored_profiles(spark, data_dir))


CAMPAIGN_GAINS_SQL = f"""
WITH buckets AS (
    SELECT bucket, count(*) AS profiles, sum(propenso_credito)::BIGINT AS positives,
        min(score_credito) AS min_score
    FROM (
        SELECT *,
            ceil(100 * row_number() OVER ({_ORDER_BY_SCORE_SQL}) / count(*) OVER ())::INT AS bucket
        FROM ({SCORED_PROFILES_SQL})
    ) GROUP BY bucket
)
SELECT *, (sum(profiles) OVER (ORDER BY bucket))::BIGINT AS cumulative_profiles,
    (sum(positives) OVER (ORDER BY bucket))::BIGINT AS cumulative_positives,
    cumulative_positives / greatest(sum(positives) OVER (), 1) AS captured,
    captured * sum(profiles) OVER () / cumulative_profiles AS lift
FROM buckets
"""


def segment_threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment sizes and reassigned customer counts at thresholds of 20 to 50 percent."""
    return campaigns.threshold_scenarios(
        score_stored_profiles(spark, data_dir), SCENARIO_THRESHOLD_PCTS
    )


THRESHOLD_SCENARIOS_SQL = f"""
SELECT threshold_pct, segmento, count(usual) AS customers,
    count(*) FILTER (usual != segmento) AS moved_in
FROM (
    SELECT *, unnest(['REVISAR', 'PREMIUM', 'CANDIDATO', 'POTENCIAL', 'NO_CANDIDATO']) AS segmento
    FROM unnest([20, 30, 40, 50]) t(threshold_pct)
) LEFT JOIN (
    SELECT threshold_pct, segmento AS usual, {segment_sql("threshold_pct / 100")} AS segmento
    FROM (SELECT *, unnest([20, 30, 40, 50]) AS threshold_pct FROM ({SCORED_PROFILES_SQL}))
) USING (threshold_pct, segmento) GROUP BY 1, 2
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segment transitions between the previous and latest model checkpoints."""
    latest_checkpoints = load_latest_checkpoints(spark, model_path(data_dir), 2)
    profiles = stored_profiles(spark, data_dir)
    return comparisons.segment_migration(
        profiles, old=latest_checkpoints[-1], new=latest_checkpoints[0]
    )


_PREVIOUS_CHECKPOINT_SQL = """
FROM (FROM model_checkpoints ORDER BY epoch_no DESC LIMIT 2) ORDER BY epoch_no LIMIT 1
"""

SEGMENT_MIGRATION_SQL = f"""
SELECT o.segmento AS old_segment, n.segmento AS new_segment, count(*) AS customers,
    avg(n.score_credito - o.score_credito) AS mean_score_change,
    max(abs(n.score_credito - o.score_credito)) AS max_score_change
FROM ({scores_sql(SCORABLE_INPUTS_SQL, _PREVIOUS_CHECKPOINT_SQL)}) o
JOIN ({SCORED_PROFILES_SQL}) n USING (customer_unique_id) GROUP BY 1, 2
"""
