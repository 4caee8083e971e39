"""Customer behavioural profiles built from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartscore.functions.times import parse_timestamp, timestamp_literal
from cartscore.jobs.deliveries import IncrementalProfileStore
from cartscore.jobs.ingest import backfill_snapshots
from cartscore.operators import comparisons, profiles
from cartscore.plans.cleaning import parse_timestamp_sql
from cartscore.plans.inputs import stored_profiles
from cartscore.plans.orders import ORDERS_ENRICHED_SQL
from cartscore.sources.folders import scratch_folder
from cartscore.sources.tables import PROFILE_SOURCES, read_tables

SNAPSHOT_CUTOFFS = (
    date(2018, 1, 1),
    date(2018, 4, 1),
    date(2018, 7, 1),
    date(2018, 10, 1),
)
INITIAL_LOAD_END = date(2018, 7, 1)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 behavioural metrics per customer, leaving missing values null."""
    orders_df = profiles.build_joined_orders(
        read_tables(spark, data_dir, PROFILE_SOURCES)
    )
    return profiles.derive_history_metrics(
        profiles.aggregate_customer_totals(orders_df)
    )


_HISTORY_COLUMNS_SQL = """
    customer_unique_id, count(*) AS total_ordenes,
    sum(round(100 * ticket_total)) / (100 * count(ticket_total)) AS ticket_promedio_historico,
    max(ticket_total) AS ticket_maximo,
    max(cuotas_maximas)::DOUBLE AS cuotas_maximas_historico,
    max(uso_credito)::DOUBLE AS uso_credito_historico,
    avg(score_promedio) AS score_promedio_historico,
    coalesce(sum(review_negativa), 0)::DOUBLE AS reviews_negativas,
    avg(dias_entrega) AS dias_entrega_promedio, avg(dias_retraso) AS retrasos_promedio,
    coalesce(sum(categorias_distintas), 0)::DOUBLE AS categorias_exploradas,
    arg_min(region, order_id) AS region,
    min(order_purchase_timestamp) AS primera_compra, max(order_purchase_timestamp) AS ultima_compra
"""

CUSTOMER_HISTORY_SQL = f"""
SELECT {_HISTORY_COLUMNS_SQL} FROM ({ORDERS_ENRICHED_SQL})
WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles with history metrics, tenure, recency and credit propensity label."""
    return profiles.build_profiles(read_tables(spark, data_dir, PROFILE_SOURCES))


def profiles_sql(orders_with_cutoff_sql: str) -> str:
    """Build the DuckDB query that aggregates enriched orders into profiles per `cutoff`."""
    return f"""
    SELECT cutoff, customer_unique_id, total_ordenes,
        coalesce(COLUMNS('_(historico|maximo|negativas|promedio|exploradas)$'), 0),
        region, primera_compra, ultima_compra,
        greatest(floor(epoch(cutoff - primera_compra) / 86400), 0)::INT AS antiguedad_dias,
        greatest(floor(epoch(cutoff - ultima_compra) / 86400), 0)::INT AS dias_desde_ultima_compra,
        coalesce(uso_credito_historico = 1 AND total_ordenes >= 2 AND splurged, false)::INT
            AS propenso_credito
    FROM (
        SELECT cutoff, {_HISTORY_COLUMNS_SQL},
            max(ticket_total::DECIMAL(18, 2)) * count(ticket_total)
                > 1.5 * sum(ticket_total::DECIMAL(18, 2)) AS splurged
        FROM ({orders_with_cutoff_sql})
        WHERE customer_unique_id IS NOT NULL GROUP BY cutoff, customer_unique_id
    )"""


CUSTOMER_PROFILES_SQL = f"""
SELECT * EXCLUDE (cutoff)
FROM ({profiles_sql(f"SELECT *, DATE '2018-10-01' AS cutoff FROM ({ORDERS_ENRICHED_SQL})")})
"""


def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill profile snapshots as of the start of each quarter of 2018, partitioned by cutoff."""
    return backfill_snapshots(
        spark, data_dir, scratch_folder(spark, "snapshots"), SNAPSHOT_CUTOFFS
    )


PROFILE_SNAPSHOTS_SQL = profiles_sql(f"""
    SELECT * FROM ({ORDERS_ENRICHED_SQL})
    JOIN unnest(['2018-01-01', '2018-04-01', '2018-07-01', '2018-10-01']::DATE[]) c(cutoff)
        ON order_purchase_timestamp < cutoff
""")


def incremental_profile_merge(
    spark: SparkSession, data_dir: str, first_delivery_end: date = INITIAL_LOAD_END
) -> DataFrame:
    """Build a store from orders and reviews before `first_delivery_end`, then merge in the rest.

    The result matches a full rebuild and marks each profile as `inserted`, `updated` or `kept`.
    """
    raw_tables = read_tables(spark, data_dir, PROFILE_SOURCES)
    ts_cols = {
        "shop_orders": "order_purchase_timestamp",
        "order_reviews": "review_answer_timestamp",
    }
    initial, incremental = {}, {}
    for table, ts_col in ts_cols.items():
        is_initial = (
            parse_timestamp(col(ts_col)) < timestamp_literal(first_delivery_end)
        ).eqNullSafe(True)
        initial[table], incremental[table] = raw_tables[table].filter(
            is_initial
        ), raw_tables[table].filter(~is_initial)
    store = IncrementalProfileStore(spark, scratch_folder(spark, "profiles"))
    store.build(raw_tables | initial)
    store.merge(
        raw_tables | initial,
        incremental["shop_orders"],
        incremental["order_reviews"],
        number=1,
    )
    return store.read()


MERGED_PROFILES_SQL = f"""
WITH late AS (
    SELECT DISTINCT order_id, true AS reviewed_late FROM order_reviews
    WHERE ({parse_timestamp_sql("review_answer_timestamp")} < DATE '2018-07-01') IS NOT TRUE
), deliveries AS (
    SELECT customer_unique_id, (order_purchase_timestamp < DATE '2018-07-01') IS TRUE AS early,
        reviewed_late IS TRUE AS reviewed_late
    FROM ({ORDERS_ENRICHED_SQL}) LEFT JOIN late USING (order_id)
), actions AS (
    SELECT customer_unique_id, CASE WHEN NOT bool_or(early) THEN 'inserted'
        WHEN bool_or(NOT early OR reviewed_late) THEN 'updated' ELSE 'kept' END AS merge_action
    FROM deliveries GROUP BY 1
)
SELECT * FROM ({CUSTOMER_PROFILES_SQL}) JOIN actions USING (customer_unique_id)
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the credit propensity label across customers in the raw tables."""
    table_names = ("shop_customers", "shop_orders", "order_items", "order_payments")
    return profiles.compute_label_distribution(
        profiles.build_credit_labels(read_tables(spark, data_dir, table_names))
    )


LABEL_DISTRIBUTION_SQL = f"""
SELECT propenso_credito, count(customer_unique_id) AS customers,
    100 * customers / greatest(sum(customers) OVER (), 1) AS percent
FROM unnest([0, 1]) l(propenso_credito) LEFT JOIN ({CUSTOMER_PROFILES_SQL}) USING (propenso_credito)
GROUP BY propenso_credito
"""


def customer_freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's actual freight-to-order-value ratio (zero for stored profiles)."""
    table_names = ("shop_customers", "shop_orders", "order_items")
    return profiles.compute_freight_ratios(read_tables(spark, data_dir, table_names))


FREIGHT_RATIO_SQL = f"""
SELECT customer_unique_id, coalesce(avg(flete_total), 0) AS flete_promedio,
    coalesce(avg(ticket_total), 0) AS ticket_promedio_historico,
    flete_promedio / greatest(ticket_promedio_historico, 1) AS ratio_flete_ticket
FROM ({ORDERS_ENRICHED_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""


def region_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored profiles by region: credit propensity, order value, card use, delivery time."""
    return comparisons.region_behaviour(stored_profiles(spark, data_dir))


REGION_BEHAVIOUR_SQL = """
SELECT coalesce(region, 'Desconocido') AS region, count(*) AS customers,
    sum(propenso_credito)::BIGINT AS positives, avg(propenso_credito) AS positive_rate,
    avg(ticket_promedio_historico) AS mean_ticket,
    median(ticket_promedio_historico) AS median_ticket,
    avg(uso_credito_historico) AS card_share, avg(dias_entrega_promedio) AS mean_delivery_days
FROM stored_profiles GROUP BY 1
"""
