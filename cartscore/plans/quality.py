"""Raw data quality reports: invalid values, referential integrity, duplicates and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.operators import quality
from cartscore.plans.cleaning import (
    PARSED_ORDERS_SQL,
    PARSED_REVIEWS_SQL,
    POINT_REGIONS_SQL,
    PRODUCT_CATEGORIES_SQL,
)
from cartscore.schemas import RAW_TABLE_SCHEMAS
from cartscore.sources.tables import read_tables


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning repairs or drops for each of 11 data quality checks."""
    return quality.count_dirty_rows(read_tables(spark, data_dir, RAW_TABLE_SCHEMAS))


DATA_QUALITY_SQL = f"""
WITH o AS ({PARSED_ORDERS_SQL}), r AS ({PARSED_REVIEWS_SQL}),
checks(check_name, total_rows, affected_rows) AS (
    SELECT 'approval_missing', count(*), count(*) - count(approved) FROM o
    UNION ALL SELECT 'delivery_missing', count(*), count(*) - count(delivered) FROM o
    UNION ALL SELECT 'delivery_negative', count(*), count(*) FILTER (delivered < purchased) FROM o
    UNION ALL SELECT 'time_unreadable', count(*), count(*) FILTER (
        list_count([purchased, approved, shipped, delivered, promised]) < list_count([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ])) FROM o
    UNION ALL SELECT 'payment_reversal', count(*), count(*) FILTER (payment_value < 0)
        FROM order_payments
    UNION ALL SELECT 'installments_low', count(*), count(*) FILTER (payment_installments < 1)
        FROM order_payments
    UNION ALL SELECT 'comment_missing', count(*),
        count(*) - count(nullif(review_comment_message, '')) FROM r
    UNION ALL SELECT 'score_unreadable', count(*), count(*) - count(given) FROM r
    UNION ALL SELECT 'score_out_of_range', count(*), count(*) FILTER (given < 1 OR given > 5) FROM r
    UNION ALL SELECT 'state_unknown', count(*), count(*) FILTER (region = 'Desconocido')
        FROM ({POINT_REGIONS_SQL})
    UNION ALL SELECT 'category_unknown', count(*),
        count(*) FILTER (product_category_name_english = 'unknown') FROM ({PRODUCT_CATEGORIES_SQL})
)
SELECT *, affected_rows / greatest(total_rows, 1) AS share FROM checks
"""


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or unmatched join keys for each of ten table relationships."""
    return quality.check_referential_integrity(
        read_tables(spark, data_dir, RAW_TABLE_SCHEMAS)
    )


KEY_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS from_table, '{target}' AS to_table, count(*) AS total_rows,
        count(*) - count(s.{source_key}) AS null_keys,
        count(s.{source_key}) FILTER (partner IS NULL) AS unmatched_rows,
        count(DISTINCT s.{source_key}) FILTER (partner IS NULL) AS unmatched_keys
    FROM {source} s LEFT JOIN (SELECT DISTINCT {target_key} AS partner FROM {target})
        ON s.{source_key} = partner
    """
    for source, source_key, target, target_key in [
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_payments", "order_id", "shop_orders", "order_id"),
        ("order_reviews", "order_id", "shop_orders", "order_id"),
        ("shop_orders", "order_id", "order_items", "order_id"),
        ("shop_orders", "order_id", "order_payments", "order_id"),
        ("shop_orders", "order_id", "order_reviews", "order_id"),
        ("shop_orders", "customer_id", "shop_customers", "customer_id"),
        ("order_items", "product_id", "products", "product_id"),
        ("order_items", "seller_id", "sellers", "seller_id"),
        (
            "shop_customers",
            "customer_zip_code_prefix",
            "geolocation",
            "geolocation_zip_code_prefix",
        ),
    ]
)


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, distinct keys and the maximum rows per key for each raw table."""
    return quality.count_duplicate_rows(
        read_tables(spark, data_dir, quality.GROUPING_KEYS)
    )


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(*) - count(DISTINCT t) AS repeated_rows, count(DISTINCT {key}) AS distinct_keys,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key}))
            AS max_rows_per_key
    FROM {table} t
    """
    for table, key in [
        ("shop_orders", "order_id"),
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "review_id"),
        ("geolocation", "geolocation_zip_code_prefix"),
    ]
)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers, orders, products and zip prefixes in the raw tables."""
    table_names = [table for table, _ in quality.ENTITIES.values()]
    return quality.estimate_entity_counts(read_tables(spark, data_dir, table_names))
