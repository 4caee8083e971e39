"""Cleaning queries for the individual raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartscore.operators import cleaning, quality
from cartscore.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps, impute missing approval times and add delivery and delay days."""
    return cleaning.clean_orders(read_table(spark, data_dir, "shop_orders"))


def parse_timestamp_sql(column: str) -> str:
    """Build a DuckDB expression that parses a string column in the export timestamp format."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"""


PARSED_ORDERS_SQL = f"""
SELECT *,
    {parse_timestamp_sql("order_purchase_timestamp")} AS purchased,
    {parse_timestamp_sql("order_approved_at")} AS approved,
    {parse_timestamp_sql("order_delivered_carrier_date")} AS shipped,
    {parse_timestamp_sql("order_delivered_customer_date")} AS delivered,
    {parse_timestamp_sql("order_estimated_delivery_date")} AS promised
FROM shop_orders
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
    purchased AS order_purchase_timestamp,
    coalesce(approved, purchased) AS order_approved_at,
    shipped AS order_delivered_carrier_date,
    delivered AS order_delivered_customer_date,
    promised AS order_estimated_delivery_date,
    CASE WHEN delivered >= purchased
        THEN floor(epoch(delivered - purchased) / 86400)::INT END AS dias_entrega,
    CASE WHEN delivered < promised THEN 0
        ELSE floor(epoch(delivered - promised) / 86400)::INT END AS dias_retraso
FROM ({PARSED_ORDERS_SQL})
"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with scores clamped to 1-5, a negative review flag and non-null text."""
    reviews = cleaning.clean_reviews(read_table(spark, data_dir, "order_reviews"))
    return reviews.drop("review_creation_date", "review_answer_timestamp")


DECIMAL_PATTERN_SQL = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"

PARSED_REVIEWS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(review_score, {DECIMAL_PATTERN_SQL})
    THEN try_cast(trim(review_score) AS DOUBLE) END AS given
FROM order_reviews
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id,
    CASE WHEN given < 1 THEN 1 WHEN given > 5 THEN 5 ELSE coalesce(given, 3) END AS review_score,
    coalesce(review_comment_title, '') AS review_comment_title,
    coalesce(review_comment_message, '') AS review_comment_message,
    coalesce(given <= 2, false)::INT AS review_negativa
FROM ({PARSED_REVIEWS_SQL})
"""


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payment reversals, log their count and enforce a minimum of one installment."""
    payments = read_table(spark, data_dir, "order_payments")
    reversal_count = payments.filter(
        quality.payment_faults()["payment_reversal"]
    ).count()
    log.info("Dropping %d payment reversals.", reversal_count)
    return cleaning.clean_payments(payments)


CLEAN_PAYMENTS_SQL = """
SELECT * REPLACE (
    CASE WHEN payment_installments < 1 THEN 1 ELSE payment_installments END AS payment_installments
)
FROM order_payments WHERE payment_value >= 0
"""


def state_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's macro-region and its geolocation point and distinct zip prefix counts."""
    return quality.summarise_state_coverage(read_table(spark, data_dir, "geolocation"))


POINT_REGIONS_SQL = """
SELECT *, CASE
    WHEN geolocation_state IN ('AM', 'RR', 'AP', 'PA', 'TO', 'RO', 'AC') THEN 'Norte'
    WHEN geolocation_state IN ('MA', 'PI', 'CE', 'RN', 'PE', 'PB', 'SE', 'AL', 'BA') THEN 'Nordeste'
    WHEN geolocation_state IN ('MT', 'MS', 'GO', 'DF') THEN 'Centro-Oeste'
    WHEN geolocation_state IN ('SP', 'RJ', 'MG', 'ES') THEN 'Sudeste'
    WHEN geolocation_state IN ('PR', 'SC', 'RS') THEN 'Sul'
    ELSE 'Desconocido' END AS region
FROM geolocation
"""

STATE_REGIONS_SQL = f"""
SELECT geolocation_state, region, count(*) AS points,
    count(DISTINCT geolocation_zip_code_prefix) AS zip_prefixes
FROM ({POINT_REGIONS_SQL}) GROUP BY ALL
"""


def geo_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates and a single region for each zip prefix."""
    return cleaning.locate_zip_prefixes(read_table(spark, data_dir, "geolocation"))


GEO_BY_ZIP_SQL = f"""
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat_promedio,
    avg(geolocation_lng) AS lng_promedio, min(region) AS region
FROM ({POINT_REGIONS_SQL}) WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its English category name, defaulting to `unknown`."""
    return cleaning.categorise_products(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
    )


PRODUCT_CATEGORIES_SQL = """
SELECT product_id, product_category_name,
    coalesce(product_category_name_english, 'unknown') AS product_category_name_english
FROM products LEFT JOIN category_translation USING (product_category_name)
"""
