"""Order-level aggregates and the enriched orders table."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.operators import orders
from cartscore.plans.cleaning import (
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_REVIEWS_SQL,
    GEO_BY_ZIP_SQL,
    PRODUCT_CATEGORIES_SQL,
)
from cartscore.sources.tables import PROFILE_SOURCES, read_table, read_tables


def order_items_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, mean and total price, freight and distinct categories per order."""
    tables = read_tables(
        spark, data_dir, ("order_items", "products", "category_translation")
    )
    return orders.summarise_items(*tables.values())


ORDER_ITEMS_SUMMARY_SQL = f"""
SELECT order_id, count(*) AS num_items, avg(price) AS ticket_promedio,
    coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS ticket_total,
    coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DOUBLE AS flete_total,
    count(DISTINCT product_category_name_english) AS categorias_distintas
FROM order_items LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) USING (product_id) GROUP BY order_id
"""


def order_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment method count, max installments, total paid and credit card use per order."""
    return orders.summarise_payments(read_table(spark, data_dir, "order_payments"))


ORDER_PAYMENTS_SUMMARY_SQL = f"""
SELECT order_id, count(DISTINCT payment_type) AS metodos_pago,
    max(payment_installments) AS cuotas_maximas,
    sum(payment_value::DECIMAL(18, 2))::DOUBLE AS valor_total_pagado,
    coalesce(bool_or(payment_type = 'credit_card'), false)::INT AS uso_credito
FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY order_id
"""


def order_reviews_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per order and flag orders with any negative review."""
    return orders.summarise_reviews(read_table(spark, data_dir, "order_reviews"))


ORDER_REVIEWS_SUMMARY_SQL = f"""
SELECT order_id, avg(review_score) AS score_promedio, max(review_negativa) AS review_negativa
FROM ({CLEAN_REVIEWS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
"""


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders with customer data, geolocation and item, payment and review summaries."""
    return orders.enrich_orders(read_tables(spark, data_dir, PROFILE_SOURCES))


ORDERS_ENRICHED_SQL = f"""
SELECT o.order_id, order_purchase_timestamp, dias_entrega, dias_retraso,
    customer_unique_id, customer_zip_code_prefix,
    i.* EXCLUDE (order_id), p.* EXCLUDE (order_id), r.* EXCLUDE (order_id),
    lat_promedio, lng_promedio, region
FROM ({CLEAN_ORDERS_SQL}) o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN ({ORDER_ITEMS_SUMMARY_SQL}) i ON i.order_id = o.order_id
LEFT JOIN ({ORDER_PAYMENTS_SUMMARY_SQL}) p ON p.order_id = o.order_id
LEFT JOIN ({ORDER_REVIEWS_SUMMARY_SQL}) r ON r.order_id = o.order_id
LEFT JOIN ({GEO_BY_ZIP_SQL}) g ON geolocation_zip_code_prefix = customer_zip_code_prefix
"""
