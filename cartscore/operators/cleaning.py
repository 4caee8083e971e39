"""Cleaning transformations for the raw exports. All but `locate_zip_prefixes` support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cartscore.functions.columns import indicator, named
from cartscore.functions.numbers import clip_lower, parse_decimal
from cartscore.functions.regions import region_index_to_name, state_to_region_index
from cartscore.functions.times import elapsed_days, parse_timestamp
from cartscore.schemas import ORDER_TIMESTAMP_COLUMNS

# The valid score range, the default for unparseable scores, and the highest score considered negative.
MIN_REVIEW_SCORE = 1.0
MAX_REVIEW_SCORE = 5.0
NEUTRAL_REVIEW_SCORE = 3.0
NEGATIVE_REVIEW_THRESHOLD = 2.0

UNKNOWN_CATEGORY = "unknown"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the order timestamps and add the delivery time and delay in days.

    A missing approval time defaults to the purchase time. A delivery before the purchase is a
    data error and yields a null delivery time; an early delivery has a delay of 0.
    """
    purchased = col("order_purchase_timestamp")
    delivered = col("order_delivered_customer_date")
    estimated = col("order_estimated_delivery_date")
    parsed = orders.withColumns(
        {name: parse_timestamp(col(name)) for name in ORDER_TIMESTAMP_COLUMNS}
    )
    return parsed.withColumns(
        {
            "order_approved_at": coalesce("order_approved_at", purchased),
            "dias_entrega": when(
                delivered >= purchased, elapsed_days(purchased, delivered)
            ),
            "dias_retraso": clip_lower(elapsed_days(estimated, delivered), 0),
        }
    )


def parse_review_score() -> Column:
    """Parse `review_score` as a number without checking its range; return null if unparseable."""
    return parse_decimal(col("review_score").cast("string"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Clip scores to the valid range, flag negative reviews and fill null text with empty strings."""
    return score_reviews(reviews).fillna(
        "", ["review_comment_title", "review_comment_message"]
    )


def score_reviews(reviews: DataFrame) -> DataFrame:
    """Clean scores and flag negative reviews. Unlike `clean_reviews`, this needs no text columns."""
    score = coalesce(parse_review_score(), lit(NEUTRAL_REVIEW_SCORE))
    clipped_score = least(greatest(score, lit(MIN_REVIEW_SCORE)), lit(MAX_REVIEW_SCORE))
    return reviews.withColumn("review_score", clipped_score).withColumn(
        "review_negativa", indicator(col("review_score") <= NEGATIVE_REVIEW_THRESHOLD)
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop reversals and payments with a null value, and clip installments to a minimum of 1."""
    return payments.filter("payment_value >= 0").withColumn(
        "payment_installments", clip_lower(col("payment_installments"), 1)
    )


def categorise_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category, defaulting to `unknown` if there is no translation."""
    english_col = "product_category_name_english"
    return (
        products.join(translations, "product_category_name", "left")
        .select("product_id", "product_category_name", english_col)
        .fillna(UNKNOWN_CATEGORY, english_col)
    )


def locate_zip_prefixes(
    points: DataFrame,
    location_cols: Sequence[str] = ("lat_promedio", "lng_promedio", "region"),
) -> DataFrame:
    """Aggregate to mean coordinates and one region per zip prefix, as selected by `location_cols`.

    If a prefix spans several regions, the alphabetically first is used. Regions are compared by
    index because a string aggregate would force Spark to sort this table, the largest input.
    """
    aggregates = {
        "lat_promedio": "avg(geolocation_lat)",
        "lng_promedio": "avg(geolocation_lng)",
        "region": region_index_to_name(
            F.min(state_to_region_index(col("geolocation_state")))
        ),
    }
    return (
        points.filter("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy("geolocation_zip_code_prefix")
        .agg(*named(**{name: aggregates[name] for name in location_cols}))
    )
