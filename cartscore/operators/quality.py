"""Data quality reports for the raw exports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from cartscore.functions.columns import explode_rows, named
from cartscore.functions.numbers import safe_divide
from cartscore.functions.regions import UNKNOWN_REGION, state_to_region
from cartscore.functions.times import parse_timestamp
from cartscore.operators import cleaning
from cartscore.operators.skew import COPIES_COL, collapse_duplicates
from cartscore.schemas import ORDER_TIMESTAMP_COLUMNS, CUSTOMER_KEY

_ORDER_DETAIL_TABLES = ("order_items", "order_payments", "order_reviews")

# (source, target) table pairs per join key. Every source row should have a match in the target.
KEY_RELATIONSHIPS = {
    "order_id": [
        *((table, "shop_orders") for table in _ORDER_DETAIL_TABLES),
        *(("shop_orders", table) for table in _ORDER_DETAIL_TABLES),
    ],
    "customer_id": [("shop_orders", "shop_customers")],
    "product_id": [("order_items", "products")],
    "seller_id": [("order_items", "sellers")],
    "zip_code_prefix": [("shop_customers", "geolocation")],
}
_KEY_COLUMNS = {
    ("shop_customers", "zip_code_prefix"): "customer_zip_code_prefix",
    ("geolocation", "zip_code_prefix"): "geolocation_zip_code_prefix",
}

# The grouping key for each table that may contain duplicates.
GROUPING_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
    "geolocation": "geolocation_zip_code_prefix",
}

# Entities to count before a build, each with its source table and key column.
ENTITIES = {
    "people": ("shop_customers", CUSTOMER_KEY),
    "orders": ("shop_orders", "order_id"),
    "products_sold": ("order_items", "product_id"),
    "orders_reviewed": ("order_reviews", "order_id"),
    "zip_prefixes": ("geolocation", "geolocation_zip_code_prefix"),
}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def count_missing_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for every column of every table."""

    def build_report(table: str, df: DataFrame) -> DataFrame:
        null_counts = ", ".join(
            f"'{name}', count(*) - count({name})" for name in df.columns
        )
        return df.selectExpr(
            "count(*) AS row_count", f"map({null_counts}) AS nulls"
        ).selectExpr(
            f"'{table}' AS table_name",
            "row_count",
            "explode(nulls) AS (column_name, null_count)",
        )

    reports = _union_reports(build_report(table, df) for table, df in raw.items())
    return reports.select("table_name", "column_name", "row_count", "null_count")


def count_violations(rows: DataFrame, **faults: Column) -> DataFrame:
    """Return `total_rows` and `affected_rows` for each named check, using a single scan."""
    counts = rows.agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in faults.items()),
    )
    unpivoted = counts.unpivot(
        "total_rows", list(faults), "check_name", "affected_rows"
    )
    return unpivoted.select("check_name", "total_rows", "affected_rows")


def order_faults() -> dict[str, Column]:
    """Return the violation conditions for raw orders, keyed by check name."""
    timestamps = {name: parse_timestamp(col(name)) for name in ORDER_TIMESTAMP_COLUMNS}
    delivered_ts = timestamps["order_delivered_customer_date"]
    parse_failures = (isnotnull(name) & isnull(ts) for name, ts in timestamps.items())
    return {
        "approval_missing": timestamps["order_approved_at"].isNull(),
        "delivery_missing": delivered_ts.isNull(),
        "delivery_negative": delivered_ts < timestamps["order_purchase_timestamp"],
        "time_unreadable": reduce(or_, parse_failures),
    }


def payment_faults() -> dict[str, Column]:
    """Return the violation conditions for raw payments, keyed by check name."""
    return {
        "payment_reversal": expr("payment_value < 0"),
        "installments_low": expr("payment_installments < 1"),
    }


def review_quality_checks() -> dict[str, Column]:
    """Return the violation conditions for raw reviews, keyed by check name."""
    score = cleaning.parse_review_score()
    return {
        "comment_missing": expr("coalesce(review_comment_message, '') = ''"),
        "score_unreadable": score.isNull(),
        "score_out_of_range": ~score.between(
            cleaning.MIN_REVIEW_SCORE, cleaning.MAX_REVIEW_SCORE
        ),
    }


def count_dirty_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows affected by each data quality issue that cleaning repairs or drops."""
    categories = cleaning.categorise_products(
        raw["products"], raw["category_translation"]
    )
    is_unknown_category = (
        col("product_category_name_english") == cleaning.UNKNOWN_CATEGORY
    )
    is_unknown_region = state_to_region(col("geolocation_state")) == UNKNOWN_REGION
    reports = [
        count_violations(raw["shop_orders"], **order_faults()),
        count_violations(raw["order_payments"], **payment_faults()),
        count_violations(raw["order_reviews"], **review_quality_checks()),
        count_violations(raw["geolocation"], state_unknown=is_unknown_region),
        count_violations(categories, category_unknown=is_unknown_category),
    ]
    return _union_reports(reports).withColumn(
        "share", safe_divide("affected_rows", "total_rows")
    )


def check_referential_integrity(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null or unmatched key for each table pair in `KEY_RELATIONSHIPS`.

    No joins are needed. All tables that share a join key are counted per key in one aggregation,
    so hot keys are reduced map-side and the six order relationships share one shuffle.
    """
    return _union_reports(
        _check_key_integrity(raw, key, pairs)
        for key, pairs in KEY_RELATIONSHIPS.items()
    )


def _check_key_integrity(
    raw: Mapping[str, DataFrame], key: str, table_pairs: list[tuple[str, str]]
) -> DataFrame:
    tables = sorted({table for pair in table_pairs for table in pair})
    key_occurrences = _union_reports(
        raw[table].selectExpr(
            f"{_KEY_COLUMNS.get((table, key), key)} AS key", f"{index} AS seen"
        )
        for index, table in enumerate(tables)
    )
    rows_per_key = key_occurrences.groupBy("key").agg(
        *named(
            **{table: f"count_if(seen = {index})" for index, table in enumerate(tables)}
        )
    )

    def build_report_row(source: str, target: str) -> dict[str, Column | str]:
        unmatched = f"key IS NOT NULL AND {source} > 0 AND {target} = 0"
        return {
            "from_table": source,
            "to_table": target,
            "total_rows": expr(f"coalesce(sum({source}), 0)"),
            "null_keys": expr(f"coalesce(sum({source}) FILTER (WHERE key IS NULL), 0)"),
            "unmatched_rows": expr(
                f"coalesce(sum({source}) FILTER (WHERE {unmatched}), 0)"
            ),
            "unmatched_keys": expr(f"count_if({unmatched})"),
        }

    return rows_per_key.agg(
        explode_rows(build_report_row(*pair) for pair in table_pairs)
    )


def count_duplicate_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Report exact duplicates and key distribution for each table in `GROUPING_KEYS`."""

    def build_report(table: str, key: str) -> DataFrame:
        key_counts = (
            collapse_duplicates(raw[table])
            .groupBy(key)
            .agg(*named(all_rows=f"sum({COPIES_COL})", variants="count(*)"))
        )
        return key_counts.agg(
            *named(
                table_name=lit(table),
                total_rows="coalesce(sum(all_rows), 0)",
                distinct_rows="coalesce(sum(variants), 0)",
                repeated_rows="coalesce(sum(all_rows - variants), 0)",
                distinct_keys=f"count({key})",
                max_rows_per_key=f"coalesce(max(all_rows) FILTER (WHERE {key} IS NOT NULL), 0)",
            )
        )

    return _union_reports(
        build_report(table, key) for table, key in GROUPING_KEYS.items()
    )


def estimate_entity_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of each entity in `ENTITIES`. Only HLL sketches are shuffled."""

    def build_report(entity: str, table: str, column: str) -> DataFrame:
        # Hash the key first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
        return (
            raw[table]
            .filter(isnotnull(column))
            .agg(
                *named(
                    entity=lit(entity),
                    rows_with_key="count(*)",
                    distinct_estimate=hll_sketch_estimate(sketch),
                )
            )
        )

    return _union_reports(
        build_report(entity, *source) for entity, source in ENTITIES.items()
    )


def summarise_state_coverage(geolocation: DataFrame) -> DataFrame:
    """Return the region, point count and distinct zip prefix count for each state code."""
    return geolocation.groupBy("geolocation_state").agg(
        *named(
            region=state_to_region(col("geolocation_state")),
            points="count(*)",
            zip_prefixes="count(DISTINCT geolocation_zip_code_prefix)",
        )
    )
