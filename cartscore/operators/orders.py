"""Per-order summaries, and the wide table that joins them to orders, customers and locations."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cartscore.functions.columns import named, string_array_literal
from cartscore.functions.numbers import sum_money
from cartscore.operators import cleaning, skew
from cartscore.schemas import CUSTOMER_KEY
from cartscore.session import run_in_parallel

# Broadcast row limits for the category and zip prefix lookups; larger lookups are shuffled.
FEW_CATEGORIES = 500
FEW_PREFIXES = 200_000

_ORDER_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "dias_entrega",
    "dias_retraso",
)
_ZIP_PREFIX_COL = "customer_zip_code_prefix"
_REVIEW_AGGREGATES = {
    "score_promedio": "avg(review_score)",
    "review_negativa": "max(review_negativa)",
}


def _item_amount_aggregates() -> list[Column]:
    return named(
        num_items="count(*)",
        ticket_promedio=try_divide(sum_money("price"), count("price")),
        ticket_total=sum_money("price"),
        flete_total=sum_money("freight_value"),
    )


def summarise_amounts(items: DataFrame) -> DataFrame:
    """Compute the item count, mean and total price, and total freight per order."""
    return items.groupBy("order_id").agg(*_item_amount_aggregates())


def summarise_items(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Extend `summarise_amounts` with a distinct category count that ignores unmatched products."""
    categories, count_distinct = _prepare_category_count(products, translations)
    hot_products = skew.find_hot_keys(items, "product_id")
    return (
        skew.salted_join(
            items, categories, "product_id", hot_products, spread_by="order_id"
        )
        .groupBy("order_id")
        .agg(*_item_amount_aggregates(), *named(categorias_distintas=count_distinct))
    )


def _prepare_category_count(
    products: DataFrame, translations: DataFrame
) -> tuple[DataFrame, str]:
    """Return a product `category` lookup and the SQL aggregate that counts distinct categories.

    A distinct count needs an extra shuffle. To avoid it, low-cardinality categories are encoded
    as integers and aggregated into a bitmap of 64-bit words per group.
    """
    english_name = col("product_category_name_english")
    translated = translations.select(english_name).take(FEW_CATEGORIES + 1)
    if len(translated) > FEW_CATEGORIES:
        categorised = cleaning.categorise_products(products, translations)
        return (
            categorised.select("product_id", english_name.alias("category")),
            "count(DISTINCT category)",
        )
    names = sorted(
        {cleaning.UNKNOWN_CATEGORY, *(name for (name,) in translated)} - {None}
    )
    encoded = cleaning.categorise_products(products, broadcast(translations)).select(
        "product_id",
        array_position(string_array_literal(names), english_name)
        .cast("int")
        .alias("category"),
    )
    bit_count_expr = " + ".join(
        f"bit_count(bit_or(if(category DIV 64 = {word}, shiftleft(1L, category), 0)))"
        for word in range(len(names) // 64 + 1)
    )
    return encoded, f"bigint({bit_count_expr})"


def summarise_payments(payments: DataFrame) -> DataFrame:
    """Compute the payment method count, max installments, total paid and credit card use per order."""
    # Streaming does not support distinct counts, so keep the set of payment types in state instead.
    method_count = (
        "CAST(size(collect_set(payment_type)) AS BIGINT)"
        if payments.isStreaming
        else "count(DISTINCT payment_type)"
    )
    return (
        cleaning.clean_payments(payments)
        .groupBy("order_id")
        .agg(
            *named(
                metodos_pago=method_count,
                cuotas_maximas="max(payment_installments)",
                valor_total_pagado=sum_money("payment_value"),
                uso_credito="max(if(payment_type = 'credit_card', 1, 0))",
            )
        )
    )


def _group_reviews_by_order(reviews: DataFrame) -> GroupedData:
    return cleaning.score_reviews(reviews.filter("order_id IS NOT NULL")).groupBy(
        "order_id"
    )


def summarise_reviews(reviews: DataFrame) -> DataFrame:
    """Compute each order's mean review score and flag orders with any negative review."""
    return _group_reviews_by_order(reviews).agg(*named(**_REVIEW_AGGREGATES))


def build_review_deltas(
    existing_reviews: DataFrame, late_reviews: DataFrame
) -> DataFrame:
    """Return the old (`sign` -1) and new (`sign` 1) summary of each order with a late review."""
    reviews = existing_reviews.withColumn("late", lit(False)).unionByName(
        late_reviews.withColumn("late", lit(True))
    )
    old_aggs = {
        name: f"{agg} FILTER (WHERE NOT late)"
        for name, agg in _REVIEW_AGGREGATES.items()
    }
    old = struct(named(sign="-1", **old_aggs))
    new = struct(named(sign="1", **_REVIEW_AGGREGATES))
    return _group_reviews_by_order(reviews).agg(
        inline(when(bool_or("late"), array(old, new)))
    )


def locate_buyers(
    customers: DataFrame, points: DataFrame, place: Sequence[str]
) -> DataFrame:
    """Return each buyer's customer key and zip prefix, with the location columns listed in `place`."""
    locations = cleaning.locate_zip_prefixes(points, place).selectExpr(
        f"geolocation_zip_code_prefix AS {_ZIP_PREFIX_COL}", *place
    )
    joined = skew.lookup_join(
        customers, locations, _ZIP_PREFIX_COL, FEW_PREFIXES, spread_by="customer_id"
    )
    return joined.selectExpr("customer_id", CUSTOMER_KEY, *locations.columns)


@dataclass(frozen=True)
class OrderLookups:
    """Lookup tables for orders: buyers, unique by `customer_id`, and summaries, unique by `order_id`."""

    buyers: DataFrame
    summaries: Sequence[DataFrame]

    def __iter__(self) -> Iterator[DataFrame]:
        return iter([self.buyers, *self.summaries])

    @classmethod
    def from_raw(
        cls, raw: Mapping[str, DataFrame], place: Sequence[str] = ("region",)
    ) -> Self:
        """Build the lookups from the raw tables other than the orders table."""
        buyers_job = partial(
            locate_buyers, raw["shop_customers"], raw["geolocation"], place
        )
        items_job = partial(
            summarise_items,
            raw["order_items"],
            raw["products"],
            raw["category_translation"],
        )
        buyers, item_summary = run_in_parallel(
            raw["order_items"].sparkSession, [buyers_job, items_job]
        )
        payment_summary = summarise_payments(raw["order_payments"])
        return cls(
            buyers,
            [item_summary, payment_summary, summarise_reviews(raw["order_reviews"])],
        )

    def in_key_order(self) -> Self:
        """Return the lookups sorted by key, with the summaries merged into one row per order.

        The shuffle that sorts the summaries also co-locates them, so no join is needed.
        """
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), self.summaries
        )
        aggregates = (F.max(name).alias(name) for name in unioned.columns[1:])
        summary = (
            unioned.repartitionByRange("order_id").groupBy("order_id").agg(*aggregates)
        )
        buyers = self.buyers.orderBy("customer_id")
        return type(self)(buyers, [summary.sortWithinPartitions("order_id")])

    def needed_by(self, orders: DataFrame) -> Self:
        """Prefilter the lookups to roughly the keys in `orders`, reducing shuffle for small batches."""
        filter_jobs = (
            partial(skew.key_filter, orders, key) for key in ("customer_id", "order_id")
        )
        buyer_filter, order_filter = run_in_parallel(orders.sparkSession, filter_jobs)
        return type(self)(
            buyer_filter(self.buyers), [*map(order_filter, self.summaries)]
        )


def join_orders(
    orders: DataFrame, buyers: DataFrame, *summaries: DataFrame
) -> DataFrame:
    """Clean raw orders and join them to their buyer and summaries; unmatched columns are null.

    Each row is weighted by `copies`. If any `order_id` is a hot key, duplicates are collapsed first,
    at the cost of a shuffle. This removes the `order_id` skew from the joins, which can then reuse
    the existing partitioning of the summaries.
    """
    return _build_order_join(orders, buyers, *summaries)[0]


def _build_order_join(
    orders: DataFrame, buyers: DataFrame, *summaries: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the result of `join_orders` and whether duplicates were collapsed."""
    hot_buyers, hot_orders = skew.find_hot_keys_by_column(
        orders, ["customer_id", "order_id"]
    )
    joined = _join_summaries(orders, *summaries, fold=bool(hot_orders))
    return _join_buyers(joined, buyers, hot_buyers), bool(hot_orders)


def build_order_deltas(
    existing: Mapping[str, DataFrame],
    orders: DataFrame,
    reviews: DataFrame,
    lookups: OrderLookups | None = None,
) -> DataFrame:
    """Compute the deltas that new orders and reviews make to `join_orders` over `existing` raw tables.

    An existing order with a new review yields two rows: a retraction with negative `copies`, and
    the updated row. The existing tables are scanned, but only affected rows are shuffled.

    Precomputed `lookups` avoid summarising those tables again. They exclude the new reviews, so new
    orders then receive review deltas just like existing ones.
    """
    candidates = (
        existing["shop_orders"].unionByName(orders)
        if lookups
        else existing["shop_orders"]
    )
    reviewed_orders = skew.prefilter(candidates, reviews, "order_id")
    existing_reviews = skew.prefilter(existing["order_reviews"], reviews, "order_id")
    affected_orders = orders.unionByName(reviewed_orders)
    if lookups:
        buyers, *summaries = lookups.needed_by(affected_orders)
    else:
        order_tables = ("order_items", "order_payments", "order_reviews")
        filtered = {
            table: skew.prefilter(existing[table], orders, "order_id")
            for table in order_tables
        }
        overrides = {
            "shop_customers": skew.prefilter(
                existing["shop_customers"], affected_orders, "customer_id"
            ),
            "order_reviews": filtered["order_reviews"].unionByName(reviews),
        }
        buyers, *summaries = OrderLookups.from_raw(
            {**existing, **filtered, **overrides}
        )
    review_deltas = (
        _join_summaries(reviewed_orders, build_review_deltas(existing_reviews, reviews))
        .filter("sign IS NOT NULL")
        .withColumn(skew.COPIES_COL, expr(f"sign * {skew.COPIES_COL}"))
    )
    deltas = _join_summaries(orders, *summaries).unionByName(
        review_deltas, allowMissingColumns=True
    )
    return _join_buyers(
        deltas, buyers, skew.find_hot_keys(affected_orders, "customer_id")
    )


def _join_buyers(
    joined: DataFrame, buyers: DataFrame, hot_keys: Sequence[str]
) -> DataFrame:
    return skew.salted_join(
        joined, buyers, "customer_id", hot_keys, spread_by="order_id"
    )


def _join_summaries(
    orders: DataFrame, *summaries: DataFrame, fold: bool = True
) -> DataFrame:
    facts = cleaning.clean_orders(orders).selectExpr("customer_id", *_ORDER_COLUMNS)
    joined = (
        skew.collapse_duplicates(facts)
        if fold
        else facts.selectExpr("*", f"1L AS {skew.COPIES_COL}")
    )
    for summary in summaries:
        joined = joined.join(summary, "order_id", "left")
    return joined


def enrich_orders(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Build the wide order table with one row per raw order row, including duplicates."""
    location_cols = ("lat_promedio", "lng_promedio", "region")
    lookups = OrderLookups.from_raw(raw, location_cols)
    summary_cols = [
        name for summary in lookups.summaries for name in summary.columns[1:]
    ]
    joined, is_collapsed = _build_order_join(raw["shop_orders"], *lookups)
    enriched = skew.explode_copies(joined, "order_id") if is_collapsed else joined
    return enriched.selectExpr(
        *_ORDER_COLUMNS, CUSTOMER_KEY, _ZIP_PREFIX_COL, *summary_cols, *location_cols
    )
