"""Behavioural profiles: one labelled row per customer.

Orders are first aggregated into *totals*: sums, counts, minimums and maximums that can be merged in
any order. A profile is a projection of a customer's totals. Full builds, snapshots, incremental
loads and streams all share this path, and map-side aggregation handles customers with many orders.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from cartscore.functions.columns import explode_rows, indicator, named
from cartscore.functions.numbers import clip_lower, to_cents, safe_divide
from cartscore.functions.times import elapsed_days, timestamp_literal
from cartscore.operators.orders import (
    OrderLookups,
    join_orders,
    summarise_amounts,
    summarise_payments,
)
from cartscore.schemas import LABEL_COL, MEASURES, CUSTOMER_KEY, PROFILE_SCHEMA

# Default reference date for tenure and recency.
DEFAULT_CUTOFF = date(2018, 10, 1)


class AggregateSpec(NamedTuple):
    """A total's data type, aggregate function and input expression over `join_orders` rows."""

    kind: str
    fold: str
    contribution: str


TOTAL_SPECS = {
    "orders": AggregateSpec("bigint", "sum", "copies"),
    "ticket_sum": AggregateSpec(
        "decimal(38)", "sum", "CAST(copies AS DECIMAL(17)) * ticket_cents"
    ),
    "ticket_count": AggregateSpec(
        "bigint", "sum", "if(ticket_cents IS NULL, 0, copies)"
    ),
    "ticket_max": AggregateSpec("bigint", "max", "ticket_cents"),
    "freight_sum": AggregateSpec(
        "decimal(38)", "sum", "CAST(copies AS DECIMAL(17)) * freight_cents"
    ),
    "installments_max": AggregateSpec("int", "max", "cuotas_maximas"),
    "card_used": AggregateSpec("int", "max", "uso_credito"),
    "review_sum": AggregateSpec("double", "sum", "copies * score_promedio"),
    "review_count": AggregateSpec(
        "bigint", "sum", "if(score_promedio IS NULL, 0, copies)"
    ),
    "negative_reviews": AggregateSpec("bigint", "sum", "copies * review_negativa"),
    "delivery_sum": AggregateSpec("bigint", "sum", "copies * dias_entrega"),
    "delivery_count": AggregateSpec(
        "bigint", "sum", "if(dias_entrega IS NULL, 0, copies)"
    ),
    "delay_sum": AggregateSpec("bigint", "sum", "copies * dias_retraso"),
    "delay_count": AggregateSpec(
        "bigint", "sum", "if(dias_retraso IS NULL, 0, copies)"
    ),
    "categories": AggregateSpec("bigint", "sum", "copies * categorias_distintas"),
    "first_located": AggregateSpec(
        "struct<order_id: string, region: string>",
        "min",
        "if(region IS NULL, NULL, struct(order_id, region))",
    ),
    "first_purchase": AggregateSpec("timestamp_ntz", "min", "order_purchase_timestamp"),
    "last_purchase": AggregateSpec("timestamp_ntz", "max", "order_purchase_timestamp"),
}

# SQL templates that merge two partial totals, by aggregate function. Either total may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({a} + {b}, {a}, {b})",
    "min": "least({a}, {b})",
    "max": "greatest({a}, {b})",
}

_LABEL_TOTALS = ("orders", "card_used", "ticket_sum", "ticket_count", "ticket_max")
_CENTS_SOURCE_COLUMNS = {"ticket_cents": "ticket_total", "freight_cents": "flete_total"}

# Customer history metrics derived from the totals. Unknown values are null.
_HISTORY_EXPRS = {
    "total_ordenes": "orders",
    "ticket_promedio_historico": "try_divide(double(ticket_sum), 100 * ticket_count)",
    "ticket_maximo": "ticket_max / 100",
    "cuotas_maximas_historico": "double(installments_max)",
    "uso_credito_historico": "double(card_used)",
    "score_promedio_historico": "try_divide(review_sum, review_count)",
    "reviews_negativas": "double(coalesce(negative_reviews, 0))",
    "dias_entrega_promedio": "try_divide(delivery_sum, delivery_count)",
    "retrasos_promedio": "try_divide(delay_sum, delay_count)",
    "categorias_exploradas": "double(coalesce(categories, 0))",
    "region": "first_located.region",
    "primera_compra": "first_purchase",
    "ultima_compra": "last_purchase",
}
_MEAN_FREIGHT_EXPR = "try_divide(double(freight_sum), 100 * ticket_count)"


def aggregate_customer_totals(
    orders: DataFrame, total_names: Iterable[str] = TOTAL_SPECS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `join_orders` rows into the named totals, dropping orders with no customer key."""
    return _group_by_customer(orders, *by).agg(*_total_aggregates(total_names))


def _group_by_customer(orders: DataFrame, *by: str) -> GroupedData:
    cents_cols = {
        name: to_cents(amount)
        for name, amount in _CENTS_SOURCE_COLUMNS.items()
        if amount in orders.columns
    }
    customer_orders = orders.filter(f"{CUSTOMER_KEY} IS NOT NULL")
    return customer_orders.select("*", *named(**cents_cols)).groupBy(CUSTOMER_KEY, *by)


def _total_aggregates(
    total_names: Iterable[str], where: str | None = None, prefix: str = ""
) -> list[Column]:
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return [
        expr(
            f"{TOTAL_SPECS[name].fold}({TOTAL_SPECS[name].contribution}) {filter_clause} AS {prefix}{name}"
        )
        for name in total_names
    ]


def merge_totals(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updated totals for the customers in `changes`; `was_stored` flags existing ones."""
    merge_exprs = (
        f"{_MERGE_TEMPLATES[spec.fold].format(a=f'changes.{name}', b=f'stored.{name}')} AS {name}"
        for name, spec in TOTAL_SPECS.items()
    )
    joined = changes.alias("changes").join(stored.alias("stored"), CUSTOMER_KEY, "left")
    return joined.selectExpr(
        CUSTOMER_KEY, *merge_exprs, "stored.orders IS NOT NULL AS was_stored"
    )


def _credit_propensity_label(prefix: str = "") -> Column:
    """Flag repeat buyers who used a card and have an order above 1.5x their mean order value."""
    orders, card_used, ticket_sum, ticket_count, ticket_max = (
        prefix + name for name in _LABEL_TOTALS
    )
    # Cross-multiply in integer cents so that an order of exactly 1.5x the mean never qualifies.
    has_large_order = (
        f"2 * CAST({ticket_max} AS DECIMAL(19)) * {ticket_count} > 3 * {ticket_sum}"
    )
    return indicator(expr(f"{orders} >= 2 AND {card_used} = 1 AND {has_large_order}"))


def derive_history_metrics(totals: DataFrame) -> DataFrame:
    """Derive each customer's thirteen history metrics, leaving unknown values null."""
    return totals.select(CUSTOMER_KEY, *named(**_HISTORY_EXPRS))


def with_profile_columns(totals: DataFrame, cutoff: Column) -> DataFrame:
    """Add the profile columns to customer totals, filling null measures with 0."""
    days_since = {
        "antiguedad_dias": clip_lower(elapsed_days(col("first_purchase"), cutoff), 0),
        "dias_desde_ultima_compra": clip_lower(
            elapsed_days(col("last_purchase"), cutoff), 0
        ),
    }
    columns = named(
        **_HISTORY_EXPRS, **days_since, **{LABEL_COL: _credit_propensity_label()}
    )
    return totals.select("*", *columns).fillna(0, list(MEASURES))


def build_joined_orders(
    raw: Mapping[str, DataFrame], lookups: OrderLookups | None = None
) -> DataFrame:
    """Join all raw orders to the lookups needed to build profiles.

    Pass precomputed `lookups` for the same tables to avoid aggregating them again.
    """
    return join_orders(raw["shop_orders"], *(lookups or OrderLookups.from_raw(raw)))


def build_profiles(
    raw: Mapping[str, DataFrame],
    cutoff: date = DEFAULT_CUTOFF,
    with_freight: bool = False,
) -> DataFrame:
    """Build a profile for every customer with an order, regardless of order status or date.

    `with_freight` adds `flete_promedio`, which is used to derive the actual freight ratio feature.
    """
    freight_exprs = [f"{_MEAN_FREIGHT_EXPR} AS flete_promedio"] if with_freight else []
    totals = aggregate_customer_totals(build_joined_orders(raw))
    return with_profile_columns(totals, timestamp_literal(cutoff)).selectExpr(
        *PROFILE_SCHEMA.names, *freight_exprs
    )


def build_snapshots(raw: Mapping[str, DataFrame], cutoffs: Iterable[date]) -> DataFrame:
    """Build point-in-time profiles from the orders before each `cutoff`. Joins run only once."""
    cutoff_ts = col("cutoff").cast("timestamp_ntz")
    orders_before_cutoff = (
        build_joined_orders(raw)
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .filter(col("order_purchase_timestamp") < cutoff_ts)
    )
    totals = aggregate_customer_totals(orders_before_cutoff, by=["cutoff"])
    return with_profile_columns(totals, cutoff_ts).select(
        "cutoff", *PROFILE_SCHEMA.names
    )


def build_snapshots_with_outcomes(
    raw: Mapping[str, DataFrame], cutoffs: Iterable[date], horizon_months: int
) -> DataFrame:
    """Like `build_snapshots`, but add each customer's outcomes over the next `horizon_months`.

    The outcomes are `bought`, `paid_by_card`, spend (`later_cents`) and the label at the end of the
    horizon (`later_label`). History and outcomes share one aggregation, which avoids a join.
    """
    purchase_ts = "order_purchase_timestamp"
    cutoff_ts = "CAST(cutoff AS TIMESTAMP_NTZ)"
    orders_until_horizon = (
        build_joined_orders(raw)
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .filter(
            f"{purchase_ts} < CAST(add_months(cutoff, {horizon_months}) AS TIMESTAMP_NTZ)"
        )
    )
    totals = _group_by_customer(orders_until_horizon, "cutoff").agg(
        *_total_aggregates(TOTAL_SPECS, where=f"{purchase_ts} < {cutoff_ts}"),
        *_total_aggregates(
            _LABEL_TOTALS, where=f"{purchase_ts} >= {cutoff_ts}", prefix="later_"
        ),
        *_total_aggregates(_LABEL_TOTALS, prefix="final_"),
    )
    outcomes = named(
        bought="later_orders IS NOT NULL",
        paid_by_card="later_card_used <=> 1",
        later_cents="coalesce(later_ticket_sum, 0)",
        later_label=_credit_propensity_label("final_"),
    )
    profiles = with_profile_columns(
        totals.filter("orders IS NOT NULL"), expr(cutoff_ts)
    )
    return profiles.select("cutoff", *PROFILE_SCHEMA.names, *outcomes)


def build_credit_labels(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compute only the label for each customer, without products, reviews or geolocation."""
    orders = join_orders(
        raw["shop_orders"],
        raw["shop_customers"],
        summarise_amounts(raw["order_items"]),
        summarise_payments(raw["order_payments"]),
    )
    return aggregate_customer_totals(orders, _LABEL_TOTALS).select(
        CUSTOMER_KEY, _credit_propensity_label().alias(LABEL_COL)
    )


def compute_label_distribution(profiles: DataFrame) -> DataFrame:
    """Return the count and percentage of customers for each of the two labels."""
    label_counts = [count_if(col(LABEL_COL) == label) for label in (0, 1)]
    return profiles.agg(
        explode_rows(
            {
                LABEL_COL: label,
                "customers": count,
                "percent": safe_divide(100 * count, F.count("*")),
            }
            for label, count in enumerate(label_counts)
        )
    )


def compute_freight_ratios(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compute mean freight over mean order value per customer, a proxy for price sensitivity."""
    orders = join_orders(
        raw["shop_orders"], raw["shop_customers"], summarise_amounts(raw["order_items"])
    )
    means = named(
        flete_promedio=_MEAN_FREIGHT_EXPR,
        ticket_promedio_historico=_HISTORY_EXPRS["ticket_promedio_historico"],
    )
    return (
        aggregate_customer_totals(orders, ("freight_sum", "ticket_sum", "ticket_count"))
        .select(CUSTOMER_KEY, *means)
        .fillna(0)
        .selectExpr(
            "*",
            "flete_promedio / greatest(ticket_promedio_historico, 1) AS ratio_flete_ticket",
        )
    )
