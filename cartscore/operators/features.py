"""The seventeen model features, and the scaler and region encoding that are fitted on them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull

from cartscore.functions.columns import indicator, named
from cartscore.functions.numbers import clip_lower
from cartscore.functions.regions import region_or_unknown
from cartscore.models.feature_space import FeatureSpace
from cartscore.operators.ordering import (
    exact_median,
    range_partition,
    with_running_totals,
)
from cartscore.operators.skew import compute_sketches
from cartscore.schemas import FEATURES, LABEL_COL, MEASURES, CUSTOMER_KEY
from cartscore.session import create_small_df

_DAYS_PER_MONTH = 30

# The weights of satisfaction, on-time delivery and purchase frequency in the behaviour score.
_REVIEW_WEIGHT = 0.4
_PUNCTUALITY_WEIGHT = 0.3
_FREQUENCY_WEIGHT = 0.3

# Values the scorer imputes for missing measures when deriving features; all others default to 0.
SCORER_DEFAULTS = {
    "total_ordenes": 1,
    "score_promedio_historico": 3,
    "retrasos_promedio": 1,
    "antiguedad_dias": 30,
}


def _derive_features(
    get_measure: Callable[[str], Column], high_value_threshold: Column, freight: Column
) -> list[Column]:
    """Build the five derived features shared by training and scoring. Null results become 0."""
    orders = get_measure("total_ordenes")
    ticket = clip_lower(get_measure("ticket_promedio_historico"), 1)
    tenure_months = clip_lower(get_measure("antiguedad_dias") / _DAYS_PER_MONTH, 1)
    frequency = zeroifnull(orders / tenure_months)
    behaviour_score = (
        _REVIEW_WEIGHT * get_measure("score_promedio_historico")
        + _PUNCTUALITY_WEIGHT / clip_lower(get_measure("retrasos_promedio"), 1)
        + _FREQUENCY_WEIGHT * frequency
    )
    return named(
        ratio_flete_ticket=zeroifnull(freight / ticket),
        frecuencia_compra=frequency,
        score_comportamiento=zeroifnull(behaviour_score),
        es_recurrente=indicator(orders > 1).cast("double"),
        alto_valor=high_value_flag(get_measure("ticket_maximo"), high_value_threshold),
    )


def _freight_column(profiles: DataFrame) -> Column:
    """Return the mean freight of profiles built `with_freight`, or 0 as stored profiles lack it."""
    return col("flete_promedio") if "flete_promedio" in profiles.columns else lit(0.0)


def high_value_flag(max_ticket: Column, threshold: Column | float | None) -> Column:
    """Return 1 if the maximum ticket exceeds the threshold, and 0 otherwise or if either is null."""
    return indicator(max_ticket > threshold).cast("double")


def median_ticket(profiles: DataFrame) -> float | None:
    """Compute the exact median of the mean tickets, used as the high-value threshold in training."""
    return exact_median(profiles, "ticket_promedio_historico")


def build_training_features(profiles: DataFrame, median: float | None) -> DataFrame:
    """Build each profile's unscaled features, region and label. Nulls become 0 after derivation."""
    return profiles.select(
        CUSTOMER_KEY,
        *named(**{name: f"coalesce(double({name}), 0D)" for name in MEASURES}),
        *_derive_features(col, lit(median), _freight_column(profiles)),
        region_or_unknown().alias("region"),
        LABEL_COL,
    )


def with_serving_features(profiles: DataFrame) -> DataFrame:
    """Add the serving-time derived features, computed independently for each profile.

    The high-value threshold is the profile's own mean ticket. Null measures are imputed from
    `SCORER_DEFAULTS` when deriving features, then filled with 0 in the output.
    """

    def impute_measure(name: str) -> Column:
        return expr(f"coalesce({name}, {SCORER_DEFAULTS.get(name, 0)})")

    derived = _derive_features(
        impute_measure,
        impute_measure("ticket_promedio_historico"),
        _freight_column(profiles),
    )
    return profiles.select("*", *derived).fillna(0, list(MEASURES))


def fit_scaler(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation in a single scan.

    A constant feature gets its exact value as the mean and a scale of 1, so it scales to exactly 0.
    """
    stack_rows = []
    for index, name in enumerate(FEATURES):
        stddev = f"stddev_pop({name})"
        max_value = f"coalesce(max({name}), 0D)"
        has_variance = f"min({name}) < max({name}) AND {stddev} > 0"
        mean = f"if({has_variance}, try_divide(sum({name}), count(*)), {max_value})"
        stack_rows.append(
            f"'{name}', {index}, {mean}, if({has_variance}, {stddev}, 1D)"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, feature_index, mean, scale)"
    return features.groupBy().agg(expr(stack_expr))


def fit_region_codes(profiles: DataFrame, max_collect_rows: int = 1000) -> DataFrame:
    """Label-encode the observed regions in code point order and count the profiles in each.

    Up to `max_collect_rows` regions are encoded on the driver; larger sets are ranked on the cluster.
    """
    regions = profiles.groupBy(region_or_unknown().alias("region")).count()
    collected = regions.orderBy("region").take(max_collect_rows + 1)
    if len(collected) <= max_collect_rows:
        codes = (
            {"region": region, "region_encoded": code, "profiles": count}
            for code, (region, count) in enumerate(collected)
        )
        schema = "region string, region_encoded int, profiles bigint"
        return create_small_df(profiles.sparkSession, codes, schema)
    return with_running_totals(range_partition(regions, "region")).selectExpr(
        "region", "int(running_rows - 1) AS region_encoded", "count AS profiles"
    )


def build_model_inputs(features: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return the standardised features and `region_encoded` for each customer."""
    inputs = named(**space.standardised(), region_encoded=space.region_code())
    return features.select(CUSTOMER_KEY, *inputs)


def estimate_median_ticket(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate `median_ticket` (rank error at most 1/accuracy) and count high-value profiles."""
    ticket_col = "ticket_promedio_historico"
    [median] = compute_sketches(
        profiles, f"percentile_approx({ticket_col}, 0.5, {accuracy})"
    )
    return profiles.agg(
        *named(
            value_count=F.count(ticket_col),
            median_ticket=lit(median).cast("double"),
            high_value_profiles=count_if(col("ticket_maximo") > median),
        )
    )
