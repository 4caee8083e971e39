"""Feature engineering queries for training and serving, including scaler and encoder fitting."""

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs.features import build_training_table
from cartscore.operators import features
from cartscore.operators.profiles import build_profiles
from cartscore.operators.scoring import build_scorable_features
from cartscore.plans.inputs import (
    get_active_checkpoint,
    create_feature_artefacts,
    store_path,
    stored_profiles,
)
from cartscore.plans.profiles import CUSTOMER_PROFILES_SQL, FREIGHT_RATIO_SQL
from cartscore.schemas import DERIVED_FEATURES, FEATURES, MEASURES, CUSTOMER_KEY
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.folders import scratch_folder
from cartscore.sources.tables import PROFILE_SOURCES, read_tables, replace_table

FEATURE_LIST_SQL = f"[{', '.join(FEATURES)}]::DOUBLE[]"
IS_SCORABLE_SQL = f"list_count([{', '.join(MEASURES)}]) = 12"
ACTIVE_CHECKPOINT_SQL = "SELECT * FROM model_checkpoints ORDER BY epoch_no DESC LIMIT 1"
MEDIAN_TICKET_SQL = "SELECT median(ticket_promedio_historico) FROM stored_profiles"

_FILLED_MEASURES_SQL = ", ".join(
    f"coalesce(p.{name}, 0)::DOUBLE AS {name}" for name in MEASURES
)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 unscaled features, region and label for each stored profile."""
    profiles = stored_profiles(spark, data_dir)
    return features.build_training_features(profiles, features.median_ticket(profiles))


TRAINING_FEATURES_SQL = f"""
SELECT customer_unique_id, {_FILLED_MEASURES_SQL}, 0::DOUBLE AS ratio_flete_ticket,
    coalesce(p.total_ordenes / if(p.antiguedad_dias < 30, 1, p.antiguedad_dias / 30), 0)
        AS frecuencia_compra,
    coalesce(0.4 * p.score_promedio_historico + 0.3 * frecuencia_compra
        + 0.3 / if(p.retrasos_promedio < 1, 1, p.retrasos_promedio), 0) AS score_comportamiento,
    ((p.total_ordenes > 1) IS TRUE)::DOUBLE AS es_recurrente,
    ((p.ticket_maximo > ({MEDIAN_TICKET_SQL})) IS TRUE)::DOUBLE AS alto_valor,
    coalesce(region, 'Desconocido') AS region, propenso_credito
FROM stored_profiles p
"""


def freight_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features from the raw tables, with each customer's actual freight ratio."""
    freight_profiles = build_profiles(
        read_tables(spark, data_dir, PROFILE_SOURCES), with_freight=True
    )
    profiles = replace_table(freight_profiles, scratch_folder(spark, "profiles"))
    return features.build_training_features(profiles, features.median_ticket(profiles))


FREIGHT_FEATURES_SQL = f"""
WITH stored_profiles AS MATERIALIZED ({CUSTOMER_PROFILES_SQL})
SELECT t.* REPLACE (f.ratio_flete_ticket AS ratio_flete_ticket)
FROM ({TRAINING_FEATURES_SQL}) t JOIN ({FREIGHT_RATIO_SQL}) f USING (customer_unique_id)
"""


def scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and scale of each feature."""
    scaler = features.fit_scaler(training_features(spark, data_dir))
    return ArtefactStore(spark, scratch_folder(spark, "artefacts")).save_scaler(scaler)


SCALER_SQL = f"""
SELECT feature, list_position({list(FEATURES)}, feature) - 1 AS feature_index,
    coalesce(avg(value), 0) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
FROM unnest({list(FEATURES)}) f(feature) LEFT JOIN (
    SELECT unnest({list(FEATURES)}) AS feature, unnest({FEATURE_LIST_SQL}) AS value
    FROM ({TRAINING_FEATURES_SQL})
) USING (feature) GROUP BY feature
"""


def region_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an ordinal encoding of the regions in the stored profiles."""
    region_codes = features.fit_region_codes(stored_profiles(spark, data_dir))
    return ArtefactStore(spark, scratch_folder(spark, "artefacts")).save_region_codes(
        region_codes
    )


REGION_CODES_SQL = """
SELECT region, (row_number() OVER (ORDER BY region) - 1)::INT AS region_encoded,
    count(*) AS profiles
FROM (SELECT coalesce(region, 'Desconocido') AS region FROM stored_profiles) GROUP BY region
"""


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save scaler, region codes and feature list, and return the standardised table."""
    return build_training_table(
        spark, store_path(data_dir), create_feature_artefacts(spark, data_dir)
    )


_STANDARDISED_SQL = ", ".join(
    f"""({name} - scaler_mean[list_position(feature_names, '{name}')])
        / scaler_scale[list_position(feature_names, '{name}')] AS {name}"""
    for name in FEATURES
)

TRAINING_TABLE_SQL = f"""
WITH scaler AS (
    SELECT list(feature) AS feature_names, list(mean) AS scaler_mean, list(scale) AS scaler_scale
    FROM ({SCALER_SQL})
)
SELECT customer_unique_id, {_STANDARDISED_SQL}, region_encoded, propenso_credito
FROM scaler, ({TRAINING_FEATURES_SQL}) JOIN ({REGION_CODES_SQL}) USING (region)
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five derived features for each scorable profile, as computed at serving time."""
    return build_scorable_features(stored_profiles(spark, data_dir)).selectExpr(
        CUSTOMER_KEY, *DERIVED_FEATURES
    )


def serving_inputs_sql(profiles: str) -> str:
    """Build a DuckDB query that derives unscaled serving features from the `profiles` subquery."""
    return f"""
    SELECT * REPLACE ({_FILLED_MEASURES_SQL}), 0::DOUBLE AS ratio_flete_ticket,
        coalesce(p.total_ordenes, 1) / greatest(coalesce(p.antiguedad_dias, 30) / 30, 1)
            AS frecuencia_compra,
        0.4 * coalesce(p.score_promedio_historico, 3) + 0.3 / greatest(p.retrasos_promedio, 1)
            + 0.3 * frecuencia_compra AS score_comportamiento,
        (coalesce(p.total_ordenes, 1) > 1)::DOUBLE AS es_recurrente,
        (coalesce(p.ticket_maximo, 0) > coalesce(p.ticket_promedio_historico, 0))::DOUBLE
            AS alto_valor
    FROM ({profiles}) p"""


SCORABLE_INPUTS_SQL = serving_inputs_sql(
    f"FROM stored_profiles WHERE {IS_SCORABLE_SQL}"
)

SERVING_FEATURES_SQL = f"""
SELECT customer_unique_id, {", ".join(DERIVED_FEATURES)} FROM ({SCORABLE_INPUTS_SQL})
"""


def scaled_serving_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's inputs per scorable profile: scaled features and encoded region."""
    feature_space = get_active_checkpoint(spark, data_dir).space
    return features.build_model_inputs(
        build_scorable_features(stored_profiles(spark, data_dir)), feature_space
    )


REGION_POSITION_SQL = """
    coalesce(list_position(region_names, region), list_position(region_names, 'Desconocido'))
"""

SCALED_SERVING_INPUTS_SQL = f"""
SELECT customer_unique_id, {_STANDARDISED_SQL}, {REGION_POSITION_SQL} - 1 AS region_encoded
FROM ({SCORABLE_INPUTS_SQL}), ({ACTIVE_CHECKPOINT_SQL})
"""


def median_ticket_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median ticket and the number of profiles it flags as high value."""
    return features.estimate_median_ticket(stored_profiles(spark, data_dir))
