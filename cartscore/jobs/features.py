"""Feature preparation: fit the scaler and region codes on the profile store, and save them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartscore.functions.columns import named
from cartscore.operators import features
from cartscore.operators.sampling import count_labels
from cartscore.operators.skew import lookup_join
from cartscore.schemas import FEATURES, LABEL_COL, CUSTOMER_KEY
from cartscore.session import run_in_parallel
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.tables import replace_table

log = logging.getLogger(__name__)

# Broadcast up to this many region codes; use a shuffle join above that.
_MAX_COLLECTED_REGIONS = 200_000


def prepare_features(
    spark: SparkSession, store: str, artefacts: str, output: str | None = None
) -> None:
    """Fit the scaler and region codes on a store, and save them with the feature list.

    Training derives its table from the store and these artefacts, so the standardised table is
    written only if an `output` is given.
    """
    profiles = read_profiles(spark, store)
    artefact_store = ArtefactStore(spark, artefacts)

    def fit_scaler() -> None:
        median = features.median_ticket(profiles)
        scaler = features.fit_scaler(features.build_training_features(profiles, median))
        run_in_parallel(
            spark,
            [
                lambda: artefact_store.save_scaler(scaler),
                lambda: artefact_store.save_feature_list(median),
            ],
        )

    def fit_region_codes() -> None:
        artefact_store.save_region_codes(features.fit_region_codes(profiles))

    counts, *_ = run_in_parallel(
        spark, [lambda: count_labels(profiles), fit_scaler, fit_region_codes]
    )
    log.info(
        "Training table: %d rows, %d features and a region; %d positives, %d negatives (1:%.1f).",
        counts.rows,
        len(FEATURES),
        counts.positives,
        counts.negatives,
        counts.negatives / max(counts.positives, 1),
    )
    if output:
        replace_table(build_training_table(spark, store, artefacts), output)


def build_training_table(spark: SparkSession, store: str, artefacts: str) -> DataFrame:
    """Return each profile's standardised features, region code and label, using saved artefacts."""
    artefact_store = ArtefactStore(spark, artefacts)
    fitted_features = artefact_store.load_scaler()
    features_df = features.build_training_features(
        read_profiles(spark, store), fitted_features.median_ticket
    )
    encoded_df = lookup_join(
        features_df,
        artefact_store.region_codes(),
        "region",
        _MAX_COLLECTED_REGIONS,
        spread_by=CUSTOMER_KEY,
    )
    return encoded_df.select(
        CUSTOMER_KEY,
        *named(**fitted_features.space.standardised()),
        "region_encoded",
        LABEL_COL,
    )
