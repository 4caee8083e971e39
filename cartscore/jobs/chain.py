"""End-to-end pipeline from raw tables to scores. Completed stages are skipped on restart."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs.deliveries import IncrementalProfileStore
from cartscore.jobs.features import prepare_features
from cartscore.jobs.scoring import score_store
from cartscore.jobs.training import train_network
from cartscore.models.training import TrainingSettings
from cartscore.operators.profiles import DEFAULT_CUTOFF
from cartscore.schemas import LABEL_COL, SCORE_SCHEMA
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.folders import create_marker, list_names
from cartscore.sources.tables import PROFILE_SOURCES, read_tables

log = logging.getLogger(__name__)

STAGES = ("profiles", "features", "training", "scoring")

# Written alongside the published columns so that each score and segment can be audited.
_AUDIT_COLUMNS = {
    "reviews_negativas": "double",
    "cuotas_maximas_historico": "double",
    LABEL_COL: "int",
    "probability": "double",
}


def run_chain(
    spark: SparkSession,
    data_dir: str,
    work: str,
    stage: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TrainingSettings = TrainingSettings(),
) -> list[str]:
    """Run all pending pipeline stages, or just one, and return the names of those that ran.

    Stages share data only through the work directory. An interrupted stage restarts from scratch,
    except for training, which resumes after its last logged epoch.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"The stages are {', '.join(STAGES)}; {stage} is not one.")
    store = f"{work}/profiles"
    artefacts = f"{work}/artefacts"
    model = ArtefactStore(spark, artefacts).model

    def build_store() -> None:
        IncrementalProfileStore(spark, store, cutoff).build(
            read_tables(spark, data_dir, PROFILE_SOURCES)
        )

    stage_runners = {
        "profiles": build_store,
        "features": lambda: prepare_features(spark, store, artefacts),
        "training": lambda: train_network(
            spark, store, artefacts, settings, run_id="chain"
        ),
        "scoring": lambda: score_store(spark, store, model, work, list(_AUDIT_COLUMNS)),
    }
    finished = set(list_names(spark, f"{work}/finished"))
    pending = [name for name in STAGES if name not in finished]
    if stage in pending[1:]:
        raise ValueError(
            f"The stage {stage} can't run before {pending[0]} has finished."
        )
    stages_to_run = [name for name in pending if stage in (None, name)]
    for name in stages_to_run:
        stage_runners[name]()
        create_marker(spark, f"{work}/finished/{name}")
        log.info("Finished the stage %s in %s.", name, work)
    return stages_to_run


def read_pipeline_scores(spark: SparkSession, work: str) -> DataFrame:
    """Read the scores written by a completed pipeline run."""
    audit_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _AUDIT_COLUMNS.items()
    )
    return spark.read.schema(f"{SCORE_SCHEMA.toDDL()}, {audit_ddl}").parquet(
        f"{work}/scores"
    )
