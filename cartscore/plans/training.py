"""Training the network and its linear baselines on the profile store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from cartscore.functions.regions import region_or_unknown
from cartscore.jobs import baselines
from cartscore.jobs.chain import read_pipeline_scores, run_chain
from cartscore.jobs.training import TrainingRun, build_run_parameters, train_network
from cartscore.models.training import TrainingSettings
from cartscore.operators.comparisons import region_neighbours
from cartscore.operators.ranking import label_count_aggregates
from cartscore.operators.sampling import LabelCounts, stratified_split
from cartscore.plans.inputs import create_feature_artefacts, store_path, stored_profiles
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.checkpoints import load_active_checkpoint
from cartscore.sources.folders import scratch_folder
from cartscore.sources.run_log import new_run_id


def _run_training(spark: SparkSession, data_dir: str) -> TrainingRun:
    return train_network(
        spark, store_path(data_dir), create_feature_artefacts(spark, data_dir)
    )


def train_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network and return each epoch's loss, metrics and whether it was checkpointed."""
    return _run_training(spark, data_dir).epochs().drop("attempt")


def resume_network_training(
    spark: SparkSession, data_dir: str, stop_after: int = 10
) -> DataFrame:
    """Interrupt a training run, resume it from its saved state and return the full epoch log."""
    store_dir = store_path(data_dir)
    artefacts = create_feature_artefacts(spark, data_dir)
    interrupted_run = train_network(spark, store_dir, artefacts, stop_after=stop_after)
    return train_network(
        spark, store_dir, artefacts, run_id=interrupted_run.run_id
    ).epochs()


def network_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network and return each profile's subset, with predictions for the holdout set."""
    holdout_df = (
        _run_training(spark, data_dir).holdout().withColumn("subset", lit("test"))
    )
    profiles_df = stored_profiles(spark, data_dir)
    train_df = profiles_df.filter(~stratified_split(profiles_df).is_test())
    return train_df.selectExpr(
        CUSTOMER_KEY, LABEL_COL, "'train' AS subset"
    ).unionByName(holdout_df, allowMissingColumns=True)


def learned_region_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network and return each region's learned embedding and nearest neighbour."""
    run = _run_training(spark, data_dir)
    neighbours_df = region_neighbours(
        spark, load_active_checkpoint(spark, run.path("final_model"))
    )
    return run.artefacts.region_codes().join(neighbours_df, "region")


def training_run_log(
    spark: SparkSession, data_dir: str, artefacts: str | None = None
) -> DataFrame:
    """Log a new run's hyperparameters and dataset statistics to the artefact directory."""
    region_count = count_distinct(region_or_unknown()).alias("regions")
    [stats] = (
        stored_profiles(spark, data_dir)
        .agg(*label_count_aggregates(), region_count)
        .collect()
    )
    params = build_run_parameters(
        TrainingSettings(), LabelCounts(stats.neg, stats.pos), stats.regions
    )
    run_log = ArtefactStore(
        spark, artefacts or scratch_folder(spark, "artefacts", reuse=True)
    ).run_log
    run_id = new_run_id()
    run_log.append_params(run_id, params)
    return run_log.read("params", run_id)


def raw_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw tables and return the trained model's scores."""
    work_dir = scratch_folder(spark, "chain")
    run_chain(spark, data_dir, work_dir)
    profile_cols = (
        "total_ordenes",
        "reviews_negativas",
        "cuotas_maximas_historico",
        "region",
        LABEL_COL,
    )
    score_cols = ("probability", "score_credito", "segmento")
    return read_pipeline_scores(spark, work_dir).selectExpr(
        CUSTOMER_KEY, *profile_cols, *score_cols
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression on all profiles and return its coefficients."""
    artefacts = create_feature_artefacts(spark, data_dir)
    return baselines.fit_coefficients(spark, store_path(data_dir), artefacts)


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression on the training set and score all profiles."""
    artefacts = create_feature_artefacts(spark, data_dir)
    return baselines.score_with_baseline(spark, store_path(data_dir), artefacts)


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loss weighting, resampling and a lower decision threshold on the holdout set."""
    artefacts = create_feature_artefacts(spark, data_dir)
    return baselines.compare_imbalance_strategies(
        spark, store_path(data_dir), artefacts
    )


def model_grid_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search four penalties and select the best linear model by holdout average precision."""
    artefacts = create_feature_artefacts(spark, data_dir)
    return baselines.select_penalty(spark, store_path(data_dir), artefacts)
