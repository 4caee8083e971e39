"""Linear baselines for the neural network, fitted on the prepared features."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from cartscore.functions.columns import explode_rows
from cartscore.functions.numbers import sigmoid
from cartscore.models.linear import (
    DEFAULT_PENALTY,
    LinearModel,
    Objective,
    fit_linear_models,
)
from cartscore.operators import classification, sampling
from cartscore.operators.features import build_training_features
from cartscore.operators.ranking import compute_ranking_metrics
from cartscore.operators.skew import COPIES_COL
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from cartscore.session import run_in_parallel, create_small_df
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.run_log import new_run_id

PENALTY_GRID = (0.05, 0.005, 0.0005, 0.00005)


class _Experiment:
    """Training features and a stratified train/test split for a profile store."""

    def __init__(self, spark: SparkSession, store: str, artefacts: str) -> None:
        profiles = read_profiles(spark, store)
        self.artefacts = ArtefactStore(spark, artefacts)
        fitted_features, self.split = run_in_parallel(
            spark,
            [
                self.artefacts.load_features,
                partial(sampling.stratified_split, profiles),
            ],
        )
        self.space = fitted_features.space
        self.rows = build_training_features(profiles, fitted_features.median_ticket)
        self.train = self.rows.filter(~self.split.is_test())
        # A single class needs no balancing, and an all-positive set would otherwise get weight 0.
        pos_weight = self.split.counts.pos_weight if all(self.split.train_counts) else 1
        self.class_weight = sampling.class_weight(pos_weight)

    def test_logits(
        self, key_col: str, models: Mapping[str | int, LinearModel]
    ) -> DataFrame:
        """Return the label and `logit` for each test row and model, in a single scan."""
        rows = ({key_col: key, "logit": model.logit()} for key, model in models.items())
        return self.rows.filter(self.split.is_test()).select(
            LABEL_COL, explode_rows(rows)
        )


def fit_coefficients(
    spark: SparkSession, store: str, artefacts: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and save a class-weighted model on all profiles, and return its coefficients."""
    profiles = read_profiles(spark, store)
    artefact_store = ArtefactStore(spark, artefacts)
    fitted_features, counts = run_in_parallel(
        spark, [artefact_store.load_features, partial(sampling.count_labels, profiles)]
    )
    features_df = build_training_features(profiles, fitted_features.median_ticket)
    objective = Objective(sampling.class_weight(counts.pos_weight), penalty)
    [model] = fit_linear_models(features_df, fitted_features.space, [objective])
    artefact_store.save_linear_model(model)
    terms = {} if model.objective is None else model.terms()
    return create_small_df(
        spark,
        (
            {"term": t, "coefficient": c, "objective": model.objective}
            for t, c in terms.items()
        ),
        "term string, coefficient double, objective double",
    )


def score_with_baseline(
    spark: SparkSession, store: str, artefacts: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and save a class-weighted model on the training set, then score every profile."""
    experiment = _Experiment(spark, store, artefacts)
    pos_weight = max(experiment.split.counts.pos_weight, 1)
    objective = Objective(sampling.class_weight(pos_weight), penalty)
    [model] = fit_linear_models(experiment.train, experiment.space, [objective])
    experiment.artefacts.save_linear_model(model)
    probability = experiment.artefacts.load_linear_model().probability()
    return experiment.rows.select(
        CUSTOMER_KEY,
        LABEL_COL,
        experiment.split.subset().alias("subset"),
        probability.alias("probability"),
    ).withColumn("predicted", classification.predicted())


def compare_imbalance_strategies(
    spark: SparkSession,
    store: str,
    artefacts: str,
    threshold_pcts: Sequence[int] = (30, 50),
) -> DataFrame:
    """Compare test confusion matrices for no correction, class weights, resampling and both.

    A row sampled several times is included in the fit once, weighted by its sample count.
    """
    experiment = _Experiment(spark, store, artefacts)
    split = experiment.split
    sampling_rates = split.train_counts.draw_rates(split.counts.pos_weight)
    # The loss is a weighted mean, so rescale the penalty to keep class weights on the resampled
    # rows from increasing the effective regularisation.
    mean_weight = (1 + split.counts.pos_weight) / 2
    strategies = {
        "none": Objective("1"),
        "weights": Objective(experiment.class_weight),
        "resample": Objective(COPIES_COL),
        "both": Objective(
            f"{COPIES_COL} * {experiment.class_weight}", DEFAULT_PENALTY / mean_weight
        ),
    }
    train_df = sampling.with_bootstrap_counts(experiment.train, sampling_rates)
    models = fit_linear_models(train_df, experiment.space, list(strategies.values()))
    logits = experiment.test_logits("strategy", dict(zip(strategies, models)))
    strategies_df = create_small_df(
        spark, ({"strategy": s} for s in strategies), "strategy string"
    )
    predictions = logits.unionByName(strategies_df, allowMissingColumns=True).select(
        "strategy",
        LABEL_COL,
        sigmoid(col("logit")).alias("probability"),
        explode(lit(list(threshold_pcts))).alias("threshold_pct"),
    )
    threshold = expr("threshold_pct / 100")
    outcomes = classification.count_outcomes(
        predictions, threshold, "strategy", "threshold_pct"
    )
    return outcomes.selectExpr("*", "tp + fp + fn + tn AS test_rows")


def select_penalty(
    spark: SparkSession,
    store: str,
    artefacts: str,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Fit and log a model per L2 penalty, and save the one with the best average precision."""
    experiment = _Experiment(spark, store, artefacts)
    objectives = [Objective(experiment.class_weight, penalty) for penalty in penalties]
    models = dict(
        enumerate(fit_linear_models(experiment.train, experiment.space, objectives), 1)
    )
    metrics = {}
    if all(experiment.split.train_counts):
        logits = experiment.test_logits("candidate_no", models)
        metrics_df = compute_ranking_metrics(logits, "logit", ["candidate_no"])
        metrics = {
            row.candidate_no: row.asDict() for row in sorted(metrics_df.collect())
        }
    auprc_by_candidate = {n: row["auprc"] for n, row in metrics.items() if row["auprc"]}
    best_candidate = max(auprc_by_candidate, key=auprc_by_candidate.get, default=None)
    if best_candidate:
        experiment.artefacts.save_linear_model(models[best_candidate])
    candidates = (
        {
            "candidate_no": n,
            "penalty": penalty,
            "selected": n == best_candidate,
            **metrics.get(n, {}),
        }
        for n, penalty in enumerate(penalties, 1)
    )
    run_log = experiment.artefacts.run_log
    run_id = new_run_id()
    run_log.append("candidates", run_id, candidates)
    return run_log.read("candidates", run_id).drop("run_id")
