"""Train the propensity network with per-epoch evaluation, checkpointing and run logging."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartscore.functions.numbers import sigmoid
from cartscore.functions.segments import THRESHOLD
from cartscore.models.checkpoint import Checkpoint
from cartscore.models.training import Trainer, TrainingSettings, TrainingState
from cartscore.operators import classification
from cartscore.operators.features import build_training_features
from cartscore.operators.ranking import compute_ranking_metrics
from cartscore.operators.sampling import (
    LabelCounts,
    compute_holdout_counts,
    stratified_split,
)
from cartscore.operators.scoring import compute_logits_by_epoch
from cartscore.schemas import FEATURES, LABEL_COL, CUSTOMER_KEY
from cartscore.session import prefetch_batches, cached, run_in_parallel
from cartscore.sources.artefacts import ArtefactStore
from cartscore.sources.checkpoints import (
    upsert_checkpoints,
    load_active_checkpoint,
    overwrite_checkpoints,
)
from cartscore.sources.profile_store import read_profiles
from cartscore.sources.run_log import new_run_id
from cartscore.sources.tables import replace_table

log = logging.getLogger(__name__)

# Training continues while finished epochs are evaluated and logged. If training is faster than
# that, up to this many epochs are batched into one evaluation.
_MAX_PENDING_EPOCHS = 5

_HOLDOUT_SCHEMA = (
    f"{CUSTOMER_KEY} string, {LABEL_COL} int, probability double, predicted int"
)


class _Epoch(NamedTuple):
    epoch_no: int
    attempt: int
    loss: float | None
    auprc: float | None
    auroc: float | None
    saved: bool


@dataclass(frozen=True)
class TrainingRun:
    """Handle to the outputs of one training run in the artefact store."""

    artefacts: ArtefactStore
    run_id: str

    def path(self, name: str) -> str:
        """Return the path of the named table for this run."""
        return f"{self.artefacts.run_folder(self.run_id)}/{name}"

    def epochs(self) -> DataFrame:
        """Return the loss, holdout metrics and `saved` flag for each finished epoch."""
        return self.artefacts.run_log.read("epochs", self.run_id).selectExpr(
            *_Epoch._fields
        )

    def holdout(self) -> DataFrame:
        """Return the last epoch's `probability` and `predicted` label for each holdout profile."""
        return self.artefacts.spark.read.schema(_HOLDOUT_SCHEMA).parquet(
            self.path("holdout")
        )


def build_run_parameters(
    settings: TrainingSettings, label_counts: LabelCounts, num_regions: int
) -> dict[str, Any]:
    """Return the hyperparameters and dataset statistics, keyed by run log parameter name."""
    test_size = compute_holdout_counts(label_counts, settings.test_share).rows
    return {
        "arquitectura": f"Embedding + Dense {'-'.join(map(str, settings.widths))}",
        "epochs": settings.epochs,
        "batch_size": settings.batch_size,
        "learning_rate": settings.learning_rate,
        "pos_weight": label_counts.pos_weight,
        "embedding_dim": settings.embedding_dim,
        "dropout": "/".join(map(str, settings.dropout)),
        "num_features": len(FEATURES),
        "num_regiones": num_regions,
        "train_size": label_counts.rows - test_size,
        "test_size": test_size,
    }


def train_network(
    spark: SparkSession,
    store: str,
    artefacts: str,
    settings: TrainingSettings = TrainingSettings(),
    run_id: str | None = None,
    stop_after: int | None = None,
) -> TrainingRun:
    """Train the network on the prepared features and publish the best checkpoint to `model`.

    Pass the `run_id` of an unfinished run to resume after its last logged epoch.
    `stop_after` pauses the run once that many epochs are logged.
    """
    run = TrainingRun(ArtefactStore(spark, artefacts), run_id or new_run_id())
    run_log = run.artefacts.run_log
    if run_log.has("outcomes", run.run_id):
        return run
    profiles_df = read_profiles(spark, store)
    fitted_features, split = run_in_parallel(
        spark,
        [
            run.artefacts.load_features,
            lambda: stratified_split(profiles_df, settings.test_share, settings.seed),
        ],
    )
    trainer = Trainer(
        fitted_features.space, settings, split.train_counts, split.counts.pos_weight
    )
    tracker = _ProgressTracker(run, trainer, setup=(settings, fitted_features, split))
    if not run_log.has("params", run.run_id):
        num_regions = len(fitted_features.space.region_names)
        run_log.append_params(
            run.run_id, build_run_parameters(settings, split.counts, num_regions)
        )

    features_df = build_training_features(profiles_df, fitted_features.median_ticket)
    is_test = split.is_test()
    end_epoch = (
        settings.epochs if stop_after is None else min(stop_after, settings.epochs)
    )
    epoch_states = trainer.epochs(
        features_df.filter(~is_test), tracker.state, end_epoch
    )
    with cached(features_df.filter(is_test)) as test_df:
        for states in prefetch_batches(spark, epoch_states, _MAX_PENDING_EPOCHS):
            tracker.record(states, test_df)
        if tracker.state.epochs_done == settings.epochs:
            _finalise_run(run, trainer.checkpoint(tracker.state), tracker.best, test_df)
    return run


class _ProgressTracker:
    """Track a run's progress, restoring it from the run log and appending finished epochs."""

    def __init__(self, run: TrainingRun, trainer: Trainer, setup: object) -> None:
        self._run = run
        self._log = run.artefacts.run_log
        self._trainer = trainer
        self._setup = hashlib.sha256(repr(setup).encode()).hexdigest()
        self._attempt = 1
        self.state = trainer.initial_state()
        self.best: _Epoch | None = None
        if self._log.has("epochs", run.run_id):
            self._resume()

    def _resume(self) -> None:
        history = sorted(_Epoch(*row) for row in self._run.epochs().collect())
        epochs_df = self._log.read("epochs", self._run.run_id)
        [last_epoch] = epochs_df.filter(f"epoch_no = {history[-1].epoch_no}").collect()
        if last_epoch.setup != self._setup:
            raise ValueError(
                f"Run {self._run.run_id} began with other profiles, features or settings."
            )
        self._attempt = last_epoch.attempt + 1
        self.state = TrainingState(
            [epoch.loss for epoch in history], last_epoch.steps, bytes(last_epoch.state)
        )
        self.best = next((epoch for epoch in reversed(history) if epoch.saved), None)

    def record(self, states: Sequence[TrainingState], test_df: DataFrame) -> None:
        """Evaluate epochs and checkpoint those that improve. The final log write commits them."""
        checkpoints = [self._trainer.checkpoint(state) for state in states]
        logits_df = compute_logits_by_epoch(test_df, checkpoints)
        metrics_df = compute_ranking_metrics(logits_df, "logit", ["epoch_no"])
        metrics_by_epoch = {
            row.epoch_no: (row.auprc, row.auroc) for row in metrics_df.collect()
        }
        log_records, improved_checkpoints = [], []
        for state, checkpoint in zip(states, checkpoints):
            epoch_no = checkpoint.epoch_no
            loss = state.losses[-1]
            auprc, auroc = metrics_by_epoch.get(epoch_no, (None, None))
            is_best = (auprc or 0) > (self.best.auprc if self.best else 0)
            epoch = _Epoch(epoch_no, self._attempt, loss, auprc, auroc, is_best)
            log.info("Run %s: %s", self._run.run_id, epoch._asdict())
            resume_state = {
                "setup": self._setup,
                "steps": state.steps,
                "state": state.state,
            }
            log_records.append(epoch._asdict() | resume_state)
            if is_best:
                self.best = epoch
                improved_checkpoints.append(checkpoint)
        if improved_checkpoints:
            upsert_checkpoints(
                test_df.sparkSession,
                improved_checkpoints,
                self._run.path("checkpoints"),
            )
        self._log.append("epochs", self._run.run_id, log_records)
        self.state = states[-1]


def _finalise_run(
    run: TrainingRun,
    final_checkpoint: Checkpoint,
    best_epoch: _Epoch | None,
    test_df: DataFrame,
) -> None:
    """Write reports for the last epoch and publish the best checkpoint.

    If the holdout set has no positives, the final checkpoint is published instead.
    """
    spark = run.artefacts.spark

    def publish_best_checkpoint() -> None:
        checkpoint = (
            load_active_checkpoint(spark, run.path("checkpoints"))
            if best_epoch
            else final_checkpoint
        )
        overwrite_checkpoints(spark, [checkpoint], run.artefacts.model)

    run_in_parallel(
        spark,
        [
            lambda: _write_holdout_reports(run, final_checkpoint, test_df),
            lambda: overwrite_checkpoints(
                spark, [final_checkpoint], run.path("final_model")
            ),
            publish_best_checkpoint,
        ],
    )
    outcome = {"threshold": THRESHOLD, "final_model": run.path("final_model")}
    if best_epoch:
        outcome |= {"best_epoch": best_epoch.epoch_no, "best_auprc": best_epoch.auprc}
    run.artefacts.run_log.append("outcomes", run.run_id, [outcome])


def _write_holdout_reports(
    run: TrainingRun, final_checkpoint: Checkpoint, test_df: DataFrame
) -> None:
    scored_df = test_df.select(
        CUSTOMER_KEY, LABEL_COL, sigmoid(final_checkpoint.logit()).alias("probability")
    )
    replace_table(
        scored_df.withColumn("predicted", classification.predicted()),
        run.path("holdout"),
    )
    outcome_counts = classification.count_outcomes(run.holdout())

    def write_report(name: str, report_df: DataFrame) -> None:
        for row in replace_table(report_df, run.path(name)).collect():
            log.info("Held-out %s: %s", name, row.asDict())

    run_in_parallel(
        run.artefacts.spark,
        [
            lambda: write_report(
                "confusion_matrix", classification.confusion_matrix(outcome_counts)
            ),
            lambda: write_report(
                "class_report", classification.class_report(outcome_counts)
            ),
        ],
    )
