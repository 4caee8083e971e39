"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartscore.jobs import (
    baselines,
    campaigns,
    chain,
    deliveries,
    features,
    ingest,
    monitoring,
    release,
    scoring,
    training,
)
from cartscore.models.training import TrainingSettings
from cartscore.plans.catalogue import all_queries
from cartscore.schemas import RAW_TABLE_SCHEMAS
from cartscore.session import build_session
from cartscore.sources.tables import replace_table
from cartscore.streaming import commands as streams

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 30


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query against a data directory."""
    result = all_queries()[name](spark, data_dir)
    return replace_table(result, output) if output else result


def gate_release(spark: SparkSession, store: str, model: str, output: str) -> int:
    """Run the release checks, and exit with status 1 unless all of them pass."""
    report = release.check_release(spark, store, model, output)
    report.show(truncate=False)
    return 0 if release.all_passed(report) else 1


class _ExportsAction(argparse.Action):
    """Parse either a single directory or a list of TABLE=PATH pairs."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        paths = dict(value.partition("=")[::2] for value in values)
        if paths.keys() <= RAW_TABLE_SCHEMAS.keys():
            setattr(namespace, self.dest, paths)
        elif len(values) == 1:
            setattr(namespace, self.dest, values[0])
        else:
            parser.error(
                f"{option_string} takes paths for the tables {', '.join(RAW_TABLE_SCHEMAS)}"
            )


COMMANDS: dict[str, Callable[..., Any]] = {
    "ingest": ingest.ingest_profiles,
    "convert": ingest.convert_exports,
    "restore": ingest.restore_store,
    "export-documents": ingest.export_store,
    "snapshots": ingest.backfill_snapshots,
    "merge": deliveries.merge_delivery,
    "features": features.prepare_features,
    "train": training.train_network,
    "baseline": baselines.fit_coefficients,
    "compare-imbalance": baselines.compare_imbalance_strategies,
    "select-penalty": baselines.select_penalty,
    "best-checkpoint": release.select_best_checkpoint,
    "monitor": release.monitor_checkpoints,
    "check": gate_release,
    "score": scoring.score_store,
    "trial": scoring.score_trial,
    "answer": scoring.answer_requests,
    "campaign": campaigns.publish_report,
    "trial-reports": campaigns.publish_trial_reports,
    "contacts": campaigns.write_contact_lists,
    "backtest": campaigns.backtest_campaign,
    "drift": monitoring.report_drift,
    "chain": chain.run_chain,
    "stream-orders": streams.run_clean_orders,
    "stream-payments": streams.run_payment_summaries,
    "stream-profiles": streams.run_profiles,
    "stream-answers": streams.run_answers,
    "stream-campaign": streams.run_daily_summaries,
    "stream-scores": streams.run_latest_scores,
    "query": run_query,
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "exports": {
        "nargs": "+",
        "action": _ExportsAction,
        "help": "folder of CSV exports, each named <table>.csv; or TABLE=PATH for each table",
    },
    "data_dir": {"help": "folder of Parquet tables, each named <table>.parquet"},
    "delivery": {"help": "data folder with the new shop_orders and order_reviews"},
    "store": {"help": "the profile store"},
    "backup": {"help": "the CSV backup of the profile store"},
    "artefacts": {"help": "folder of the scaler, region codes, models and run log"},
    "model": {"help": "a checkpoint table, such as <artefacts>/model"},
    "requests": {"help": "Parquet table of logged requests"},
    "output": {"help": "where the result is written"},
    "work": {"help": "folder in which the chain keeps all stages"},
    "inbox": {"help": "folder into which Parquet files arrive"},
    "progress": {"help": "folder in which the stream keeps its position and state"},
    "interval": {
        "help": "time between batches, such as '1 minute'; else end once caught up"
    },
    "tables": {"nargs": "+", "help": "the tables to convert"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "day to which tenure and recency are measured",
    },
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days of the snapshots",
    },
    "months": {
        "type": int,
        "help": "how long after a cutoff its outcomes are measured",
    },
    "number": {"type": int, "help": "the delivery's number, from 1"},
    "run_id": {"help": "an unfinished training run to continue"},
    "stop_after": {"type": int, "help": "pause once this many epochs are logged"},
    "penalty": {"type": float, "help": "factor of the squared coefficients"},
    "penalties": {"type": float, "nargs": "+", "help": "the factors to try"},
    "limit": {
        "type": int,
        "help": "size of a trial batch, up to 500; 0 takes the whole store",
    },
    "stage": {"choices": chain.STAGES, "help": "run this stage only"},
    "name": {"choices": all_queries(), "metavar": "NAME", "help": "one of %(choices)s"},
}

# The `TrainingSettings` fields exposed as options on the training commands.
_TRAINING_OPTIONS = [
    field.name
    for field in fields(TrainingSettings)
    if isinstance(field.default, int | float)
]


def _option_to_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartscore", description="Credit propensity scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(job).parameters
        for option, parameter in parameters.items():
            if option in _OPTIONS:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    _option_to_flag(option), required=required, **_OPTIONS[option]
                )
        if "settings" in parameters:
            for option in _TRAINING_OPTIONS:
                default = getattr(TrainingSettings, option)
                subparser.add_argument(
                    _option_to_flag(option),
                    type=type(default),
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if overrides := {
        option: options.pop(option) for option in _TRAINING_OPTIONS if option in options
    }:
        options["settings"] = TrainingSettings(**overrides)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartscore").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](build_session(f"cartscore {command}"), **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s: %s", command, error)
        return 2
    if isinstance(result, ingest.IngestRun):
        result = result.report()
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return result if isinstance(result, int) else 0
