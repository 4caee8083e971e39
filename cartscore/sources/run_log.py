"""The run log: append-only tables of parameters and metrics, partitioned by `run_id`."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartscore.session import create_small_df
from cartscore.sources.folders import exists, has_data

# Each epoch row includes the optimiser's `steps` and `state`, so a single write both logs the
# epoch and commits it as the resume point.
LOG_TABLE_SCHEMAS = {
    "params": "param string, param_value string",
    "epochs": (
        "epoch_no int, attempt int, loss double, auprc double, auroc double, saved boolean, "
        "setup string, steps double, state binary"
    ),
    "candidates": "candidate_no int, penalty double, auprc double, auroc double, selected boolean",
    "outcomes": "best_epoch int, best_auprc double, threshold double, final_model string",
}


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class RunLog:
    """Log of training runs. Each run writes to its own partitions, so runs never conflict."""

    spark: SparkSession
    folder: str

    def append(
        self, table: str, run_id: str, records: Iterable[Mapping[str, Any]]
    ) -> None:
        """Atomically append records, as a single file, to a table in `LOG_TABLE_SCHEMAS`."""
        df = create_small_df(self.spark, records, LOG_TABLE_SCHEMAS[table])
        # The default committer would also publish a file left behind by a crashed append.
        writer = df.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.parquet(f"{self.folder}/{table}/run_id={run_id}", mode="append")

    def append_params(self, run_id: str, params: Mapping[str, Any]) -> None:
        """Log a run's parameters as strings."""
        records = (
            {"param": name, "param_value": str(value)} for name, value in params.items()
        )
        self.append("params", run_id, records)

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """Read a table in `LOG_TABLE_SCHEMAS`, optionally for a single run."""
        schema = f"{LOG_TABLE_SCHEMAS[table]}, run_id string"
        base_path = f"{self.folder}/{table}"
        path = base_path if run_id is None else f"{base_path}/run_id={run_id}"
        if exists(self.spark, path):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(path)
            )
        else:
            df = create_small_df(self.spark, [], schema)
        return df.selectExpr("run_id", *df.columns[:-1])

    def has(self, table: str, run_id: str) -> bool:
        """Return whether a run has logged anything to a table."""
        return has_data(self.spark, f"{self.folder}/{table}/run_id={run_id}")
