"""Storage for artefacts that are fitted during feature preparation and loaded downstream."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartscore.functions.regions import UNKNOWN_REGION
from cartscore.models.feature_space import FeatureSpace
from cartscore.models.linear import LinearModel
from cartscore.schemas import FEATURES
from cartscore.session import run_in_parallel, create_small_df
from cartscore.sources.run_log import RunLog
from cartscore.sources.tables import replace_table

# Approximate size of one region's weights, which are sent to every task along with its name.
_BYTES_PER_REGION = 64

_SCALER_SCHEMA = "feature string, feature_index int, mean double, scale double"
_REGION_CODES_SCHEMA = "region string, region_encoded int, profiles bigint"
_FEATURE_LIST_SCHEMA = "feature_names array<string>, median_ticket double"
_LINEAR_MODEL_SCHEMA = """
    space struct<
        feature_names: array<string>,
        scaler_mean: array<double>,
        scaler_scale: array<double>,
        region_names: array<string>
    >,
    intercept double,
    feature_coefficients array<double>,
    region_coefficients array<double>,
    objective double
"""


@dataclass(frozen=True)
class FittedFeatures:
    """A feature space and the median ticket used to derive its high-value flag."""

    space: FeatureSpace
    median_ticket: float | None


@dataclass(frozen=True)
class ArtefactStore:
    """Access to the tables and subfolders of an artefact folder."""

    spark: SparkSession
    folder: str

    @property
    def model(self) -> str:
        """Path to the checkpoint table with the best network of the last completed training run."""
        return f"{self.folder}/model"

    @property
    def run_log(self) -> RunLog:
        """The log of all training runs."""
        return RunLog(self.spark, f"{self.folder}/run_log")

    def run_folder(self, run_id: str) -> str:
        """Return the folder for a training run's states, checkpoints and predictions."""
        return f"{self.folder}/runs/{run_id}"

    def save_scaler(self, scaler_df: DataFrame) -> DataFrame:
        """Save each feature's mean and scale, and return the saved table."""
        return replace_table(scaler_df, f"{self.folder}/scaler")

    def save_region_codes(self, codes_df: DataFrame) -> DataFrame:
        """Save the region codes and return the saved table."""
        return replace_table(codes_df, f"{self.folder}/region_codes")

    def save_feature_list(self, median_ticket: float | None) -> None:
        """Save the ordered feature names and the median ticket used to derive the features."""
        record = {"feature_names": list(FEATURES), "median_ticket": median_ticket}
        self._save_record("feature_list", record, _FEATURE_LIST_SCHEMA)

    def save_linear_model(self, model: LinearModel) -> None:
        """Save a linear model together with its scaler and region codes."""
        self._save_record("linear_model", model.to_record(), _LINEAR_MODEL_SCHEMA)

    def load_linear_model(self) -> LinearModel:
        """Load the most recently saved linear model."""
        [row] = self._read("linear_model", _LINEAR_MODEL_SCHEMA).collect()
        return LinearModel.from_record(row.asDict(recursive=True))

    def region_codes(self) -> DataFrame:
        """Read the saved code and profile count for each region."""
        return self._read("region_codes", _REGION_CODES_SCHEMA)

    def load_scaler(self) -> FittedFeatures:
        """Load the feature list and scaler without the region codes."""
        dfs = self._read("feature_list", _FEATURE_LIST_SCHEMA), self._read(
            "scaler", _SCALER_SCHEMA
        )
        [feature_list], scaler_rows = run_in_parallel(
            self.spark, (df.collect for df in dfs)
        )
        stats_by_feature = {row.feature: row for row in scaler_rows}
        space = FeatureSpace(
            feature_names=feature_list.feature_names,
            scaler_mean=[
                stats_by_feature[name].mean for name in feature_list.feature_names
            ],
            scaler_scale=[
                stats_by_feature[name].scale for name in feature_list.feature_names
            ],
            region_names=[UNKNOWN_REGION],
        )
        return FittedFeatures(space, feature_list.median_ticket)

    def load_features(self, most_bytes: int = 256 << 20) -> FittedFeatures:
        """Load the feature list, scaler and region codes for model training.

        Raises ValueError before collecting regions that would add over `most_bytes` to the model.
        """
        size_df = self.region_codes().selectExpr(
            f"sum(octet_length(region) + {_BYTES_PER_REGION})"
        )
        fitted, [size] = run_in_parallel(self.spark, [self.load_scaler, size_df.first])
        if (size or 0) > most_bytes:
            raise ValueError(
                f"The regions take {size} bytes, too many to send to every task."
            )
        code_rows = sorted(
            self.region_codes().collect(), key=lambda row: row.region_encoded
        )
        region_names = [row.region for row in code_rows] or fitted.space.region_names
        return replace(fitted, space=replace(fitted.space, region_names=region_names))

    def _save_record(self, table: str, record: Mapping[str, Any], schema: str) -> None:
        replace_table(
            create_small_df(self.spark, [record], schema), f"{self.folder}/{table}"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
