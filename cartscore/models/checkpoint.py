"""Network checkpoints, bundled with their feature space and scored as a Spark column."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from cartscore.models.feature_space import FeatureSpace
from cartscore.models.network import Network

# Requests are not range-checked. If a logit overflows, it is recomputed with the inputs scaled
# down to this magnitude, at which the probability has already saturated to exactly 0 or 1.
_MAX_SAFE_INPUT = 1e250


@dataclass(frozen=True)
class Checkpoint:
    """A snapshot of the network at the end of an epoch."""

    epoch_no: int
    space: FeatureSpace
    network: Network

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialise a checkpoint from a checkpoint table row."""
        space = FeatureSpace.from_record(record)
        network = Network.from_record(record)
        return cls(record["epoch_no"], space, network)

    def to_record(self) -> dict[str, Any]:
        """Serialise the checkpoint to a checkpoint table row."""
        return {
            "epoch_no": self.epoch_no,
            **asdict(self.space),
            **self.network.to_record(),
        }

    def logit(self) -> Column:
        """Return the logit column. Requires non-null unscaled features and a `region` column.

        Columns are sent to Python unchanged in Arrow batches, so checkpoints that score the same
        rows share one transfer. The fixed-size weights are serialised in the task closure.
        """
        space = self.space
        mean, scale = np.array([space.scaler_mean, space.scaler_scale])[
            :, :, np.newaxis
        ]
        # Code -1 indexes the mean embedding, the fallback if training never saw the unknown region.
        embeddings = self.network.region_embedding.astype(np.float64)
        network = replace(
            self.network,
            region_embedding=np.vstack([embeddings, embeddings.mean(axis=0)]),
        )

        @arrow_udf(DoubleType())
        def network_logit(regions: pa.Array, *features: pa.Array) -> pa.Array:
            inputs = np.array([column.to_numpy() for column in features], np.float64)
            codes = regions.to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                logits = network.logits((inputs - mean) / scale, codes)
            if (non_finite := ~np.isfinite(logits)).any():
                outliers = np.nan_to_num(inputs[:, non_finite])
                rescaled = outliers / np.maximum(
                    np.abs(outliers).max(axis=0) / _MAX_SAFE_INPUT, 1
                )
                logits[non_finite] = network.logits(
                    (rescaled - mean) / scale, codes[non_finite]
                )
            return pa.array(logits)

        # Mark the UDF nondeterministic, or Spark would inline it in later filters and run it twice.
        return network_logit.asNondeterministic()(
            space.region_code(), *space.feature_names
        )
