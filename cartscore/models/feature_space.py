"""Feature scaling and region encoding for model inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_position, broadcast, col, when

from cartscore.functions.columns import string_array_literal
from cartscore.functions.regions import UNKNOWN_REGION
from cartscore.session import create_small_df


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted scaler and region encoding, saved with every model trained on them."""

    feature_names: list[str]
    scaler_mean: list[float]
    scaler_scale: list[float]
    region_names: list[str]

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialise the feature space from a saved model row."""
        return cls(*(record[field.name] for field in fields(cls)))

    def standardised(self) -> dict[str, str]:
        """Return the SQL expression that standardises each feature, in model input order."""
        parameters = zip(
            self.feature_names, self.scaler_mean, self.scaler_scale, strict=True
        )
        return {
            name: f"(`{name}` - {mean!r}D) / {scale!r}D"
            for name, mean, scale in parameters
        }

    def known_region(self) -> Column:
        """Return `region` if it has an exact match in `region_names`, else `UNKNOWN_REGION`."""
        region = col("region")
        is_known = array_contains(string_array_literal(self.region_names), region)
        return when(is_known, region).otherwise(UNKNOWN_REGION)

    def region_code(self) -> Column:
        """Return the index of `known_region`, or -1 if it is an unlisted `UNKNOWN_REGION`."""
        position = array_position(
            string_array_literal(self.region_names), self.known_region()
        )
        return (position - 1).cast("int")

    def with_region_code(self, df: DataFrame) -> DataFrame:
        """Add `region_code` as `code` with a hash join, whose cost is independent of cardinality."""
        codes = {name: code for code, name in enumerate(self.region_names)}
        records = ({"region": name, "code": code} for name, code in codes.items())
        lookup_df = create_small_df(df.sparkSession, records, "region string, code int")
        encoded_df = df.join(broadcast(lookup_df), "region", "left")
        return encoded_df.fillna({"code": codes.get(UNKNOWN_REGION, -1)})
