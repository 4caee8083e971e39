"""Model checkpoint tables: one network per row. The row with the highest `epoch_no` is active."""

from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartscore.models.checkpoint import Checkpoint
from cartscore.schemas import CHECKPOINT_SCHEMA
from cartscore.session import create_small_df
from cartscore.sources.tables import overwrite_partitions, replace_table


def read_checkpoint_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a checkpoint table."""
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path)


def collect_latest_records(
    checkpoints_df: DataFrame, limit: int
) -> list[dict[str, Any]]:
    """Collect up to `limit` rows of a checkpoint table, latest epoch first."""
    return checkpoints_df.orderBy(desc("epoch_no")).limit(limit).toArrow().to_pylist()


def load_latest_checkpoints(
    spark: SparkSession, path: str, limit: int
) -> list[Checkpoint]:
    """Load up to `limit` checkpoints, latest epoch first. Raise ValueError if there are none."""
    records = collect_latest_records(read_checkpoint_table(spark, path), limit)
    if not records:
        raise ValueError(f"There is no checkpoint in {path}.")
    return [Checkpoint.from_record(record) for record in records]


def load_active_checkpoint(spark: SparkSession, path: str) -> Checkpoint:
    """Load the checkpoint used for serving, which is the one with the latest epoch."""
    return load_latest_checkpoints(spark, path, 1)[0]


def iter_checkpoint_batches(
    spark: SparkSession, path: str, size: int = 20
) -> Iterator[list[Checkpoint]]:
    """Yield all checkpoints, latest epoch first, in batches of up to `size` to bound memory use."""
    checkpoints_df = remaining_df = read_checkpoint_table(spark, path)
    while records := collect_latest_records(remaining_df, size):
        yield [Checkpoint.from_record(record) for record in records]
        if len(records) < size:
            return
        remaining_df = checkpoints_df.filter(col("epoch_no") < records[-1]["epoch_no"])


def overwrite_checkpoints(
    spark: SparkSession, checkpoints: Iterable[Checkpoint], path: str
) -> None:
    """Overwrite a table with the given checkpoints."""
    replace_table(_checkpoints_to_df(spark, checkpoints), path)


def upsert_checkpoints(
    spark: SparkSession, checkpoints: Iterable[Checkpoint], path: str
) -> None:
    """Upsert checkpoints into a table partitioned by epoch, overwriting any matching epochs."""
    overwrite_partitions(_checkpoints_to_df(spark, checkpoints), path, "epoch_no")


def _checkpoints_to_df(
    spark: SparkSession, checkpoints: Iterable[Checkpoint]
) -> DataFrame:
    return create_small_df(
        spark, (checkpoint.to_record() for checkpoint in checkpoints), CHECKPOINT_SCHEMA
    )
