"""Replay a stored table through a streaming query to test the query before deployment."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from cartscore.session import get_shuffle_partitions
from cartscore.sources import folders
from cartscore.streaming.feeds import FileStreamSource

# Adaptive query execution doesn't coalesce state partitions, so use fewer for small tables.
_MIN_BYTES_PER_PARTITION = 256 * 1024


def replay(
    df: DataFrame,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Split the rows into batches and run the streaming query on one batch at a time.

    The query stops after each batch and restarts from its checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = folders.scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    batched_df.write.parquet(staging_dir, partitionBy="delivery")

    estimated_partitions = (
        2 + folders.size_in_bytes(spark, staging_dir) // _MIN_BYTES_PER_PARTITION
    )
    num_partitions = min(estimated_partitions, get_shuffle_partitions(spark))
    source = FileStreamSource(
        spark,
        f"{scratch_dir}/inbox",
        f"{scratch_dir}/progress",
        state_partitions=num_partitions,
    )
    folders.create_folder(spark, source.inbox)
    batch_dirs = sorted(
        name for name in folders.list_names(spark, staging_dir) if "delivery=" in name
    )
    if not batch_dirs:
        start_query(source).awaitTermination()
    for batch_no, name in enumerate(batch_dirs):
        folders.move(spark, f"{staging_dir}/{name}", f"{source.inbox}/{batch_no}")
        start_query(source).awaitTermination()
