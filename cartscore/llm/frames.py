"""DataFrame helpers for processing text in Arrow batches and materialising intermediate tables."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartscore.llm.ragged import CHUNK_BYTES, iter_chunk_slices
from cartscore.sources.folders import scratch_folder

type Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def sanitise_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one.

    Each batch has several off-heap copies, and documents fill Spark's default 64 MB limit.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, "8m"))


def _release_memory_between_batches[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Release unused memory to the OS before yielding each batch.

    Arrow and NumPy use separate allocators and workers are reused across stages, so a worker
    would otherwise retain the sum of both allocators' peak usage.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield batch


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with reduced memory usage, for rows that contain full documents."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_release_memory_between_batches(batches)), schema
    )


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    lasting: bool = False,
) -> DataFrame:
    """Add columns computed by a kernel from non-null strings or binaries, without a shuffle.

    The kernel is broadcast along with its model, and each task deserialises its own copy. It
    receives chunks of complete values and returns one array per column in `schema`. Input columns
    with those names are overwritten; all others are preserved and stay in the JVM.

    If `lasting` is true, each worker caches the kernel and its state across tasks.
    """
    _limit_arrow_batch_size(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(kernel)}
    )

    @arrow_udf(struct)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_kernel = broadcast.value.get("kept") or pickle.loads(
            broadcast.value["pickled"]
        )
        if lasting:
            broadcast.value["kept"] = local_kernel
        for batch in _release_memory_between_batches(batches):
            for chunk in iter_chunk_slices(batch, chunk_bytes):
                results = zip(local_kernel(batch[chunk]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it in every filter on its output.
    temp_col = f"results_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, apply_kernel.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in struct.names}
    ).drop(temp_col)


def nest_other_columns(df: DataFrame, text: str = "text") -> DataFrame:
    """Select `text` and nest all other columns in a `rest` struct so they can't be overwritten."""
    rest = F.struct("*").withField(text, lit(""))
    return df.select(col(text).alias("text"), rest.alias("rest"))


def unnest_other_columns(df: DataFrame, text: str = "text") -> DataFrame:
    """Reverse `nest_other_columns`, dropping any columns added since."""
    return df.select(col("rest").withField(text, col("text")).alias("row")).select(
        "row.*"
    )


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared scratch folder and read it back, so it survives executor loss."""
    path = f"{scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is within `most_rows`.

    Larger tables are shuffled. A materialised table shares no stage with an aggregation, which
    lets adaptive query execution split skewed join partitions.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
