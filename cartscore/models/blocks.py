"""Multi-pass aggregation over cached training data.

Model fitting scans the same rows many times. They are packed once into dense matrix blocks and
cached, so each pass reads the matrices without per-row conversion. Each task returns one partial
sum vector, and tree aggregation limits how many vectors any task or the driver has to merge.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartscore.session import cached, configured

# Maps a partition ID and that partition's blocks to the vectors to sum.
type Contribution = Callable[[int, Iterator[np.ndarray]], Iterable[np.ndarray]]

_PARTIAL_SUM_SCHEMA = "part bigint, vector binary"

# Each block is a single row, so a byte limit is needed to keep a worker's Arrow batches small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class MatrixBlocks:
    """Numeric rows stored as dense matrix blocks, with one matrix column per input column."""

    def __init__(
        self, blocks_df: DataFrame, dtype: type, num_cols: int, fan_in: int
    ) -> None:
        self._packed = blocks_df
        self._dtype = dtype
        self._width = num_cols
        self._fan_in = fan_in
        self._partitions = blocks_df.rdd.getNumPartitions()

    def add_up(self, partition_fn: Contribution) -> np.ndarray | None:
        """Sum the vectors from `partition_fn` across partitions; return None if there are none."""
        dtype, num_cols = self._dtype, self._width

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            buffers = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            matrices = (
                np.frombuffer(block, dtype).reshape(-1, num_cols) for block in buffers
            )
            total = sum(partition_fn(partition_id, matrices))
            if isinstance(total, np.ndarray):
                yield from _make_partial_sum(partition_id, total).to_batches()

        sums = self._packed.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
        group_size = self._fan_in
        while group_size < self._partitions:
            sums = sums.groupBy(expr(f"part DIV {group_size}")).applyInArrow(
                _merge_partial_sums, _PARTIAL_SUM_SCHEMA
            )
            group_size *= self._fan_in
        collected_sums = sums.toArrow()
        return _sum_vectors(collected_sums) if collected_sums.num_rows else None


@contextmanager
def in_blocks(
    rows: DataFrame, dtype: type = np.float64, fan_in: int = 64
) -> Iterator[MatrixBlocks]:
    """Cache non-null numeric rows as blocks within a context, preserving partitioning and order."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack(
                [column.to_numpy() for column in batch.columns], axis=1, dtype=dtype
            )
            yield pa.record_batch({"block": [matrix.tobytes()]})

    with (
        configured(rows.sparkSession, _SMALL_ARROW_BATCH_CONF),
        cached(rows.mapInArrow(pack_batches, "block binary")) as blocks_df,
    ):
        yield MatrixBlocks(blocks_df, dtype, len(rows.columns), fan_in)


def _make_partial_sum(partition_id: int, vector: np.ndarray) -> pa.Table:
    return pa.table(
        {"part": [partition_id], "vector": [vector.astype(np.float64).tobytes()]}
    )


def _sum_vectors(sums: pa.Table) -> np.ndarray:
    """Sum vectors in partition order so floating-point rounding is deterministic across runs."""
    return sum(
        np.frombuffer(vector) for vector in sums.sort_by("part")["vector"].to_pylist()
    )


def _merge_partial_sums(sums: pa.Table) -> pa.Table:
    return _make_partial_sum(min(sums["part"].to_pylist()), _sum_vectors(sums))
