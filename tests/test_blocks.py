"""Test Python worker memory usage when scanning cached blocks."""

import tracemalloc

import numpy as np

from cartscore.models.blocks import in_blocks


def test_worker_streams_blocks_without_loading_whole_partition(spark):
    def measure_memory(_, matrices):
        tracemalloc.start()
        try:
            total_bytes = sum(matrix.nbytes for matrix in matrices)
            yield np.array([total_bytes, tracemalloc.get_traced_memory()[1]])
        finally:
            tracemalloc.stop()

    df = spark.range(0, 500_000, numPartitions=1).selectExpr(
        *(f"id AS c{n}" for n in range(10))
    )
    original_conf = spark.conf.getAll
    with in_blocks(df) as blocks:
        total_bytes, peak_bytes = blocks.add_up(measure_memory)
    assert total_bytes == 40_000_000
    assert peak_bytes < total_bytes / 3
    assert spark.conf.getAll == original_conf
