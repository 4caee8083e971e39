"""Incremental hashing of texts that are too large for one value and are stored as ordered parts."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartscore.llm.frames import map_batches


def digest_parts(
    df: DataFrame,
    key: str,
    order_col: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, per key, the SHA-256 hex digest of each text column and the sum of each count column.

    Parts are concatenated in `order_col` order. SHA-256 can't be parallelised, so a key's parts
    stream through a single task, which holds one batch in memory at a time. Null keys form one
    group, and null texts and counts are ignored.
    """
    schema = df.select(key, *text_cols, *count_cols).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key_value, group in groupby(rows, itemgetter(key)):
            hashers, sums = {
                name: hashlib.sha256() for name in text_cols
            }, dict.fromkeys(count_cols, 0)
            for row in group:
                for name, hasher in hashers.items():
                    hasher.update((row[name] or "").encode())
                for name in count_cols:
                    sums[name] += row[name] or 0
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key: key_value, **digests, **sums}], arrow_schema
            )

    sorted_df = (
        df.select(order_col, *schema.names)
        .repartition(key)
        .sortWithinPartitions(key, order_col)
    )
    return map_batches(sorted_df, hash_partition, schema.toDDL())
