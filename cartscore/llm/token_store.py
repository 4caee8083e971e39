"""Huffman-compressed storage for a tokenized corpus.

A store is a directory of three Parquet tables, so Spark commits, splits and prunes them as usual:

- `code`: a single row with `code_lengths` (one byte per token id) and `block_size`.
- `documents`: one file per shard, sorted by `doc_id` within and across files. Each row holds the
  encoded `payload`, the bit offsets of its blocks (`checkpoints`), `n_tokens`, its `shard` and its
  token `offset` within the shard.
- `shards`: the global token offset of each shard. Written last, it marks the store as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit

from cartscore.llm.frames import broadcast_if_small, map_batches, materialise
from cartscore.llm.huffman import MAX_CODE_LENGTH, HuffmanCode, limited_code_lengths
from cartscore.llm.ragged import (
    to_list_array,
    iter_chunk_slices,
    lengths_to_offsets,
    pack,
    unpack,
)
from cartscore.llm.token_ids import TOKEN_ID_DTYPE
from cartscore.session import get_shuffle_partitions, create_small_df

_CODE_SCHEMA = "code_lengths binary, block_size int"
_ENCODED_SCHEMA = "doc_id bigint, shard int, n_tokens bigint, checkpoints array<bigint>, payload binary"
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, offset bigint"
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    most_bits: int = 18,
    block_size: int = 256,
    shards: int | None = None,
    key_col: str = "doc_id",
    ids_col: str = "ids",
) -> None:
    """Write packed token ids to a new store, using the corpus's optimal length-limited Huffman code.

    `most_bits` limits the code length and decoding table size; ids must be below `2 ** most_bits`.
    `shards` defaults to the number of shuffle partitions. Null ids are treated as an empty document
    and null keys sort last. Rows with duplicate keys are all written, ordered by encoded payload.
    Other columns are dropped, and empty input produces an empty store.
    """
    if not 1 <= most_bits <= MAX_CODE_LENGTH or block_size < 1:
        raise ValueError(
            f"Codes have 1 to {MAX_CODE_LENGTH} bits, and blocks at least one id."
        )
    spark = documents.sparkSession
    shards = shards or get_shuffle_partitions(spark)
    columns = col(key_col).cast("bigint").alias("doc_id"), coalesce(
        ids_col, lit(b"")
    ).alias("ids")
    # Materialise the ids: they are read twice, and rereading is far cheaper than retokenizing.
    tokens = materialise(documents.select(*columns), "token-ids")

    code = HuffmanCode(
        limited_code_lengths(_count_token_frequencies(tokens, most_bits), most_bits),
        block_size,
    )
    header = {"code_lengths": code.lengths.tobytes(), "block_size": block_size}
    create_small_df(spark, [header], _CODE_SCHEMA).write.parquet(f"{path}/code")

    # Shuffle only encoded bytes. Range partitioning would encode twice due to its sampling pass.
    quantiles = [i / shards for i in range(1, shards)]
    shard_bounds = np.array(
        quantiles and tokens.approxQuantile("doc_id", quantiles, 0.05 / shards)
    )
    (
        map_batches(
            tokens,
            lambda batches: _encode_batches(batches, code, shard_bounds),
            _ENCODED_SCHEMA,
        )
        .repartitionById(shards, col("shard"))
        .sortWithinPartitions(asc_nulls_last("doc_id"), "payload", "n_tokens")
        .mapInArrow(_with_offsets, _DOCUMENTS_SCHEMA)
        .write.parquet(f"{path}/documents")
    )

    by_shard = (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{path}/documents")
        .groupBy("shard")
    )
    start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_starts = by_shard.agg(F.sum("n_tokens").alias("size")).select(
        "shard", start.alias("shard_start")
    )
    shard_starts.write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a store into `doc_id`, `start` (the global token offset) and packed `ids`.

    If `doc_id_range` is given, only documents in that inclusive range are read and decoded.
    """
    header = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").first()
    code = HuffmanCode(
        np.frombuffer(header["code_lengths"], np.uint8), header["block_size"]
    )
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    if doc_id_range:
        documents = documents.filter(col("doc_id").between(*doc_id_range))
    joined_df = documents.join(shards, "shard").withColumn(
        "start", expr("shard_start + offset")
    )
    schema = "doc_id bigint, start bigint, ids binary"
    return map_batches(
        joined_df, lambda batches: _decode_batches(batches, code), schema
    )


def _count_token_frequencies(tokens: DataFrame, most_bits: int) -> np.ndarray:
    id_limit = 1 << most_bits

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit + 1, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                ids, _ = unpack(batch["ids"][chunk], TOKEN_ID_DTYPE)
                chunk_counts = np.bincount(np.minimum(ids, id_limit))
                counts[: len(chunk_counts)] += chunk_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id bigint, n bigint"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    if id_limit in ids:
        raise ValueError(
            f"Ids of {id_limit} or more need codes of more than {most_bits} bits."
        )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_batches(
    batches: Iterable[pa.RecordBatch], code: HuffmanCode, shard_bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["ids"]):
            doc_ids = batch["doc_id"][chunk]
            ids, offsets = unpack(batch["ids"][chunk], TOKEN_ID_DTYPE)
            payload, byte_offsets, checkpoints = code.encode(ids, offsets)
            token_counts = np.diff(offsets)
            shard_ids = np.searchsorted(
                shard_bounds, doc_ids.to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shard_ids.astype(np.int32),
                    "n_tokens": token_counts,
                    "checkpoints": to_list_array(
                        checkpoints, code.blocks(token_counts)
                    ),
                    "payload": pack(payload, byte_offsets),
                }
            )


def _with_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield batch.append_column("offset", pa.array(offsets[:-1]))
        base_offset = offsets[-1]


def _decode_batches(
    batches: Iterable[pa.RecordBatch], code: HuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            rows = batch[chunk]
            token_counts = rows["n_tokens"].to_numpy()
            checkpoints = rows["checkpoints"].flatten().to_numpy()
            ids = code.decode(*unpack(rows["payload"]), checkpoints, token_counts)
            packed = pack(ids, lengths_to_offsets(token_counts))
            yield rows.select(["doc_id", "start"]).append_column("ids", packed)
