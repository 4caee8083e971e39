"""Utilities for reducing shuffle size and mitigating data skew from hot keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from cartscore.functions.columns import string_array_literal
from cartscore.session import get_shuffle_partitions

COPIES_COL = "copies"

# A key with fewer rows than this can't cause a straggler task, regardless of its share of the data.
LEAST_HOT_ROWS = 1000


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into one with a `copies` count, using map-side aggregation."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES_COL))


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a numeric key, in a batch DataFrame or over the lifetime of a stream.

    Spark partially deduplicates batch data on the map side, but shuffles every streaming duplicate
    to its key's partition. Streams are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    input_df = (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    )
    return input_df.dropDuplicates([key])


def explode_copies(rows: DataFrame, key: str, chunk: int = 10_000) -> DataFrame:
    """Replicate each row `copies` times, adding a 1-based `copy_no` index.

    The copies are split into chunks and repartitioned before the final explode to avoid skew.
    """
    chunk_start_expr = (
        f"explode(if({COPIES_COL} > 0, sequence(1L, {COPIES_COL}, {chunk}), array()))"
    )
    copy_no_expr = (
        f"explode(sequence(_start, least(_start + {chunk - 1}, {COPIES_COL})))"
    )
    return (
        rows.withColumn("_start", expr(chunk_start_expr))
        .repartition(key, "_start")
        .withColumn("copy_no", expr(copy_no_expr))
        .drop("_start", COPIES_COL)
    )


def compute_sketches(rows: DataFrame, *agg_exprs: str) -> Row:
    """Eagerly compute sketch aggregates over all rows.

    A single task merges the per-partition sketches, so the input is coalesced first.
    """
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    [result] = rows.coalesce(num_partitions).selectExpr(*agg_exprs).collect()
    return result


def find_hot_keys(rows: DataFrame, key: str, most: int = 200) -> list[str]:
    """Return the keys, as strings, that account for more than about 1/`most` of the rows."""
    return find_hot_keys_by_column(rows, [key], most)[0]


def find_hot_keys_by_column(
    rows: DataFrame, key_cols: Sequence[str], most: int = 200
) -> list[list[str]]:
    """Return the hot keys of each column in a single scan. See `find_hot_keys`."""
    sketch_exprs = (
        f"approx_top_k(string({key}), {most}, {5 * most})" for key in key_cols
    )
    *top_k_by_column, total_rows = compute_sketches(rows, *sketch_exprs, "count(*)")
    min_count = max(LEAST_HOT_ROWS, total_rows / most)
    return [
        [value for value, count in top_k if value is not None and count >= min_count]
        for top_k in top_k_by_column
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Left join with salting to distribute hot and null join keys across partitions.

    The salt is a hash of `spread_by` and the source partition ID, and hot lookup rows are
    replicated for every salt value. Unlike AQE skew handling, this needs no threshold tuning.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    is_hot = array_contains(string_array_literal(hot_keys), col(key).cast("string"))
    salt = expr(f"int(pmod(xxhash64(spark_partition_id(), {spread_by}), {num_salts}))")
    salted_df = rows.withColumn("_salt", when(~is_hot, 0).otherwise(salt))
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted_lookup_df = lookup_df.withColumn("_salt", explode(salt_values))
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def prepare_join_lookup(agg_df: DataFrame, key: str, most_rows: int) -> DataFrame:
    """Prepare an aggregate for a join whose other side may be skewed on the join key.

    The aggregate is evaluated eagerly and broadcast if it has at most `most_rows` rows. AQE would
    also switch to a broadcast join, but only after shuffling the other side. A larger aggregate is
    repartitioned, because AQE can't split a skewed join that shares a stage with an aggregation.
    """
    if (broadcast_df := _broadcast_if_small(agg_df, most_rows)) is not None:
        return broadcast_df
    # Hash the key so the join can't reuse this partitioning; round-robin could differ on a retry.
    return agg_df.repartition(xxhash64(key))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, most_rows: int, spread_by: str
) -> DataFrame:
    """Left join a lookup, broadcasting up to `most_rows` rows and using `salted_join` otherwise."""
    if (broadcast_df := _broadcast_if_small(lookup_df, most_rows)) is not None:
        return rows.join(broadcast_df, key, "left")
    return salted_join(rows, lookup_df, key, find_hot_keys(rows, key), spread_by)


def _broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame | None:
    arrow_table = df.limit(most_rows + 1).toArrow()
    if arrow_table.num_rows > most_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, address_bits: int = 19
) -> DataFrame:
    """Apply a single-hash Bloom filter of the keys in `wanted`, without shuffling `rows`.

    Keys are hashed into a bitmap of 2**address_bits words, which bounds the broadcast size. The
    false positive rate grows with the number of keys, so an exact join must follow.
    """
    word_index = f"shiftrightunsigned(xxhash64({key}), {64 - address_bits})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = wanted.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap_df),
        expr(f"{word_index} = _word AND {bit_mask} & _bits != 0"),
        "semi",
    )


def key_filter(
    wanted: DataFrame, key: str, most_pushed: int = 256
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose key occurs in `wanted`. False positives are possible.

    Up to `most_pushed` keys use predicate pushdown, which lets the scan skip files and pages of a
    sorted table. Larger key sets fall back to `prefilter`.
    """
    keys = _take_distinct(wanted.select(key).dropna(), most_pushed + 1)
    if len(keys) > most_pushed:
        return lambda rows: prefilter(rows, wanted, key)
    predicate = _equals_any(col(key), [value for (value,) in keys])
    return lambda rows: rows.filter(predicate)


def _take_distinct(rows: DataFrame, limit: int) -> list[Row]:
    """Return up to `limit` distinct rows, shuffling only if the first rows are mostly duplicates."""
    head_rows = rows.take(2 * limit)
    distinct_rows = list(dict.fromkeys(head_rows))
    if len(distinct_rows) >= limit or len(head_rows) < 2 * limit:
        return distinct_rows[:limit]
    return rows.distinct().take(limit)


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build an OR of equality predicates, since Parquet prunes an IN list only by its min and max."""
    if len(values) < 2:
        return column == values[0] if values else lit(False)
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
