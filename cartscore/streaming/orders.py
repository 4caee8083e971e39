"""Order and payment streams that maintain the cleaned order, payment summary and profile tables."""

import hashlib
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartscore.jobs.deliveries import IncrementalProfileStore
from cartscore.operators.cleaning import clean_orders
from cartscore.operators.orders import OrderLookups, join_orders, summarise_payments
from cartscore.operators.profiles import DEFAULT_CUTOFF
from cartscore.session import run_in_parallel
from cartscore.sources.folders import create_marker, exists, size_in_bytes
from cartscore.sources.tables import (
    LOOKUP_SOURCES,
    read_tables,
    replace_table,
    table_path,
)
from cartscore.sources.upsert_table import UpsertTable
from cartscore.streaming.feeds import FileStreamSource, get_current_batch_id

_PAYMENT_SUMMARY_SCHEMA = """
    order_id string, metodos_pago bigint, cuotas_maximas int,
    valor_total_pagado double, uso_credito int
"""


def append_clean_orders(source: FileStreamSource, output_path: str) -> StreamingQuery:
    """Clean incoming orders and append them to a Parquet table with exactly-once semantics."""
    cleaned_df = clean_orders(source.read("shop_orders"))
    return source.start(
        cleaned_df.writeStream.format("parquet").option("path", output_path)
    )


def get_payment_summaries_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the target table of `update_payment_summaries`."""
    return UpsertTable(spark, output_path, "order_id", _PAYMENT_SUMMARY_SCHEMA)


def update_payment_summaries(
    source: FileStreamSource, output_path: str
) -> StreamingQuery:
    """Upsert per-order payment summaries, writing only the orders affected by each micro-batch."""
    summaries_df = summarise_payments(source.read("order_payments"))
    return source.start_upserts(
        summaries_df, get_payment_summaries_table(source.spark, output_path)
    )


def prepare_lookups(spark: SparkSession, data_dir: str, cache_dir: str) -> OrderLookups:
    """Precompute the order lookup tables, sorted by join key, to avoid rebuilding them per batch.

    The results are cached in `cache_dir` and reused while the source files are unchanged.
    """
    raw_tables = read_tables(spark, data_dir, LOOKUP_SOURCES)
    fingerprints = [
        (sorted(df.inputFiles()), size_in_bytes(spark, table_path(data_dir, table)))
        for table, df in raw_tables.items()
    ]
    names = ("buyers", "summaries")
    version_dir = f"{cache_dir}/{hashlib.sha256(repr((names, fingerprints)).encode()).hexdigest()[:32]}"
    paths = [f"{version_dir}/{name}" for name in names]
    if exists(spark, f"{version_dir}/finished"):
        buyers_df, *summary_dfs = map(spark.read.parquet, paths)
    else:
        sorted_dfs = OrderLookups.from_raw(raw_tables).in_key_order()
        write_tasks = [
            partial(replace_table, df, path) for df, path in zip(sorted_dfs, paths)
        ]
        buyers_df, *summary_dfs = run_in_parallel(spark, write_tasks)
        create_marker(spark, f"{version_dir}/finished")
    return OrderLookups(buyers_df, summary_dfs)


def update_profiles(
    source: FileStreamSource,
    lookups: OrderLookups,
    store_path: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> StreamingQuery:
    """Merge incoming orders into the profile store, rewriting only the affected buyer profiles."""

    def merge_batch(orders_df: DataFrame, batch_no: int) -> None:
        store = IncrementalProfileStore(orders_df.sparkSession, store_path, cutoff)
        batch_id = get_current_batch_id(orders_df.sparkSession, batch_no)
        store.add(join_orders(orders_df, *lookups.needed_by(orders_df)), batch_id)

    return source.start(
        source.read("shop_orders").writeStream.foreachBatch(merge_batch)
    )
