"""Corpus table loading and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartscore.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality (0 or 1)
    - `benchmark`: item_id, text
    - `pages`: page_id, url
    - `conversations`: conv_id, turn, role, text
    - `embeddings`: vec_id, embedding
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the deterministic 20% holdout set reserved for evaluation."""
    return crc32(col(key).cast("string")) % 5 == 0
