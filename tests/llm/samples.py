"""Test data and helpers for the corpus operators. All texts defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "twice",
    "twice",
    "  Two  spaces,\r\nthen" + " " * 53 + "many ",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301a ﬁn",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 \U0001d518 \U0010fffd",
    "nul\x00byte \ufffd ▁mark▁▁",
    "<s></s><unk><0x41> <|endoftext|>a<|startoftext|>",
    "it's 1234.50 'll ##end",
    "x" * 70_000,
    "A very long text. " * 70_000,
]


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return frame(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dictionaries, sorted by ascending key with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from `data_dir` as dictionaries, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def random_texts(
    alphabet: Sequence[str], count: int, max_length: int, seed: int = 1
) -> list[str]:
    """Generate `count` texts, each with up to `max_length` random entries from `alphabet`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]
