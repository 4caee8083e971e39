"""Test the pipeline on sample documents plus synthetic cases that target each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cartscore.llm.frames import materialise
from cartscore.llm.queries import PIECE_MODEL
from cartscore.llm.token_ids import resolve_tokenizer_path
from tests.llm.samples import read_sample_rows


def test_each_stage_drops_targeted_cases_and_keeps_clean_documents(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(small_dir, "labels") if row["quality"]
    }
    long_texts = [
        r["text"]
        for r in rows
        if r["doc_id"] in high_quality_ids and r["n_chars"] > 5000
    ]
    benchmark_text = read_sample_rows(small_dir, "benchmark")[0]["text"]
    reversed_text = " ".join(long_texts[1].split()[::-1])
    synthetic_texts = {
        -1: None,
        -2: "Buy " * 300,
        -3: "这是 一段 用 别的 文字 写成 的 文章 它 没有 对应 的 语言 模型",
        10_001: long_texts[0],
        10_002: long_texts[0] + " the end",
        10_003: benchmark_text,
        10_004: reversed_text + " " + " ".join(benchmark_text.split()[:14]),
    }
    null_row = dict.fromkeys(rows[0])
    rows += [
        {**null_row, "doc_id": doc_id, "text": text}
        for doc_id, text in synthetic_texts.items()
    ]
    colliding_columns = {"score": 7, "rest": 8, "n_hit": 9}
    docs = spark.createDataFrame(
        pa.Table.from_pylist([{**row, **colliding_columns} for row in rows])
    )

    snapshots = [{row["doc_id"]: {**row, **colliding_columns} for row in rows}]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, small_dir), name)
        snapshots.append({row["doc_id"]: row for row in docs.toArrow().to_pylist()})
    raw, quality_filtered, language_filtered, deduplicated, decontaminated, encoded = (
        snapshots
    )

    assert {-1, -2} <= raw.keys() - quality_filtered.keys()
    assert quality_filtered.keys() - language_filtered.keys() == {-3}
    assert len(high_quality_ids - language_filtered.keys()) <= 2
    assert {10_001, 10_002} <= language_filtered.keys() - deduplicated.keys()
    assert all(row == raw[doc_id] for doc_id, row in deduplicated.items())
    assert 10_003 in deduplicated.keys() - decontaminated.keys()
    assert decontaminated[10_004]["text"].rstrip(" .,") == reversed_text.rstrip(" .,")
    assert decontaminated[10_004]["n_chars"] == len(decontaminated[10_004]["text"])
    assert sum(
        row == raw[doc_id] for doc_id, row in decontaminated.items()
    ) > 0.95 * len(deduplicated)
    tokenizer = SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL))
    token_ids = {
        doc_id: np.frombuffer(row["ids"], "<u4").tolist()
        for doc_id, row in encoded.items()
    }
    assert token_ids == {
        doc_id: [1, *tokenizer.encode(row["text"]), 2]
        for doc_id, row in decontaminated.items()
    }


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_good_quality, [None, -4, -3, -3]),
        (corpus_pipeline.keep_known_languages, [None, -4, -3, -3]),
        (corpus_pipeline.keep_first_of_duplicates, [None, -4, -3, -2, -1]),
        (corpus_pipeline.remove_benchmark_text, [None, -4, -3, -3, -2, -1]),
        (corpus_pipeline.encode_documents, [None, -4, -3, -3, -2, -1]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tiny_dir, stage, expected):
    rows = read_sample_rows(tiny_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(tiny_dir, "labels") if row["quality"]
    }
    long_texts = (
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 1000
    )
    texts = [" ".join(text.split()[::-1]) for text in long_texts]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, texts[0]),
        (-3, texts[0]),
        (None, texts[0]),
    ]
    edge_cases += [(-4, "\n".join(texts))]
    rows += [
        {**dict.fromkeys(rows[0]), "doc_id": doc_id, "text": text}
        for doc_id, text in edge_cases
    ]
    colliding_columns = dict.fromkeys(
        ["score", "lang_pred", "stays", "spans", "bytes_before", "ids"], 1
    )
    docs = spark.createDataFrame(
        pa.Table.from_pylist([row | colliding_columns for row in rows])
    )
    actual_df = stage(spark, docs, tiny_dir).filter("doc_id IS NULL OR doc_id < 0")
    assert [
        row.doc_id for row in actual_df.select("doc_id").orderBy("doc_id").collect()
    ] == expected
    assert (
        stage is corpus_pipeline.encode_documents or actual_df.columns == docs.columns
    )


def test_empty_tables_produce_no_tokens(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
