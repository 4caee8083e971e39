"""Test the suffix automaton against brute-force n-gram lookup. Inline test data is synthetic."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from cartscore.llm.decontamination import decontaminate, find_contamination
from cartscore.llm.queries import contamination_report
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    collect_sorted,
    random_texts,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_matches(texts, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := words_of(text):
            for start in range(max(len(words) - ngram_size, 0) + 1):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield len(words), len(hit_positions), ids, bool(hit_positions) and 20 * len(
            hit_positions
        ) >= len(words)


@pytest.mark.parametrize("automaton_chars", [250, 10_000])
def test_contamination_matches_brute_force(spark, automaton_chars):
    alphabet = ["a ", "B-", "b, ", "é\n", "c_", "7 "]
    items = [*enumerate(random_texts(alphabet, 30, 16, seed=4))]
    items += [
        (30, None),
        (31, "?!"),
        (32, "TWICE"),
        (32, "twice"),
        (None, "mark"),
        (33, "twice"),
    ]
    texts = EDGE_CASE_TEXTS + random_texts([*alphabet, "other "], 200, 60)
    colliding_df = make_documents(spark, texts).withColumns(
        {"spans": lit(1), "digest": lit(2)}
    )
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    actual = collect_sorted(
        find_contamination(
            colliding_df, benchmark_df, 5, automaton_chars=automaton_chars
        )
    )
    columns = "n_words", "n_hit", "item_ids", "contaminated"
    assert [tuple(map(row.get, columns)) for row in actual] == [
        *brute_force_matches(texts, items, 5)
    ]


def test_drops_documents_at_threshold_and_removes_spans_below_it(spark):
    benchmark_df = frame(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    texts = [
        "é " * 38 + "Secret, answer",
        "é " * 38 + "(SECRET answer) 🙂",
        "secret",
        None,
    ]
    input_df = make_documents(spark, texts).withColumns(
        {"n_hit": lit(9), "rest": lit(8)}
    )
    assert sorted(decontaminate(input_df, benchmark_df).collect()) == [
        (1, "é " * 38 + "() 🙂", 9, 8),
        (2, "secret", 9, 8),
        (3, None, 9, 8),
    ]


def test_removes_many_spans_from_long_document(spark):
    benchmark_df = frame(spark, [(1, "secret\ufeff")], ITEMS_SCHEMA)
    filler = "\ufeff🙂 " * 30
    [row] = decontaminate(
        make_documents(spark, [f"{filler}Secret\ufeff " * 40_000]), benchmark_df
    ).collect()
    assert row.text == f"{filler} " * 40_000


def test_handles_empty_tables(spark):
    assert decontaminate(
        make_documents(spark, ["a"]), frame(spark, [], ITEMS_SCHEMA)
    ).collect() == [(0, "a")]
    assert decontaminate(
        make_documents(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    texts = [row["text"] for row in read_sample_rows(small_dir, "documents")]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(small_dir, "benchmark")
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, ids, contaminated in brute_force_matches(texts, items, 13)
    ]
    assert [
        row[1:] for row in sorted(contamination_report(spark, small_dir).collect())
    ] == expected
    assert any(row[-1] for row in expected)
