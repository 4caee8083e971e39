"""Test prediction by partial matching (PPM) against a reference coder and on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartscore.llm.context_trees import (
    ByteModel,
    compute_code_lengths,
    build_context_trees,
    distinct_suffixes,
    extract_ngrams,
)
from cartscore.llm.language_id import fit_language_models, identify_languages
from cartscore.llm.queries import language_predictions
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    collect_sorted,
    random_texts,
    read_sample_rows,
)

NGRAM_ORDER = 3
TRAINING_TEXTS = random_texts("aaabbcé ", 60, 40)
LABELLED_SCHEMA = "lang string, text string"


def steps(text):
    symbols = ("start", *text.encode(), "end")
    return [
        (symbols[max(i - NGRAM_ORDER, 0) : i], symbols[i])
        for i in range(1, len(symbols))
    ]


def reference_ppm_bits(training_texts, text):
    counts = defaultdict(Counter)
    for context, symbol in (
        step for training_text in training_texts for step in steps(training_text)
    ):
        for start in range(len(context) + 1):
            counts[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in steps(text):
        excluded = set()
        for symbol_counts in filter(
            None, (counts[context[start:]] for start in range(len(context) + 1))
        ):
            total = sum(
                n for other, n in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(symbol_counts.get(symbol, len(symbol_counts)) / total)
            if symbol in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(257 - len(excluded))
    return bits


def build_context_tree(spark, texts, max_ngrams):
    labelled_df = frame(spark, (("one", text) for text in texts), LABELLED_SCHEMA)
    return build_context_trees(labelled_df, "lang", "text", NGRAM_ORDER, max_ngrams)[
        "one"
    ]


def test_code_lengths_match_reference_ppm_with_exclusion(spark):
    model = ByteModel.partial_matching(
        build_context_tree(spark, TRAINING_TEXTS, 10_000)
    )
    texts = random_texts("abcéz ", 40, 25, seed=2)
    expected = [reference_ppm_bits(TRAINING_TEXTS, text) for text in texts]
    assert compute_code_lengths(pa.array(texts), [model], NGRAM_ORDER)[
        :, 0
    ] == pytest.approx(expected)


def test_pruned_tree_respects_size_limit_and_probabilities_sum_to_one(spark):
    tree = build_context_tree(spark, TRAINING_TEXTS, 260)
    assert 100 < sum(len(level.grams) for level in tree) <= 260
    ngrams, _ = extract_ngrams(pa.array(random_texts("abcéz ", 10, 10)), NGRAM_ORDER)
    all_symbols = np.array([*range(1, 257), 258])
    continuations = [
        distinct_suffixes(ngram >> 9 << 9 | all_symbols, NGRAM_ORDER)
        for ngram in ngrams
    ]
    for model in (ByteModel.partial_matching(tree), ByteModel.interpolated(tree)):
        totals = [np.exp2(-model.bits(suffixes)).sum() for suffixes in continuations]
        assert totals == pytest.approx([1] * len(ngrams))


def test_handles_edge_case_texts_ties_and_column_collisions(spark):
    rows = [("b", "twice")] * 3 + [("a", "twice")] * 3 + [(None, "twice"), ("c", None)]
    models = fit_language_models(frame(spark, rows, LABELLED_SCHEMA))
    input_df = make_documents(spark, [*EDGE_CASE_TEXTS, "12 + 3"]).withColumn(
        "score", lit("old")
    )
    predictions = collect_sorted(identify_languages(input_df, models))
    assert models.languages == ["a", "b", "c"]
    assert [row["doc_id"] for row in predictions if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        3,
        15,
    ]
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions)
    assert predictions[4]["lang_pred"] == predictions[5]["lang_pred"] == "a"
    assert predictions[4]["score"] == pytest.approx(0.5)
    assert predictions[9]["score"] < 0.01


def test_language_is_undetermined_without_training_data(spark):
    models = fit_language_models(frame(spark, [], LABELLED_SCHEMA))
    [row] = identify_languages(make_documents(spark, ["words"]), models).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents(spark, []), models).isEmpty()


def test_held_out_accuracy(spark, small_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(small_dir, "documents")
    }
    held_out = language_predictions(spark, small_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.97
