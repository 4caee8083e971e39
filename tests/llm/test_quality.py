"""Test k-NN quality scores against a brute-force reference and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartscore.llm.quality import SHARPNESS, fit_quality_model, score_quality
from cartscore.llm.queries import quality_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    collect_sorted,
    random_texts,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_scores_match_weighted_knn_vote(spark):
    alphabet = [f"{word} " for word in random_texts("abcDE!*", 60, 5)]
    texts = ["so " + text for text in random_texts(alphabet, 120, 80)]
    labels_df = frame(
        spark, [(doc_id, doc_id % 2) for doc_id in range(80)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        make_documents(spark, texts), labels_df, most_examples=50, neighbours=5
    )
    expected = []
    for text in texts:
        similarities = model.examples @ model.embed(pa.array([text]))[0]
        is_neighbour = similarities >= sorted(similarities)[-5]
        expected.append(
            np.average(
                model.labels[is_neighbour],
                weights=similarities[is_neighbour] ** SHARPNESS,
            )
        )
    actual = collect_sorted(score_quality(make_documents(spark, texts), model))
    assert len(model.examples) == 50
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-5)


def test_handles_edge_case_inputs_ties_and_column_collisions(spark):
    documents_df = make_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": lit("x"), "quality": lit(5)}
    )
    label_rows = [
        (0, 1),
        (1, 1),
        (4, 1),
        (4, 1),
        (5, 0),
        (6, None),
        (7, 2),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(
        documents_df.union(documents_df),
        frame(spark, label_rows, LABELS_SCHEMA),
        neighbours=1,
    )
    scores = [
        row["score"] for row in collect_sorted(score_quality(documents_df, model))
    ]
    assert model.labels.tolist() == [1, 0]
    assert scores[:6] == pytest.approx([0, 0, 0, 0, 0.5, 0.5])
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )


def test_model_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        make_documents(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, ["a"]), model).first().score == 0.5
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    held_out_df = quality_scores(spark, medium_dir).filter("held_out")
    predictions = dict(held_out_df.select("doc_id", "predicted").collect())
    labels = [
        row
        for row in read_sample_rows(medium_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for quality, min_accuracy in [(0, 0.93), (1, 0.99)]:
        doc_ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in doc_ids])
            >= min_accuracy
        )
