"""Test pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartscore.llm.queries import nearest_embeddings
from cartscore.llm.vector_search import quantise, top_inner_products
from tests.llm.samples import frame, read_sample_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], vectors[vec_id])))
            for vec_id in vectors
        }
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def test_matches_brute_force_across_blocks_with_skewed_norms_and_ties(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(400, 12)) * 0.7 ** np.arange(12) * rng.exponential(9, (400, 1))
    )
    matrix[::3] = matrix[5]
    matrix[10] = 0
    vectors = dict(enumerate(matrix.astype(int).tolist()))
    vectors_df = frame(spark, vectors.items(), VECTOR_SCHEMA).withColumn(
        "score", lit("old")
    )
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4, block_rows=50
    )
    assert sorted(actual_df.collect()) == [
        *brute_force_top_k(vectors, range(0, 400, 5), 4)
    ]


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, [-2.0]),
        (2, []),
        (3, None),
        (None, [9.0]),
    ]
    rows += [(4, [1.0, None]), (5, [math.nan]), (6, [-math.inf])]
    vectors_df = frame(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = vectors_df.withColumn("vector", quantise("embedding", 2))
    expected = brute_force_top_k({0: [2, -1], 1: [-4], 2: []}, range(3), 10)
    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == [*expected]


def test_empty_corpus_returns_no_matches(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, empty_df).isEmpty()
    assert top_inner_products(
        frame(spark, [(1, [1])], VECTOR_SCHEMA), empty_df
    ).isEmpty()


def test_rejects_vectors_whose_scores_could_overflow(spark):
    large_norm_df = frame(spark, [(1, [2**32])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(large_norm_df, large_norm_df)


def test_matches_brute_force_on_sample_embeddings(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(nearest_embeddings(spark, medium_dir).collect()) == [*expected]
