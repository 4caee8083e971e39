"""Exact maximum inner product search over integer vectors, pruning most pairs before scoring.

Candidates are scanned by descending norm. A query terminates early once the product of the norms
falls below its k-th best score. For the remaining queries, vectors are rotated so that the leading
components carry most of the energy. The leading partial inner product plus the product of the two
residual norms then bounds each score by Cauchy-Schwarz, and only pairs that could enter the top k
are scored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from cartscore.llm.frames import materialise
from cartscore.llm.ragged import lengths_to_offsets, row_indices, positions_in_row
from cartscore.session import get_shuffle_partitions

_LEADING_ENERGY = 0.8
_CANDIDATES_PER_STRIP = 128
_COMPONENTS_SCORED_AT_ONCE = 1 << 20
_NO_LOWER_BOUND = -(1 << 62)

# Upper bounds are padded by this fraction of the norm product, far more than any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantise(vector_col: str, scale: int) -> Column:
    """Multiply each component by `scale` and floor it; return null if any is null or non-finite."""
    all_finite = forall(vector_col, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector_col, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[row_indices(offsets), positions_in_row(offsets)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class _BlockSearcher:
    """Runs a top-k search for one block of queries against one block of candidates."""

    rotation: np.ndarray
    leading: int
    k: int

    def search(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        """Return each query's top `k` matches scoring at least its `floor`, and updated thresholds."""
        query_ids = queries["id"].to_numpy()
        thresholds = queries["floor"].to_numpy().copy()
        query_vectors, query_norms, query_reduced = self._prepared(queries)
        vectors, norms, reduced = self._prepared(candidates)
        ids = candidates["id"].to_numpy()
        norm_order = np.argsort(-norms)

        top_k = np.zeros((0, 3), np.int64)
        for start in range(0, len(ids), _CANDIDATES_PER_STRIP):
            chunk = norm_order[start : start + _CANDIDATES_PER_STRIP]
            active = np.flatnonzero(
                query_norms * norms[chunk[0]] * (1 + _BOUND_TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            unpruned = np.nonzero(
                query_reduced[active] @ reduced[chunk].T >= thresholds[active, None]
            )
            rows = active[unpruned[0]]
            columns = chunk[unpruned[1]]
            scores = _compute_inner_products(query_vectors, rows, vectors, columns)
            is_eligible = (scores >= thresholds[rows]) & (
                ids[columns] != query_ids[rows]
            )
            if is_eligible.any():
                entries = np.stack([rows, ids[columns], scores], axis=1)[is_eligible]
                top_k = self._best(np.concatenate([top_k, entries]), thresholds)
        matches = {
            "query_id": query_ids[top_k[:, 0]],
            "vec_id": top_k[:, 1],
            "score": top_k[:, 2],
        }
        return pa.table(matches), thresholds

    def _prepared(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors, their norms, and reduced vectors whose inner products bound the scores."""
        vectors = _to_matrix(block["vector"], len(self.rotation))
        rotated = vectors @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        slack = math.sqrt(_BOUND_TOLERANCE) * norms
        return (
            vectors,
            norms,
            np.column_stack([rotated[:, : self.leading], residual_norms, slack]),
        )

    def _best(self, entries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Keep each query's top `k` (row, id, score) entries; set its threshold to the k-th score."""
        entries = entries[np.lexsort((entries[:, 1], -entries[:, 2], entries[:, 0]))]
        ranks = positions_in_row(lengths_to_offsets(np.bincount(entries[:, 0])))
        kth_entries = entries[ranks == self.k - 1]
        thresholds[kth_entries[:, 0]] = kth_entries[:, 2]
        return entries[ranks < self.k]


def _compute_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx), np.int64)
    chunk_size = max(_COMPONENTS_SCORED_AT_ONCE // left.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return scores


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = 8192,
    key_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Candidates with the query's own key are excluded, and ties go to the smaller key. Rows with a
    null key, vector or component are dropped; keys are deduplicated by keeping the greatest vector.
    Shorter vectors are zero-padded, and vectors whose scores could overflow 64 bits raise a
    ValueError. Other columns are ignored.

    Both inputs are hash-partitioned into blocks of about `block_rows` rows, and a task holds one
    block of each at a time. A first pass over a broadcast block of the highest-norm candidates
    initialises each query's score threshold.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    queries, query_count, query_dim = _stage_vectors(queries, key_col, vector_col)
    candidates, candidate_count, candidate_dim = _stage_vectors(
        candidates, key_col, vector_col
    )
    searcher = _BlockSearcher(
        *_compute_principal_axes(candidates, max(query_dim, candidate_dim, 1)), k
    )
    top_norm_df = (
        candidates.select("energy", "id")
        .orderBy(desc("energy"), "id")
        .limit(block_rows)
    )
    spark = queries.sparkSession
    broadcast_block = spark.sparkContext.broadcast(
        candidates.join(broadcast(top_norm_df), "id", "semi").toArrow()
    )

    def init_thresholds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, thresholds = searcher.search(pa.table(batch), broadcast_block.value)
            yield batch.drop_columns("floor").append_column(
                "floor", pa.array(thresholds)
            )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return searcher.search(query_block, candidate_block)[0]

    def assign_blocks(
        df: DataFrame, block_col: str, row_count: int, other_col: str, other_count: int
    ) -> DataFrame:
        block_id = pmod(xxhash64("id"), lit(row_count // block_rows + 1))
        other_block_ids = expr(f"explode(sequence(0L, {other_count // block_rows}))")
        return df.withColumn(block_col, block_id).withColumn(other_col, other_block_ids)

    query_df = queries.select("id", "vector", lit(_NO_LOWER_BOUND).alias("floor"))
    query_df = query_df.mapInArrow(
        init_thresholds, "id bigint, vector array<bigint>, floor bigint"
    )
    query_df = assign_blocks(query_df, "row", query_count, "column", candidate_count)
    candidate_df = assign_blocks(
        candidates.drop("energy"), "column", candidate_count, "row", query_count
    )
    block_pairs = query_df.groupBy("row", "column").cogroup(
        candidate_df.groupBy("row", "column")
    )
    matches = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _stage_vectors(
    df: DataFrame, key_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Materialise valid, deduplicated vectors with squared norms; return (df, count, max dimension)."""
    vectors = df.select(
        col(key_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_df = vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    staged_df = materialise(
        deduplicated_df.withColumn("energy", squared_norm), "vectors"
    )
    count, max_dim, max_squared_norm = staged_df.selectExpr(
        "count(*)", "max(size(vector))", "max(energy)"
    ).first()
    if count and max_squared_norm >= -_NO_LOWER_BOUND:
        raise ValueError(
            "The vectors are too long for scores of 64 bits; scale them down."
        )
    return staged_df, count, max_dim or 0


def _compute_principal_axes(
    candidates: DataFrame, dimensions: int
) -> tuple[np.ndarray, int]:
    """Return the candidate matrix's right singular vectors and the number of leading components."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dimensions).astype(np.float64)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    vectors = candidates.select("vector").coalesce(
        get_shuffle_partitions(candidates.sparkSession)
    )
    partial_grams = vectors.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    cells, sums = partial_grams.groupBy("cell").sum("product").toArrow().columns
    gram = np.zeros((dimensions, dimensions))
    gram.flat[cells.to_numpy()] = sums.to_numpy()
    rotation, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        rotation,
        int(np.searchsorted(energies.cumsum(), _LEADING_ENERGY * energies.sum())) + 1,
    )
