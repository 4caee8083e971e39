"""Exact Jaccard similarity self-join on word shingles, returning near-duplicate clusters or pairs.

1. Sketch each document, and keep one representative of the documents with identical shingle sets.
2. Join the sketch blocks within each size band. Similar sets always share a block.
3. Make the smallest id with a block its leader, and merge all blocks of a leader into a candidate
   group, so that a pair sharing many blocks is still compared only a few times.
4. Split candidate groups into tiles of bounded size. Within a tile, prune most pairs by Hamming
   distance and verify the rest on their shingle sets. Emit only edges that merge two clusters.
5. For groups that span several tiles, compare the members outside the largest cluster with all
   other members. This misses no edge and avoids expanding a cluster into all of its pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartscore.llm.components import connected_components
from cartscore.llm.frames import (
    broadcast_if_small,
    map_batches,
    materialise,
    sanitise_text,
    with_kernel_columns,
)
from cartscore.llm.parity_sketches import ShingleFrequencies, ShingleSets
from cartscore.llm.ragged import to_list_array, iter_chunk_slices, pack
from cartscore.operators.skew import prefilter

# A shingle is common if at least _COMMON_FROM texts contain it in a window of _COMMON_WITHIN shingles.
_COMMON_FROM, _COMMON_WITHIN = 3, 2_000_000
_MAX_COMMON_SHINGLES = 500_000

# Fixed overhead added to each document's shingle count, so tile weight also bounds the row count.
_ROW_WEIGHT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the Jaccard `threshold` at or above which documents match."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
        ):
            raise ValueError(
                "Shingles need a word, and a simple fraction above 0 and up to 1."
            )


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = 400_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `doc_id` is the row's integer key and `component_id` is the smallest key in its connected
    component. Words are split on ASCII whitespace, and shingles are compared by 64-bit hash. A text
    that is null or has no words matches nothing. Rows with a null key are not matched and get a
    null component; rows sharing a key form one graph node. Other columns are ignored. A tile holds
    about `tile_weight` shingles on each of its two sides.
    """
    texts = documents.select(col(key).cast("bigint"), sanitise_text(text)).toDF(
        "doc_id", "text"
    )
    texts, representatives, members = _generate_candidates(texts, config, tile_weight)

    def find_merge_edges(tiles: DataFrame) -> DataFrame:
        return _links(texts, tiles, config, merging=True).drop("jaccard")

    clusters = connected_components(find_merge_edges(_assign_leader_tiles(members)))
    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        clustered = multi_tile_members.join(
            clusters, col("doc_id") == col("node"), "left"
        )
        clustered = clustered.withColumn("class", coalesce("component", "doc_id"))
        tiles = _assign_cross_cluster_tiles(clustered, tile_weight)
        if not (extra_edges := materialise(find_merge_edges(tiles), "links")).isEmpty():
            clusters = connected_components(clusters.union(extra_edges))

    assignments = representatives.join(clusters, col("original") == col("node"), "left")
    component = coalesce("component", "original").alias("component_id")
    return assignments.select("doc_id", "n_shingles", component)


def similar_pairs(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = 400_000,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Pairs have the columns `low`, `high` and `jaccard`. A set is identified by its representative,
    the smallest key with that set, which the second DataFrame gives as `original`. Nulls, empty
    texts and duplicate keys are handled as in `cluster_near_duplicates`. Prefer that function when
    clusters suffice, since the output here is quadratic in the number of mutual near duplicates.
    """
    texts = documents.select(col(key).cast("bigint"), sanitise_text(text)).toDF(
        "doc_id", "text"
    )
    texts, representatives, members = _generate_candidates(texts, config, tile_weight)
    multi_tile_members = members.filter("tiles > 1").withColumn("class", col("doc_id"))
    tiles = _assign_leader_tiles(members).union(
        _assign_cross_cluster_tiles(multi_tile_members, tile_weight)
    )
    return _links(texts, tiles, config, merging=False).distinct(), representatives


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each cluster, with all its columns unchanged.

    Retained rows are deduplicated on key and text. Rows with a null key are always kept.
    """
    clusters = cluster_near_duplicates(documents, config, key=key, text=text)
    by_key = clusters.filter("doc_id IS NOT NULL").groupBy("doc_id")
    key_stats = by_key.agg(
        count("*").alias("n"), expr("bool_and(doc_id = component_id) AS stays")
    )
    duplicate_keys = materialise(key_stats.filter("n > 1 OR NOT stays"), "duplicates")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("doc_id"), most_rows=2_000_000)
        return documents.join(keys, documents[key] == keys["doc_id"], how)

    unique_rows = filter_by_keys(duplicate_keys, "anti")
    keys_to_dedupe = duplicate_keys.filter("stays")
    if keys_to_dedupe.isEmpty():
        return unique_rows
    return unique_rows.union(
        filter_by_keys(keys_to_dedupe, "semi").dropDuplicates([key, text])
    )


def _generate_candidates(
    texts: DataFrame, config: SimilarityConfig, tile_weight: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts (deduplicated to avoid join fan-out), representatives and candidate groups."""
    sketches = _build_sketches(texts, config)
    representatives = _with_representatives(sketches)
    if (
        not representatives.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        texts = texts.distinct()
    return (
        texts,
        representatives,
        _build_candidate_groups(sketches, representatives, tile_weight),
    )


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> ShingleFrequencies:
    """Estimate boilerplate shingle frequencies. They affect the join keys, but never the result."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_chunks = []
        for batch in batches:
            distinct = batch["text"].unique()
            hash_chunks += [
                ShingleSets.of(distinct[rows], width).hashes
                for rows in iter_chunk_slices(distinct)
            ]
            if sum(map(len, hash_chunks)) >= _COMMON_WITHIN:
                yield _count_common_shingles(hash_chunks)
                hash_chunks = []
        if hash_chunks:
            yield _count_common_shingles(hash_chunks)

    partial_counts = map_batches(
        texts.select("text"), count_partition, "shingle bigint, n bigint"
    )
    common = materialise(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")), "common-shingles"
    )
    keep_fraction = min(_MAX_COMMON_SHINGLES / max(common.count(), 1), 1.0)
    cutoff = common.approxQuantile("n", [1 - keep_fraction], keep_fraction / 10) or [0]
    table = (
        common.filter(col("n") >= cutoff[0]).limit(2 * _MAX_COMMON_SHINGLES).toArrow()
    )
    return ShingleFrequencies(table["shingle"].to_numpy(), table["n"].to_numpy())


def _count_common_shingles(hash_chunks: list[np.ndarray]) -> pa.RecordBatch:
    hashes = np.concatenate(hash_chunks).view(np.int64)
    hashes.sort()
    shifted = hashes[_COMMON_FROM - 1 :]
    shingles, counts = np.unique_counts(shifted[shifted == hashes[: len(shifted)]])
    return pa.record_batch({"shingle": shingles, "n": counts + _COMMON_FROM - 1})


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    frequencies = _estimate_shingle_frequencies(texts, config.width)

    def sketch_chunk(chunk: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        sets = ShingleSets.of(chunk, config.width)
        fingerprints = pack(sets.fingerprints().ravel(), 2 * np.arange(len(chunk) + 1))
        return (
            sets.sizes,
            fingerprints,
            to_list_array(*sets.join_keys(config.threshold, frequencies)),
        )

    schema = "n_shingles bigint, fingerprint binary, blocks array<bigint>"
    return materialise(
        with_kernel_columns(texts, col("text"), sketch_chunk, schema).drop("text"),
        "sketches",
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Map each document to the smallest id with an identical shingle set, possibly its own."""
    groups = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    duplicate_sets = groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    joined = sketches.join(materialise(duplicate_sets, "copies"), "fingerprint", "left")
    representative = when(isnotnull("doc_id"), coalesce("first", "doc_id")).alias(
        "original"
    )
    return materialise(joined.select("doc_id", "n_shingles", representative), "sets")


def _build_candidate_groups(
    sketches: DataFrame, representatives: DataFrame, tile_weight: int
) -> DataFrame:
    """Return the representatives sharing a block with each `leader`, and the group's tile count."""
    blocks = sketches.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "explode(blocks) AS block"
    )
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_blocks = (
        blocks.groupBy("block").agg(*id_bounds).filter("leader < last").drop("last")
    )
    shared_blocks = materialise(shared_blocks, "shared-blocks")
    candidates = (
        prefilter(blocks, shared_blocks, "block")
        .join(shared_blocks, "block")
        .filter("doc_id != leader")
    )
    weight = (F.max("n_shingles") + _ROW_WEIGHT).alias("weight")
    doc_weights = (
        representatives.filter("doc_id = original").groupBy("doc_id").agg(weight)
    )
    members = (
        candidates.select("leader", "doc_id").distinct().join(doc_weights, "doc_id")
    )
    members = materialise(members, "neighbours")
    tile_counts = members.groupBy("leader").agg(
        ceil(F.sum("weight") / tile_weight).alias("tiles")
    )
    large_groups = broadcast_if_small(
        materialise(tile_counts.filter("tiles > 1"), "large-neighbourhoods")
    )
    return members.join(large_groups, "leader", "left").fillna({"tiles": 1})


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its group, and replicate the leader to all of those tiles."""
    tile = xxhash64("leader", pmod(xxhash64("doc_id"), "tiles")).alias("tile")
    leaders = members.select(tile, col("leader").alias("doc_id")).distinct()
    assignments = members.select(tile, "doc_id").union(leaders)
    return assignments.selectExpr(
        "*", "doc_id AS class", "true AS is_left", "true AS is_right"
    )


def _assign_cross_cluster_tiles(clustered: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles that pair each member outside its group's largest cluster with all the others.

    Each group is hashed into buckets (`strip`). Members outside the largest cluster fill the first
    `strays` buckets, and the largest cluster fills the remaining `settled` buckets. Every pair of
    buckets gets a tile unless both belong to the largest cluster.
    """
    cluster_weights = clustered.groupBy("leader", "class").agg(
        F.sum("weight").alias("weight")
    )
    layouts = cluster_weights.groupBy("leader").agg(
        F.max(struct("weight", "class"))["class"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("strays"),
        ceil(F.max("weight") / tile_weight).alias("settled"),
    )
    layouts = broadcast_if_small(materialise(layouts.filter("strays > 0"), "layouts"))
    hash_expr = "xxhash64(doc_id)"
    bucket_expr = f"if(class = largest, strays + pmod({hash_expr}, settled), pmod({hash_expr}, strays))"
    partner_expr = "explode(sequence(0L, strays + if(class = largest, 0, settled) - 1))"
    return (
        clustered.join(layouts, "leader")
        .selectExpr(
            "leader",
            "doc_id",
            "class",
            f"{bucket_expr} AS strip",
            f"{partner_expr} AS partner",
        )
        .selectExpr(
            "xxhash64(leader, least(strip, partner), greatest(strip, partner)) AS tile",
            "doc_id",
            "class",
            "strip <= partner AS is_left",
            "strip >= partner AS is_right",
        )
    )


def _links(
    texts: DataFrame, tiles: DataFrame, config: SimilarityConfig, merging: bool
) -> DataFrame:
    """Find the similarity edges in each tile; if `merging`, only enough to connect its clusters.

    Texts are shuffled and then re-shingled because they are smaller than their shingle sets.
    """
    edge_type = pa.struct(
        {"low": pa.int64(), "high": pa.int64(), "jaccard": pa.float64()}
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            sets = ShingleSets.of(batch["text"], config.width)
            edges = []
            columns = [
                np.array(batch[name]) for name in ("class", "is_left", "is_right")
            ]
            for start, end in pairwise(_tile_offsets(batch)):
                cluster_ids, is_left, is_right = (
                    column[start:end] for column in columns
                )
                tile_sets = sets.rows(start, end)
                for edge in tile_sets.similar_pairs(
                    cluster_ids, is_left, is_right, config.threshold
                ):
                    edges.append(edge)
                    if merging:
                        cluster_ids[cluster_ids == edge[1]] = edge[0]
            yield pa.RecordBatch.from_struct_array(pa.array(edges, edge_type))

    tiles = materialise(tiles, "tiles")
    tiled_texts = prefilter(texts, tiles, "doc_id").join(tiles, "doc_id").drop("doc_id")
    partitioned = tiled_texts.repartition("tile").sortWithinPartitions("tile", "class")
    return map_batches(
        partitioned, find_edges, "low bigint, high bigint, jaccard double"
    )


def _tile_offsets(batch: pa.RecordBatch) -> list[int]:
    tiles = batch["tile"].to_numpy()
    return [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches, never splitting a tile across batches."""
    pending = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            rows = pa.concat_batches([*pending, batch[chunk]])
            last_tile_start = _tile_offsets(rows)[-2]
            if last_tile_start:
                yield rows[:last_tile_start]
            pending = [rows[last_tile_start:]]
    yield from pending
