"""Test the Jaccard similarity join against an all-pairs comparison on synthetic near-duplicates."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartscore.llm.components import connected_components
from cartscore.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from cartscore.llm.parity_sketches import ShingleFrequencies, ShingleSets
from cartscore.llm.queries import jaccard_components
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, frame, read_sample_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def reference_clusters(texts, config):
    shingle_sets = [shingles(text, config.width) for text in texts]
    cluster_ids = np.arange(len(shingle_sets))
    for pair in find_similar_pairs(shingle_sets, config.threshold):
        low, high = sorted(cluster_ids[list(pair)])
        cluster_ids[cluster_ids == high] = low
    return [
        *zip(range(len(shingle_sets)), map(len, shingle_sets), cluster_ids.tolist())
    ]


def make_near_duplicate_texts(num_groups, group_size, seed):
    """Generate groups of near-duplicates by applying up to two word edits to earlier variants."""
    rng, texts = random.Random(seed), []
    for _ in range(num_groups):
        variants = [[f"w{rng.randrange(300)}" for _ in range(rng.randint(3, 90))]]
        for _ in range(group_size - 1):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 2)] = [f"W{rng.randrange(300)}"]
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


def build_key_sets(texts, threshold, frequent_hashes):
    frequencies = ShingleFrequencies(
        frequent_hashes, np.arange(len(frequent_hashes)) + 3
    )
    keys, offsets = ShingleSets.of(pa.array(texts), 2).join_keys(threshold, frequencies)
    return [set(keys[start:end]) for start, end in pairwise(offsets)]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20)]
)
def test_similar_sets_always_share_a_join_key(threshold):
    texts = make_near_duplicate_texts(30, 10, seed=1)
    keys = build_key_sets(
        texts, threshold, ShingleSets.of(pa.array(texts[:20]), 2).hashes
    )
    shingle_sets = [shingles(text, 2) for text in texts]
    pairs = [
        (i, j)
        for i, j in find_similar_pairs(shingle_sets, threshold)
        if shingle_sets[i] != shingle_sets[j]
    ]
    assert len(pairs) > 300 and all(keys[i] & keys[j] for i, j in pairs)


def test_known_boilerplate_produces_no_candidate_pairs():
    boilerplate = " ".join(f"common{n}" for n in range(60))
    texts = [
        boilerplate + "".join(f" own{row}.{n}" for n in range(60)) for row in range(100)
    ]
    keys = build_key_sets(
        texts, Fraction(17, 20), ShingleSets.of(pa.array([boilerplate]), 2).hashes
    )
    assert len(set().union(*keys)) == sum(map(len, keys))


def test_hamming_distance_is_bounded_by_symmetric_difference():
    texts = make_near_duplicate_texts(5, 10, seed=2)
    sketches = ShingleSets.of(pa.array(texts), 3).folded_sketches()
    for i, j in combinations(range(len(texts)), 2):
        diff_size = len(shingles(texts[i], 3) ^ shingles(texts[j], 3))
        assert (
            diff_size / 2
            <= np.bitwise_count(sketches[i] ^ sketches[j]).sum()
            <= diff_size
        )


def test_clusters_match_reference_when_split_across_tiles(spark):
    texts = (
        EDGE_CASE_TEXTS
        + make_near_duplicate_texts(4, 80, seed=3)
        + make_near_duplicate_texts(20, 4, seed=4)
    )
    config = SimilarityConfig(4, Fraction(17, 20))
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), config, tile_weight=1000
    )
    assert sorted(clusters_df.collect()) == reference_clusters(texts, config)


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts(3, 40, seed=5)
    pairs_df, membership_df = similar_pairs(
        make_documents(spark, texts), tile_weight=1000
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    assert [row.original for row in sorted(membership_df.collect())] == canonical_ids
    assert sorted(pairs_df.collect()) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets, Fraction(4, 5))
        if i in canonical_ids and j in canonical_ids
    ]


def test_threshold_is_inclusive_and_repeated_rows_are_deduplicated(spark):
    rows = [(1, "a b c d")] * 20_000 + [
        (2, "A b c d e"),
        (3, "a b c"),
        (None, "a b c d"),
    ]
    rows += [(2, "A b c d e")] * 20_000
    input_df = frame(spark, rows, "id bigint, text string").withColumn("doc_id", lit(2))
    deduplicated_df = drop_near_duplicates(
        input_df, SimilarityConfig(1, Fraction(4, 5)), key="id"
    )
    assert deduplicated_df.columns == input_df.columns
    assert [row.id for row in deduplicated_df.orderBy("id").collect()] == [None, 1, 3]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), (50, 51), (51, 50), (52, 52), (53, None)]
    actual = connected_components(frame(spark, edges, "a bigint, b bigint")).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + [(51, 50)]


def test_clusters_match_reference_on_sample_data(spark, tiny_dir):
    texts = [row["text"] for row in read_sample_rows(tiny_dir, "documents")]
    expected = reference_clusters(texts, SimilarityConfig(4, Fraction(85, 100)))
    assert sorted(jaccard_components(spark, tiny_dir).collect()) == expected
