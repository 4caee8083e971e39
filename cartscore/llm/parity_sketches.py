"""Shingle sets and their parity sketches, for the documents within a single task.

A parity sketch is a bit vector in which each shingle flips the bit selected by its hash. A shingle
shared by two sets flips the same bit in both sketches, so their Hamming distance is at most the
size of the sets' symmetric difference.

A sketch consists of blocks of 2**32 bits, so unrelated blocks rarely collide. It is never
materialised. For the join, each block is reduced to the XOR of the hashes of its set bits. For
Hamming distances, the sketch is XOR-folded, which can only reduce the distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartscore.llm.ragged import (
    find_in_sorted,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    row_sums,
)
from cartscore.llm.words import Words, splitmix64_mix

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_FOLDED_BITS_PER_SHINGLE = 8

# Blocks are ranked by descending count of rare shingles. Blocks with none come next, ordered by
# the frequency of their rarest shingle, and empty blocks come last.
_NO_RARE_SHINGLE, _EMPTY = 64, 255


class ShingleFrequencies:
    """Approximate document frequencies of shingles, on a log scale from 0 (rare) to 128."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        self._levels = np.zeros(16 << len(shingles).bit_length(), np.uint8)
        levels = (1 + 2 * np.log2(counts)).astype(np.uint8)
        np.maximum.at(self._levels, self._slots(shingles), levels)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._levels) - 1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the frequency level of each shingle."""
        return self._levels[self._slots(shingles)]


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array with one sorted row of distinct 64-bit shingle hashes per document."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased `width`-word shingles; shorter texts with any words yield one."""
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Zero-pad short texts so that their single shingle is hashed like any other.
        padded_offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, width), 0)
        )
        word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        word_hashes[
            np.repeat(padded_offsets[:-1], word_counts)
            + positions_in_row(words.offsets)
        ] = words.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _ODD_MULTIPLIER
                + word_hashes[shift : shift + len(rolling_hashes)]
            )

        sizes = np.maximum(np.diff(padded_offsets) - width + 1, 0)
        offsets = lengths_to_offsets(sizes)
        hashes = splitmix64_mix(
            rolling_hashes[
                np.repeat(padded_offsets[:-1], sizes) + positions_in_row(offsets)
            ]
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[:-1][sizes > 0]] = True
        return cls(hashes[is_new], lengths_to_offsets(row_sums(is_new, offsets)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def rows(self, start: int, end: int) -> "ShingleSets":
        """Return the sets from row `start` up to, but excluding, row `end`."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to test sets for equality."""
        halves = self.hashes, splitmix64_mix(self.hashes)
        return np.stack(
            [row_sums(half, self.offsets, np.uint64) for half in halves], axis=1
        )

    def join_keys(
        self, threshold: Fraction, frequencies: ShingleFrequencies
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return join keys and row offsets such that any two similar but unequal sets share a key.

        Band `b` covers the set sizes of bit length `b` and has its own block count. A set is
        sketched for its own band and for each lower band that could contain a similar set.
        """
        sizes = self.sizes
        min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
        bands, min_bands = (
            np.frexp(size)[1].astype(np.int64) for size in (sizes, min_match_sizes)
        )
        keys, rows = [], []
        for band_delta in range((bands - min_bands).max(initial=0) + 1):
            is_eligible = bands - band_delta >= min_bands
            hashes = self.hashes[np.repeat(is_eligible, sizes)]
            sets = ShingleSets(hashes, lengths_to_offsets(sizes[is_eligible]))
            band_keys, offsets = sets._band_keys(
                bands[is_eligible] - band_delta, threshold, frequencies
            )
            keys.append(band_keys)
            rows.append(np.repeat(np.flatnonzero(is_eligible), np.diff(offsets)))
        rows = np.concatenate(rows)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
        return (
            np.concatenate(keys)[np.argsort(rows, kind="stable")].view(np.int64),
            offsets,
        )

    def _band_keys(
        self, bands: np.ndarray, threshold: Fraction, frequencies: ShingleFrequencies
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each set's join keys for the given band by prefix filtering its blocks.

        Sets that differ in `d` shingles differ in at most `d` blocks. All sets rank blocks by the
        same content-based rule, so by the pigeonhole principle the best block that two sets share
        is in the top `d + 1` of both. There are twice as many blocks to choose from, which lets a
        set skip those that are empty or contain only boilerplate.
        """
        max_sizes = (1 << bands) - 1
        block_counts = 2 * _max_symmetric_difference(max_sizes, threshold) + 8
        block_offsets = lengths_to_offsets(block_counts)
        sizes = self.sizes
        local_block_ids = (self.hashes >> 32).view(np.int64) * np.repeat(
            block_counts, sizes
        ) >> 32
        block_ids = np.repeat(block_offsets[:-1], sizes) + local_block_ids
        block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))

        digests = np.zeros(block_offsets[-1], np.uint64)
        bit_hashes = splitmix64_mix(self.hashes & 0xFFFFFFFF)
        digests[block_ids[block_starts]] = np.bitwise_xor.reduceat(
            bit_hashes, block_starts
        )
        levels = frequencies.of(self.hashes)
        rare_counts = np.add.reduceat(levels == 0, block_starts, dtype=np.int64)
        ranks = np.full(block_offsets[-1], _EMPTY)
        min_levels = np.minimum.reduceat(levels, block_starts)
        ranks[block_ids[block_starts]] = (
            np.maximum(_NO_RARE_SHINGLE - rare_counts, 0) + min_levels
        )

        max_differences = _max_symmetric_difference(
            np.minimum(sizes, max_sizes), threshold
        )
        offsets = lengths_to_offsets(
            np.where(max_differences > 0, max_differences + 1, 0)
        )
        rows = row_indices(offsets)
        ranked_blocks = np.sort(
            row_indices(block_offsets) << 40
            | ranks << 32
            | positions_in_row(block_offsets)
        )
        prefix_blocks = (
            ranked_blocks[block_offsets[rows] + positions_in_row(offsets)] & 0xFFFFFFFF
        )
        band_block_ids = (bands[rows] << 32 | prefix_blocks).view(np.uint64)
        return (
            digests[block_offsets[rows] + prefix_blocks]
            ^ splitmix64_mix(band_block_ids),
            offsets,
        )

    def folded_sketches(self) -> np.ndarray:
        """Return the sketches as rows of 64-bit words, XOR-folded to a common width."""
        width = (
            64 << int(_FOLDED_BITS_PER_SHINGLE * self.sizes.max() // 64).bit_length()
        )
        bit_indices = self.hashes & (width - 1)
        sketches = np.zeros((len(self.offsets) - 1, width // 64), np.uint64)
        word_indices = row_indices(self.offsets) * (width // 64) + (
            bit_indices >> 6
        ).view(np.int64)
        np.bitwise_xor.at(sketches.ravel(), word_indices, 1 << (bit_indices & 63))
        return sketches

    def similar_pairs(
        self,
        cluster_ids: np.ndarray,
        is_left: np.ndarray,
        is_right: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the cluster ids, smaller first, and Jaccard similarity of matching left-right pairs.

        Pairs within a cluster are skipped, so a caller that merges `cluster_ids` in place while
        iterating pays about one exact comparison per member of a near-duplicate cluster.
        """
        is_pending = is_right.copy()
        sizes = self.sizes
        sketches = self.folded_sketches()
        sets = np.split(self.hashes, self.offsets[1:-1])
        for row in np.flatnonzero(is_left):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (cluster_ids != cluster_ids[row]))
            if not len(candidates):
                continue
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                1, dtype=np.int64
            )
            for candidate in candidates[
                _is_similar(distances, sizes[candidates] + sizes[row], threshold)
            ]:
                low, high = sorted((cluster_ids[row], cluster_ids[candidate]))
                if low != high:
                    total_size = sizes[row] + sizes[candidate]
                    overlap = len(find_in_sorted(sets[row], sets[candidate])[1])
                    if _is_similar(total_size - 2 * overlap, total_size, threshold):
                        yield low, high, overlap / (total_size - overlap)


def _max_symmetric_difference(
    max_overlap: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Bound the symmetric difference of similar sets that share at most `max_overlap` shingles."""
    return (
        max_overlap
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _is_similar(
    difference_size: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    twice_overlap = total_size - difference_size
    twice_union = total_size + difference_size
    return twice_overlap * threshold.denominator >= twice_union * threshold.numerator
