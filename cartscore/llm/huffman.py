"""Length-limited canonical Huffman coding, vectorised across documents."""

import numpy as np

from cartscore.llm.ragged import (
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    row_sums,
)

# Each code must fit in a 32-bit window read from the byte where it starts.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using the package-merge algorithm.

    Symbols with a zero count get length 0 (no code). If only one symbol is used, it gets one bit.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} symbols don't fit into codes of {max_bits} bits."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths

    symbols_by_count = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[symbols_by_count]
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaves))

    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in order of length and then symbol.

    Each document is byte-aligned, written most significant bit first, and split into blocks of
    `block_size` symbols. A block's checkpoint is its bit offset within the document.
    """

    def __init__(self, lengths: np.ndarray, block_size: int) -> None:
        self.lengths = lengths
        self.block_size = block_size
        self._width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        symbols = used[np.argsort(lengths[used], kind="stable")]
        patterns_per_symbol = 1 << (self._width - lengths[symbols].astype(np.int64))
        # Lookup table from each maximum-length bit pattern to the symbol whose code is its prefix.
        self._table = np.repeat(symbols.astype("<u4"), patterns_per_symbol)
        # Each symbol's code, left-aligned in 64 bits.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = lengths_to_offsets(patterns_per_symbol)[:-1]
        self._codes <<= 64 - self._width

    def blocks(self, sizes: np.ndarray) -> np.ndarray:
        """Return per-document block offsets, given each document's symbol count."""
        return lengths_to_offsets(-(-sizes // self.block_size))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents and return the payload, its byte offsets and the block checkpoints."""
        sizes = np.diff(offsets)
        lengths = self.lengths[symbols]
        unpadded = lengths_to_offsets(lengths.astype(np.int64))
        byte_offsets = lengths_to_offsets((np.diff(unpadded[offsets]) + 7) >> 3)
        starts = unpadded[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded[offsets[:-1]], sizes
        )

        # Add each code to the 32-bit word where it starts; it may overflow into the next word.
        shifted = self._codes[symbols] >> (starts & 31).view(np.uint64)
        codes_per_word = np.bincount(starts >> 5, minlength=(byte_offsets[-1] + 3) >> 2)
        sums = row_sums(shifted, lengths_to_offsets(codes_per_word), np.uint64)
        words = sums >> 32
        words[1:] |= sums[:-1] & 0xFFFFFFFF
        payload = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]

        block_offsets = self.blocks(sizes)
        doc_indices = row_indices(block_offsets)
        block_starts = offsets[doc_indices] + self.block_size * positions_in_row(
            block_offsets
        )
        return (
            payload,
            byte_offsets,
            starts[block_starts] - 8 * byte_offsets[doc_indices],
        )

    def decode(
        self,
        payload: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the documents' symbols, vectorising across the independent blocks."""
        block_offsets = self.blocks(sizes)
        doc_indices = row_indices(block_offsets)
        block_lengths = np.minimum(
            sizes[doc_indices] - self.block_size * positions_in_row(block_offsets),
            self.block_size,
        )
        padded = np.concatenate([payload, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(payload), ">u4", padded, strides=1).astype(np.uint32)

        positions = checkpoints + 8 * byte_offsets[doc_indices]
        symbols = np.empty((block_lengths.max(initial=0), len(positions)), "<u4")
        for step_symbols in symbols:
            # Finished blocks safely read past their end; the extra symbols are masked out below.
            lookahead = windows.take(positions >> 3, mode="clip")
            patterns = (lookahead >> (32 - self._width - (positions & 7))) & (
                (1 << self._width) - 1
            )
            self._table.take(patterns, mode="clip", out=step_symbols)
            positions += self.lengths[step_symbols]
        return symbols.T[np.arange(len(symbols)) < block_lengths[:, None]]
