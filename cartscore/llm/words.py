"""Vectorised word splitting and hashing for batches of texts."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartscore.llm.ragged import (
    lengths_to_offsets,
    pack,
    positions_in_row,
    row_sums,
    find_runs,
    unpack,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-byte lookup table with 1 for bytes in the character class and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")

# WordMemo does one lookup per distinct word in a chunk, so larger chunks are more efficient.
MEMO_CHUNK_BYTES = 4 << 20


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in concatenated texts; `offsets` groups the spans by text."""

    content: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_bytes: bytes = NOT_SPACE,
        cuts: np.ndarray | None = None,
    ) -> "Words":
        """Split each text into maximal runs of `word_bytes`, also splitting at the `cuts` offsets."""
        content, text_offsets = unpack(texts)
        word_mask = np.frombuffer(content.tobytes().translate(word_bytes), bool)
        boundaries = (
            text_offsets if cuts is None else np.concatenate([text_offsets, cuts])
        )
        starts, ends = find_runs(word_mask, boundaries)
        return cls(
            content, word_mask, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def strings(self) -> pa.Array:
        """Return all words as a flat string array, in input order."""
        word_bytes = self.content[self.inside]
        return pack(word_bytes, lengths_to_offsets(self.ends - self.starts)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = lengths_to_offsets(block_counts)
        byte_offsets = 8 * positions_in_row(block_offsets)
        remaining = (np.repeat(lengths, block_counts) - byte_offsets).view(np.uint64)
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(self.content), "<u8", padded, strides=1)
        blocks = sliding_view[np.repeat(self.starts, block_counts) + byte_offsets]
        blocks <<= 64 - 8 * np.minimum(remaining, 8)
        return row_sums(
            splitmix64_mix(blocks + splitmix64_mix(remaining)), block_offsets, np.uint64
        )


class WordMemo:
    """Caches the results of an expensive per-word function, since most words in a corpus repeat.

    The function takes an array of strings and returns one binary value per string. The cache is
    cleared once its words and results exceed `most_bytes`.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 32 << 20
    ) -> None:
        self._compute = compute
        self._most_bytes = most_bytes
        self._forget()

    @classmethod
    def one_by_one(cls, compute: Callable[[str], bytes]) -> "WordMemo":
        """Create a cache for a scalar function that takes a single word."""
        return cls(lambda words: pa.array(map(compute, np.asarray(words)), pa.binary()))

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing and storing any cache misses."""
        if self._words.nbytes + self._results.nbytes > self._most_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        dict_idx = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        if len(misses := encoded.dictionary.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
            computed = self._compute(misses).cast(pa.large_binary())
            self._words = pa.concat_arrays([self._words, misses])
            self._results = pa.concat_arrays([self._results, computed])
        return self._results.take(cache_idx).take(encoded.indices)
