"""Single-pass byte-pair encoding (BPE) using a table of each prefix's last token.

BPE repeatedly merges the adjacent pair that forms the best-ranked token, taking the leftmost on
ties. A token sequence is the encoding of its text if and only if every adjacent pair is the
encoding of its own text. So exactly one of the tokens ending at a position is compatible with the
last token of the preceding prefix, and it becomes the last token of the current prefix.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

_MAX_CACHED_PAIRS = 300_000


class MergeTable:
    """BPE tokeniser over a ranked vocabulary, falling back to single characters."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = ranks
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            if len(token) > 1:
                self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split a text into BPE tokens."""
        pair_cache = self._verdicts
        # A prefix's last token defaults to its last character unless a longer token is compatible.
        last_tokens = ["", *text]
        for index, token in self._automaton.iter(text):
            end = index + 1
            if len(last_tokens[end]) == 1:
                pair = last_tokens[end - len(token)], token
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    if len(pair_cache) > _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    last_tokens[end] = token

        tokens, end = [], len(text)
        while end:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether BPE fully builds both tokens without any merge crossing their boundary."""
        right_steps = self._history(right)
        if not (left and right_steps):
            return bool(right_steps)
        left_steps = self._history(left)
        left_index = right_index = 0
        while True:
            left_rank, _, left_last = left_steps[left_index]
            right_rank, right_first, _ = right_steps[right_index]
            boundary_rank = self._ranks.get(left_last + right_first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return the merge steps that build a token, or an empty list if BPE can't produce it.

        Each step holds the rank of the next merge and the current first and last symbols.
        """
        if token not in self._histories:
            symbols, steps, rank = list(token), [], -math.inf
            while rank < math.inf:
                ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(symbols)]
                rank = min(ranks, default=math.inf)
                steps.append((rank, symbols[0], symbols[-1]))
                if rank < math.inf:
                    index = ranks.index(rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[token] = steps if len(symbols) == 1 else []
        return self._histories[token]
