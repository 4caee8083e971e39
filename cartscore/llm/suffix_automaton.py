"""Generalised suffix automaton for matching n-grams of many sequences in a stream of words."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Window(NamedTuple):
    """A word n-gram, identified by its automaton state and its length."""

    state: int
    length: int


class SuffixAutomaton:
    """Automaton accepting every substring of the input sequences, with at most two states per word.

    A sequence's windows are its n-grams of `width` words, or the whole sequence if it is shorter.
    `items_of` maps each window to the indices of the sequences it belongs to.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], width: int) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = self._extend(state, word)

        self.items_of: dict[Window, list[int]] = defaultdict(list)
        for index, sequence in enumerate(sequences):
            for window in set(self._windows(sequence, min(width, len(sequence)))):
                self.items_of[window].append(index)
        self.shortest = min((window.length for window in self.items_of), default=width)

        # Propagate matches: each state inherits the windows that end at its suffix link.
        self._ending: list[tuple[Window, ...]] = [()] * len(self._moves)
        for window in self.items_of:
            self._ending[window.state] += (window,)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._ending[state] += self._ending[self._links[state]]

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, Window]]:
        """Yield (exclusive end position, window) for every window match in `words`."""
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        outputs = self._ending
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            for window in outputs[state]:
                if window.length <= match_length:
                    yield end, window

    def _windows(self, sequence: Sequence[int], length: int) -> Iterator[Window]:
        state = _ROOT
        for end, word in enumerate(sequence, 1):
            state = self._moves[state][word]
            while self._longest[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                yield Window(state, length)

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer substrings."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1
