"""Count WordPiece tokens per document in linear time, without materialising the tokens."""

import struct
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cartscore.llm.frames import sanitise_text, with_kernel_columns
from cartscore.llm.ragged import row_sums, unpack
from cartscore.llm.words import MEMO_CHUNK_BYTES, WordMemo, Words

# Vocabulary prefix for subword tokens that continue a word.
CONTINUATION = "##"

# Split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


class WordPieceMatcher:
    """Vocabulary trie with failure links, based on Song et al., "Fast WordPiece Tokenization".

    When the next character has no trie edge, a greedy tokenizer would emit the longest matching
    tokens and rescan the remainder. A node's failure link jumps directly to the resulting node,
    and its pop count is the number of tokens that would have been emitted.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for token in vocabulary:
            node = _CONTINUATION_ROOT if token.startswith(CONTINUATION) else _WORD_ROOT
            for character in token.removeprefix(CONTINUATION):
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        links: list[int | None] = [None] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pop_counts[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = links[parent]
                count = pop_counts[parent]
                while fallback is not None and character not in children[fallback]:
                    fallback, count = links[fallback], count + pop_counts[fallback]
                if fallback is not None:
                    links[node], pop_counts[node] = children[fallback][character], count
        self._children = children
        self._links = links
        self._popped = pop_counts

    def count(self, word: str) -> int | None:
        """Return the number of tokens in a word, or None if greedy matching can't tokenize it."""
        children = self._children
        links = self._links
        pop_counts = self._popped
        node, count = _WORD_ROOT, 0
        for character in word:
            while (next_node := children[node].get(character)) is None:
                node, count = links[node], count + pop_counts[node]
                if node is None:
                    return None
            node = next_node
        while node != _CONTINUATION_ROOT:
            node, count = links[node], count + pop_counts[node]
            if node is None:
                return None
        return count


def to_wordpiece_vocabulary(tokens: Iterable[str]) -> list[str]:
    """Convert tokens that mark word starts with a leading space into a WordPiece vocabulary."""
    converted = (
        token[1:] if token.startswith(" ") else CONTINUATION + token for token in tokens
    )
    return [token for token in converted if token.strip()]


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` (greedy WordPiece) and `n_unknown`, counted over each full text.

    A word that can't be tokenized with the vocabulary is unknown and counts as one token; there is
    no maximum word length. Case and accents are preserved. Null text is treated as empty, so all
    its counts are 0. All rows are kept, and existing columns with these names are overwritten.
    """
    matcher = WordPieceMatcher(vocabulary)

    def count_span(span: str) -> bytes:
        counts = [matcher.count(word) for word in _WORD_PATTERN.findall(span)]
        n_unknown = counts.count(None)
        return struct.pack(
            "<3i", len(counts), sum(filter(None, counts)) + n_unknown, n_unknown
        )

    memo = WordMemo.one_by_one(count_span)

    def kernel(texts: pa.Array) -> np.ndarray:
        spans = Words.of(texts)
        span_counts, _ = unpack(memo.look_up(spans.strings()), "<i4")
        return row_sums(span_counts.reshape(-1, 3), spans.offsets).T

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_kernel_columns(
        documents, sanitise_text(text_col), kernel, schema, MEMO_CHUNK_BYTES
    )
