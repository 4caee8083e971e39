"""Variable-order byte n-gram models, trained on the cluster and precomputed for scoring.

An n-gram is a symbol and its preceding context, packed into one integer with the last symbol in
the lowest bits. Byte `b` maps to symbol `b + 1`, start and end markers delimit each text, and 0
is padding.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    size,
    struct,
)

from cartscore.llm.frames import map_batches, sanitise_text
from cartscore.llm.ragged import iter_chunk_slices, find_in_sorted, row_sums, unpack
from cartscore.session import cached

_SYMBOL_BITS = 9
_START, _END = 257, 258
_MAX_ORDER = 6
_MAX_BUFFERED_COUNTS = 1_500_000

# Symbols a model can predict: 256 byte values plus the end marker.
ALPHABET_SIZE = 257


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams and their per-text offsets.

    Each byte and end marker yields one n-gram with up to `order` symbols of context.
    """
    content, offsets = unpack(texts)
    symbols = np.insert(content.astype(np.int64) + 1, offsets[1:], _END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = symbols
    for _ in range(order):
        ngrams = np.roll(ngrams, 1)
        ngrams[offsets[:-1]] = _START
        ngrams <<= _SYMBOL_BITS
        ngrams |= symbols
    return ngrams, offsets


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << _SYMBOL_BITS * (order + 1)) - 1)


def distinct_suffixes(
    ngrams: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct suffixes and inverse indices for each length, shortest first.

    The indices map each entry of the next longer level, or each input n-gram, to its suffix.
    """
    levels = []
    for depth in range(order, -1, -1):
        ngrams, inverse = np.unique_inverse(_truncate_ngrams(ngrams, depth))
        levels.insert(0, (ngrams, inverse))
    return levels


class ContextLevel:
    """Next-symbol counts for all contexts of one length.

    A context tree is a list of levels ordered by depth, starting with the empty context.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self.grams, self.counts = ngrams, counts
        self.contexts, self.context_of = np.unique_inverse(ngrams >> _SYMBOL_BITS)
        self.kinds = self.per_context(np.ones(len(ngrams)))
        # Add one escape event per distinct symbol, for its first occurrence in the context.
        self.events = self.per_context(counts) + self.kinds

    def per_context(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values by context."""
        return np.bincount(self.context_of, values, len(self.contexts))


def build_context_trees(
    df: DataFrame, label: str, text: str, order: int, max_ngrams: int
) -> dict[str, list[ContextLevel]]:
    """Build one context tree per non-null label from the full texts, sorted by label.

    `max_ngrams` caps the n-grams collected to the driver and is split evenly across labels. Each
    tree keeps its most frequent contexts with their complete counts. A pruned context backs off
    to its longest retained suffix, whose counts include it.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}.")
    labelled_df = df.select(col(label).cast("string"), sanitise_text(text)).toDF(
        "label", "text"
    )
    with cached(
        _count_contexts(labelled_df.filter("label IS NOT NULL"), order)
    ) as contexts_df:
        label_count = contexts_df.filter("depth = 0").count()
        budget = max_ngrams // max(label_count, 1)
        if budget < ALPHABET_SIZE:
            raise ValueError(
                f"{max_ngrams} grams are too few for {label_count} labels."
            )
        pruned_df = _prune_contexts(contexts_df, budget).selectExpr(
            "label", "depth", "inline(seen)"
        )
        table = pruned_df.toArrow().sort_by("gram")
    return {
        name: _build_tree(table.filter(pc.equal(table["label"], name)), order)
        for name in sorted(table["label"].unique().to_pylist())
    }


def _count_contexts(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count the next symbols for each label and context.

    Tasks emit only the highest-order n-grams; lower-order counts are aggregated from those.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_chunk_slices(texts):
                    buffer[label].append(
                        np.unique_counts(extract_ngrams(texts[chunk], order)[0])
                    )
                    buffer_size += len(buffer[label][-1].values)
            if buffer_size > _MAX_BUFFERED_COUNTS:
                yield from starmap(_sum_ngram_counts, buffer.items())
                buffer, buffer_size = defaultdict(list), 0
        yield from starmap(_sum_ngram_counts, buffer.items())

    partial_counts_df = map_batches(
        labelled_df, count_ngrams, "label string, gram bigint, n bigint"
    )
    suffix_expr = f"gram & shiftrightunsigned(-1L, 64 - {_SYMBOL_BITS} * (depth + 1))"
    # Contexts are pruned by log-frequency tier, with shorter contexts ranked higher at similar
    # frequencies. This guarantees that the suffixes of a retained context are also retained.
    tier_expr = f"int(4 * log2(sum(n))) * {_MAX_ORDER + 1} - depth"
    return (
        partial_counts_df.groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .filter(f"shiftright(gram, {_SYMBOL_BITS} * depth) != 0")
        .groupBy("label", "depth", expr(suffix_expr).alias("gram"))
        .agg(F.sum("n").alias("n"))
        .groupBy("label", "depth", shiftright("gram", _SYMBOL_BITS).alias("context"))
        .agg(
            collect_list(struct("gram", "n")).alias("seen"),
            expr(tier_expr).alias("tier"),
        )
    )


def _sum_ngram_counts(
    label: str, parts: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ngrams, counts = map(np.concatenate, zip(*parts))
    ngrams, inverse = np.unique_inverse(ngrams)
    totals = np.bincount(inverse, counts).astype(np.int64)
    return pa.record_batch(
        {"label": pa.repeat(label, len(ngrams)), "gram": ngrams, "n": totals}
    )


def _prune_contexts(contexts_df: DataFrame, max_ngrams_per_label: int) -> DataFrame:
    tier_window = Window.partitionBy("label").orderBy(desc("tier"))
    min_tiers_df = (
        contexts_df.groupBy("label", "tier")
        .agg(F.sum(size("seen")).alias("grams"))
        .withColumn("grams", F.sum("grams").over(tier_window))
        .filter(col("grams") <= max_ngrams_per_label)
        .groupBy("label")
        .agg(F.min("tier").alias("lowest"))
    )
    return contexts_df.join(broadcast(min_tiers_df), "label").filter("tier >= lowest")


def _build_tree(ngrams: pa.Table, order: int) -> list[ContextLevel]:
    levels = (
        ngrams.filter(pc.equal(ngrams["depth"], depth)) for depth in range(order + 1)
    )
    return [
        ContextLevel(level["gram"].to_numpy(), level["n"].to_numpy())
        for level in levels
    ]


def texts_counted(tree: list[ContextLevel]) -> int:
    """Return the number of texts the tree was built from."""
    return int(tree[0].counts[tree[0].grams == _END].sum())


@dataclass(frozen=True)
class _LevelCosts:
    """N-gram code lengths and per-context backoff costs for one level, in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    leaving_bits: np.ndarray


class ByteModel:
    """Precomputed next-byte probabilities. A model with no levels is a uniform distribution."""

    def __init__(self, levels: Sequence[_LevelCosts] = ()) -> None:
        self._levels = list(levels)

    @classmethod
    def partial_matching(cls, tree: list[ContextLevel]) -> "ByteModel":
        """Build a prediction by partial matching model with escape method C and full exclusion.

        Every symbol seen in a context is also seen in its suffixes. Exclusion therefore removes
        only the symbols of the escaped context, so the factor that renormalises the remaining
        probabilities can be included in the escape cost.
        """
        levels = []
        for depth, level in enumerate(tree):
            if depth:
                parent = tree[depth - 1]
                indices = np.searchsorted(
                    parent.grams, _truncate_ngrams(level.grams, depth - 1)
                )
                events = (
                    level.per_context(parent.events[parent.context_of[indices]])
                    / level.kinds
                )
                remaining = (
                    events - level.per_context(parent.counts[indices])
                ) / events
            else:
                remaining = (ALPHABET_SIZE - level.kinds) / ALPHABET_SIZE
            probs = level.counts / level.events[level.context_of]
            levels.append(
                _compute_level_costs(
                    level, probs, level.kinds / level.events / remaining
                )
            )
        return cls(levels)

    @classmethod
    def interpolated(cls, tree: list[ContextLevel]) -> "ByteModel":
        """Build an interpolated Markov model with Witten-Bell smoothing."""
        levels, probs = [], None
        for depth, level in enumerate(tree):
            if depth:
                suffixes = _truncate_ngrams(level.grams, depth - 1)
                lower_order_probs = probs[
                    np.searchsorted(tree[depth - 1].grams, suffixes)
                ]
            else:
                lower_order_probs = 1 / ALPHABET_SIZE
            backoff = level.kinds / level.events
            discounted_probs = level.counts / level.events[level.context_of]
            probs = discounted_probs + backoff[level.context_of] * lower_order_probs
            levels.append(_compute_level_costs(level, probs, backoff))
        return cls(levels)

    def bits(self, suffixes: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the code length of each n-gram's last symbol, given `distinct_suffixes` output."""
        bits = np.full(len(suffixes[0][0]), math.log2(ALPHABET_SIZE))
        for (ngrams, inverse), level in zip_longest(suffixes, self._levels):
            if level:
                has_context, context_indices = find_in_sorted(
                    level.contexts, ngrams >> _SYMBOL_BITS
                )
                bits[has_context] += level.leaving_bits[context_indices]
                has_ngram, ngram_indices = find_in_sorted(level.grams, ngrams)
                bits[has_ngram] = level.gram_bits[ngram_indices]
            bits = bits[inverse]
        return bits


def _compute_level_costs(
    level: ContextLevel, probs: np.ndarray, backoff: np.ndarray
) -> _LevelCosts:
    return _LevelCosts(level.grams, -np.log2(probs), level.contexts, -np.log2(backoff))


def compute_code_lengths(
    texts: pa.Array, models: Sequence[ByteModel], order: int
) -> np.ndarray:
    """Return code lengths in bits per text (row) and model (column), including the end marker."""
    ngrams, offsets = extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    suffixes = distinct_suffixes(encoded.dictionary.to_numpy(), order)
    indices = encoded.indices.to_numpy().astype(np.intp)
    totals = [
        row_sums(model.bits(suffixes)[indices], offsets, np.float64) for model in models
    ]
    return np.stack(totals, axis=1)
