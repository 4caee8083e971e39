"""Detect and remove benchmark passages in training documents."""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cartscore.llm.expressions import substrings
from cartscore.llm.frames import (
    unnest_other_columns,
    nest_other_columns,
    materialise,
    sanitise_text,
    with_kernel_columns,
)
from cartscore.llm.ragged import find_runs, unpack
from cartscore.llm.suffix_automaton import SuffixAutomaton
from cartscore.llm.words import Words, byte_class

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")

# Spans are zero-based and end-exclusive, given first in words and then in code points.
_SPANS_TYPE = "array<struct<start_word: int, end_word: int, start: int, end: int>>"
_FINDINGS_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"


def _split_normalised_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


class _ContaminationScanner:
    """Matches document words against a suffix automaton built from a batch of benchmark items."""

    def __init__(self, items: Sequence[Row], window: int) -> None:
        self._item_ids = [item.item_id for item in items]
        words = _split_normalised_words(
            pa.array([item.text for item in items], pa.string())
        )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        self._automaton = SuffixAutomaton([item.tolist() for item in word_ids], window)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        automaton = self._automaton
        words = _split_normalised_words(texts)
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_match = np.zeros(len(word_ids), bool)
        windows_by_row = defaultdict(set)
        # An out-of-vocabulary word ends any match, so only scan long enough runs of known words.
        for row, start, end in _find_long_runs(
            word_ids >= 0, words.offsets, automaton.shortest
        ):
            for match_end, window in automaton.occurrences(
                word_ids[start:end].tolist()
            ):
                is_match[start + match_end - window.length : start + match_end] = True
                windows_by_row[row].add(window)

        item_ids = [[] for _ in range(len(texts))]
        for row, windows in windows_by_row.items():
            item_indices = {
                index for window in windows for index in automaton.items_of[window]
            }
            item_ids[row] = [self._item_ids[index] for index in item_indices]
        return (
            np.diff(words.offsets),
            item_ids,
            _find_match_spans(texts, words, is_match),
        )


def _find_long_runs(
    mask: np.ndarray, offsets: np.ndarray, min_length: int
) -> list[list[int]]:
    """Return the row, start and end of each run of at least `min_length` true values."""
    starts, ends = find_runs(mask, offsets)
    is_long = ends - starts >= min_length
    rows = np.searchsorted(offsets, starts[is_long], "right") - 1
    return np.stack([rows, starts[is_long], ends[is_long]], axis=1).tolist()


def _find_match_spans(
    texts: pa.Array, words: Words, is_match: np.ndarray
) -> list[list[tuple[int, ...]]]:
    spans = [[] for _ in range(len(texts))]
    content, text_offsets = unpack(texts)
    continuation_bytes = np.flatnonzero((content & 0xC0) == 0x80)
    for row, start, end in _find_long_runs(is_match, words.offsets, 1):
        byte_pos = np.array(
            [text_offsets[row], words.starts[start], words.ends[end - 1]]
        )
        origin, first, last = (
            byte_pos - np.searchsorted(continuation_bytes, byte_pos)
        ).tolist()
        word_offset = int(words.offsets[row])
        spans[row].append(
            (start - word_offset, end - word_offset, first - origin, last - origin)
        )
    return spans


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    coverage_limit: Fraction = Fraction(1, 20),
    automaton_chars: int = 1_000_000,
    text: str = "text",
) -> DataFrame:
    """Check each full document for n-gram overlap with the benchmark items (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
    word matches if it is part of `window` consecutive words from an item, or of an entire shorter
    item. All rows are kept, and these columns are added or overwritten:

    - `n_words` and `n_hit`: total and matched word counts. A null text has no words.
    - `item_ids`: distinct matched item IDs, as sorted strings. Null IDs match but aren't listed.
    - `spans`: maximal runs of matched words.
    - `contaminated`: whether matches exist and cover at least `coverage_limit` of the words.

    Items without words never match. `automaton_chars` caps the item characters per automaton,
    which bounds the broadcast size; each character needs about 200 bytes of task memory. A larger
    benchmark costs one extra scan per automaton plus a join. If it fits in a single automaton, no
    documents are shuffled.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def scan(items: Sequence[Row]) -> DataFrame:
        return with_kernel_columns(
            documents_df,
            sanitise_text(text),
            _ContaminationScanner(items, window),
            _FINDINGS_SCHEMA,
        )

    digest = sha2(sanitise_text(text), 256)
    item_batches = _batch_benchmark_items(benchmark_df, automaton_chars)
    findings_df = scan(next(item_batches))
    extra_matches_df = None
    for items in item_batches:
        matches_df = scan(items).filter(size("spans") > 0)
        matches_df = materialise(
            matches_df.select(digest.alias("digest"), "item_ids", "spans").distinct(),
            "hits",
        )
        extra_matches_df = (
            matches_df
            if extra_matches_df is None
            else extra_matches_df.union(matches_df)
        )
    if extra_matches_df is not None:
        findings_df = _merge_findings(findings_df, extra_matches_df, digest)

    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span.end_word - span.start_word
    )
    meets_limit = (
        n_hit * coverage_limit.denominator >= col("n_words") * coverage_limit.numerator
    )
    item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return findings_df.withColumns(
        {
            "item_ids": item_ids,
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & meets_limit,
        }
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    **options: int | Fraction,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest.

    `options` are passed to `find_contamination`. The result has the columns of `documents_df`, and
    texts with no match, including nulls, are unchanged. Matching uses the original text only; words
    that become adjacent after a span is removed are not rescanned.
    """
    findings_df = find_contamination(
        nest_other_columns(documents_df, text), benchmark_df, **options
    )
    full_text = sanitise_text("text")
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), length(full_text))
    unmatched = substrings(full_text, starts, ends)
    cleaned = when(col("n_hit") > 0, array_join(unmatched, "")).otherwise(col("text"))
    return unnest_other_columns(
        findings_df.filter(~col("contaminated")).withColumn("text", cleaned), text
    )


def _batch_benchmark_items(
    benchmark_df: DataFrame, max_chars: int
) -> Iterator[list[Row]]:
    """Yield one or more item batches of up to `max_chars`; an oversized item gets its own batch."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitise_text("text").alias("text")
    )
    batch, batch_chars = [], 0
    for item in items_df.filter("text != ''").toLocalIterator():
        if batch and batch_chars + len(item.text) > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(item)
        batch_chars += len(item.text)
    yield batch


def _merge_findings(
    findings_df: DataFrame, matches_df: DataFrame, digest: Column
) -> DataFrame:
    temp_col = f"hits_{uuid.uuid4().hex}"
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    by_digest_df = materialise(
        matches_df.groupBy("digest").agg(*agg_exprs), "hits"
    ).select(struct("*").alias(temp_col))

    def concat_matches(name: str) -> Column:
        return coalesce(concat(name, col(temp_col)[name]), name)

    joined_df = findings_df.join(by_digest_df, digest == col(temp_col).digest, "left")
    merged_cols = {
        "item_ids": concat_matches("item_ids"),
        "spans": _merge_overlapping_spans(concat_matches("spans")),
    }
    return joined_df.withColumns(merged_cols).drop(temp_col)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    starts = sort_array(
        transform(spans, lambda span: array(span.start_word, span.start))
    )
    ends = sort_array(transform(spans, lambda span: array(span.end_word, span.end)))
    previous_ends = array_prepend(ends, lit(None).cast("array<int>"))
    boundaries = zip_with(previous_ends, starts, lambda end, start: array(end, start))
    gaps = F.filter(boundaries, lambda gap: coalesce(gap[1][0] > gap[0][0], lit(True)))
    return zip_with(
        array_compact(transform(gaps, lambda gap: gap[1])),
        array_compact(transform(gaps, lambda gap: gap[0])),
        lambda start, end: struct(start[0], end[0], start[1], end[1]),
    ).cast(_SPANS_TYPE)
