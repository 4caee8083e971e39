"""Chat template formatting, parsing and loss masking using only native Spark expressions."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from cartscore.llm.expressions import substrings, bind_once
from cartscore.llm.frames import broadcast_if_small, materialise, sanitise_text
from cartscore.operators.ordering import range_partition, with_running_totals

# Appending copies the whole array, so `aggregate` accumulators use pages of this size.
_PAGE_SIZE = 256


def _build_alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(literals)))


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that define a chat format.

    A conversation starts with `begin`. Each message is wrapped in its role's prefix and suffix
    from `markers`. Other roles are rendered as `named[0]`, the role, `named[1]`, the text and
    `named[2]`. Consecutive turns with the same role form one message, separated by `joiner`.

    Texts and roles are escaped by doubling backslashes and inserting a backslash after the first
    character of any control token, so user content cannot inject control tokens into the output.
    """

    begin: str
    named: tuple[str, str, str]
    joiner: str
    markers: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        tokens = self._controls
        if len(set(tokens)) < len(tokens) or any(
            len(t) < 2 or "\\" in t for t in tokens
        ):
            raise ValueError(
                "Control strings must differ, have two characters and no backslash."
            )
        for first, second in product(tokens, repeat=2):
            suffixes = (first[start:] for start in range(1, len(first)))
            if (first != second and second in first) or any(
                map(second.startswith, suffixes)
            ):
                raise ValueError(
                    f"The control strings {first} and {second} can overlap."
                )

    @property
    def _closers(self) -> set[str]:
        return {self.named[2], *(suffix for _, suffix in self.markers.values())}

    @property
    def _controls(self) -> list[str]:
        prefixes = (prefix for prefix, _ in self.markers.values())
        return [self.begin, self.joiner, *self.named[:2], *prefixes, *self._closers]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in `text`."""
        return regexp_replace(
            text, rf"(?s)(?=\\|{_build_alternation_pattern(self._controls)}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the message prefix and suffix for a role."""
        prefix = concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        suffix = lit(self.named[2])
        for name, (role_prefix, role_suffix) in self.markers.items():
            prefix = when(role == name, role_prefix).otherwise(prefix)
            suffix = when(role == name, role_suffix).otherwise(suffix)
        return prefix, suffix

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) turns."""
        body = substr(formatted, lit(len(self.begin) + 1))
        messages = F.filter(
            split(body, _build_alternation_pattern(self._closers)),
            lambda message: message != "",
        )
        return flatten(transform(transform(messages, self._opened), self._turns))

    def _opened(self, message: Column) -> Column:
        parts = split(
            substr(message, lit(len(self.named[0]) + 1)), re.escape(self.named[1])
        )
        parsed = struct(self.unescape(parts[0]).alias("role"), parts[1].alias("body"))
        for name, (prefix, _) in self.markers.items():
            body = substr(message, lit(len(prefix) + 1))
            candidate = struct(lit(name).alias("role"), body.alias("body"))
            parsed = when(message.startswith(prefix), candidate).otherwise(parsed)
        return parsed

    def _turns(self, message: Column) -> Column:
        return transform(
            split(message.body, re.escape(self.joiner)),
            lambda text: struct(
                message.role.alias("role"), self.unescape(text).alias("text")
            ),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    named=("[ROLE]", "[/ROLE]", "[END]"),
    joiner="[MORE]",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    target_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one `formatted` text per conversation.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each text from
    `target_role`. Null roles and texts are treated as empty, and rows with a null `conv_id` form
    one conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate
    rows are kept. Other columns are ignored.

    Each output row is built by a single task. If a conversation may be too large for one value, set
    `turns_per_part` to cap the turns per row, regardless of their numbering. Each row is then a
    standalone text, with a zero-based `part` index and the conversation's total number of `parts`.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    turns = turns.select("conv_id", turn.alias("turn"))
    if turns_per_part is not None:
        turns = _with_parts(turns, turns_per_part)

    def build_segments(message: Column) -> Column:
        prefix, suffix = template.frame(message.role)
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, prefix).otherwise(template.joiner).alias("before"),
                template.escape(text).alias("text"),
                when(index == size(message.texts) - 1, suffix)
                .otherwise("")
                .alias("after"),
                (message.role == target_role).alias("learned"),
            ),
        )

    messages = bind_once(sort_array(collect_list("turn")), _merge_adjacent_turns)
    segments = flatten(transform(messages, build_segments))
    segments_df = turns.groupBy(*turns.drop("turn").columns).agg(
        segments.alias("segments")
    )
    rendered = transform(
        "segments", lambda seg: concat(seg.before, seg.text, seg.after)
    )
    formatted = concat(lit(template.begin), array_join(rendered, ""))
    spans = _compute_loss_spans(col("segments"), len(template.begin))
    return segments_df.withColumns({"formatted": formatted, "loss_spans": spans}).drop(
        "segments"
    )


def extract_loss_texts(
    formatted_col: str = "formatted", loss_spans_col: str = "loss_spans"
) -> Column:
    """Extract the texts covered by the loss spans, unescaped and in order."""
    starts = transform(loss_spans_col, lambda span: span.start)
    ends = transform(loss_spans_col, lambda span: span.start + span.length)
    return transform(
        substrings(col(formatted_col), starts, ends), ChatTemplate.unescape
    )


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `part` and `parts`. Only conversations over `max_turns` are ranked, by range partition."""
    if max_turns < 1:
        raise ValueError("A part needs at least one turn.")
    single_part_cols = {"part": expr("0L"), "parts": expr("1L")}
    turn_counts_df = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialise(
        turn_counts_df.filter(col("count") > max_turns).drop("count"),
        "long-conversations",
    )
    if long_ids_df.isEmpty():
        return turns.withColumns(single_part_cols)

    long_ids_df = broadcast_if_small(long_ids_df)
    join_condition = expr("conv_id <=> long_id")
    partitioned_df = range_partition(
        turns.join(long_ids_df, join_condition, "semi"), "conv_id", "turn"
    )
    split_df = with_running_totals(partitioned_df, by=["conv_id"]).selectExpr(
        *turns.columns,
        f"(running_rows - 1) DIV {max_turns} AS part",
        f"(all_rows - 1) DIV {max_turns} + 1 AS parts",
    )
    return (
        turns.join(long_ids_df, join_condition, "anti")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _empty_pages(element_type: str) -> Column:
    return array(array()).cast(f"array<array<{element_type}>>")


def _append_to_pages(pages: Column, element: Column) -> Column:
    last_page = element_at(pages, -1)
    with_extended_page = array_append(
        F.slice(pages, 1, size(pages) - 1), array_append(last_page, element)
    )
    with_new_page = array_append(pages, array(element))
    return when(size(last_page) < _PAGE_SIZE, with_extended_page).otherwise(
        with_new_page
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) structs."""

    def make_state(turn_count: Column, role: Column, ends: Column) -> Column:
        return struct(turn_count.alias("seen"), role.alias("role"), ends.alias("ends"))

    def update_state(state: Column, turn: Column) -> Column:
        appended_ends = _append_to_pages(state.ends, state.seen)
        ends = when(turn.role == state.role, state.ends).otherwise(appended_ends)
        return make_state(state.seen + 1, turn.role, ends)

    def build_message(start: Column, end: Column) -> Column:
        texts = transform(sequence(start, end - 1), lambda index: turns[index].text)
        return struct(turns[start].role.alias("role"), texts.alias("texts"))

    def finish(state: Column) -> Column:
        ends = flatten(state.ends)
        return zip_with(
            array_prepend(ends, 0), array_append(ends, state.seen), build_message
        )

    return aggregate(
        turns,
        make_state(lit(0), turns[0].role, _empty_pages("int")),
        update_state,
        finish,
    )


def _compute_loss_spans(segments: Column, start_offset: int) -> Column:
    def update_state(state: Column, segment: Column) -> Column:
        start = state.position + F.length(segment.before)
        length = F.length(segment.text)
        appended_spans = _append_to_pages(
            state.spans, struct(start.alias("start"), length.alias("length"))
        )
        return struct(
            (start + length + F.length(segment.after)).alias("position"),
            when(segment.learned, appended_spans).otherwise(state.spans).alias("spans"),
        )

    empty_spans = _empty_pages("struct<start: int, length: int>").alias("spans")
    initial_state = struct(lit(start_offset).alias("position"), empty_spans)
    return aggregate(
        segments, initial_state, update_state, lambda state: flatten(state.spans)
    )
