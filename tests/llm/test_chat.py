"""Test chat formatting with handwritten expectations and round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartscore.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate, format_conversations
from cartscore.llm.queries import chat_digests
from tests.llm.samples import EDGE_CASE_TEXTS, frame, random_texts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "<|begin|>", ("<|role|>", "<|says|>", "<|end|>"), "<|more|>"
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "system", "🙂"),
        (1, 2, "assistant", "a"),
        (1, 1, "user", "[INST]\\"),
        (1, 4, "tool", None),
    ]
    [row] = format_conversations(frame(spark, rows, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        r"<s><<SYS>>🙂<</SYS>>[INST][\INST]\\[/INST][REPLY]a[MORE]b<\/s></s>[ROLE]tool[/ROLE][END]"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["a", r"b<\/s>"]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [(None, None, "user", "z"), (None, 1, "user", "b"), (None, 1, None, "c")]
    rows += [(None, 1, "user", "a")] * 2
    input_df = frame(spark, rows, TURNS_SCHEMA).withColumns(
        {"formatted": lit(1), "segments": lit(2)}
    )
    expected = "<s>[ROLE][/ROLE]c[END][INST]a[MORE]a[MORE]b[MORE]z[/INST]"
    assert format_conversations(input_df).collect() == [(None, expected, [])]
    assert format_conversations(frame(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("turns_per_part", [2, 5])
@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template, turns_per_part):
    control_tokens = [
        template.begin,
        template.joiner,
        *template.named,
        "</s>",
        "[INST]",
        "[/INST]",
    ]
    fragments = [
        fragment for token in control_tokens for fragment in (token[:1], token[1:])
    ]
    texts = EDGE_CASE_TEXTS + random_texts(
        [*control_tokens, *fragments, *"\\\\\n$é\ufeff\ufffe🙂"], 600, 6
    )
    roles = random.Random(1).choices(
        ["user", "assistant", "", "\\", *template.named], k=len(texts)
    )
    rows = [(i // 5, i, *turn) for i, turn in enumerate(zip(roles, texts))]

    expected = []
    for start in range(0, len(rows), 5):
        turns = [(role, text or "") for _, _, role, text in rows[start : start + 5]]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                start // 5,
                len(turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    actual_df = chat_digests(
        frame(spark, rows[::-1], TURNS_SCHEMA), template, turns_per_part
    )
    assert sorted(actual_df.drop("formatted_chars").collect()) == expected


@pytest.mark.parametrize("turns_per_part", [1024, 30_000])
def test_handles_conversation_with_many_turns(spark, turns_per_part):
    rows = [
        (1, turn, ("user", "assistant")[turn % 3 > 0], f"é{turn}")
        for turn in range(30_000)
    ]
    [row] = chat_digests(
        frame(spark, rows, TURNS_SCHEMA), INSTRUCT_TEMPLATE, turns_per_part
    ).collect()
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
    assert (row.n_turns, row.loss_sha256) == (30_000, digest(loss_text))


def test_splits_long_conversation_into_parts(spark):
    turns_df = frame(
        spark, [(1, turn, "user", str(turn)) for turn in range(3)], TURNS_SCHEMA
    )
    assert sorted(format_conversations(turns_df, turns_per_part=2).collect()) == [
        (1, 0, 2, "<s>[INST]0[MORE]1[/INST]", []),
        (1, 1, 2, "<s>[INST]2[/INST]", []),
    ]


def test_part_sizes_are_independent_of_turn_numbering(spark):
    turn_numbers = {
        1: [7] * 10,
        2: [None] * 10,
        None: range(-5000, 5000, 1000),
        3: [0, 10**12],
    }
    rows = [
        (conv_id, turn, "user", "same")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    parts_df = format_conversations(frame(spark, rows, TURNS_SCHEMA), turns_per_part=4)
    sizes_df = parts_df.select(
        "conv_id", "part", "parts", F.size(INSTRUCT_TEMPLATE.parse("formatted"))
    )
    expected_splits = [
        (conv_id, part, 3, size)
        for conv_id in (None, 1, 2)
        for part, size in enumerate([4, 4, 2])
    ]
    assert sizes_df.orderBy("conv_id", "part").collect() == [
        *expected_splits,
        (3, 0, 1, 2),
    ]
    assert chat_digests(frame(spark, [], TURNS_SCHEMA)).isEmpty()


def test_rejects_control_tokens_that_can_overlap():
    with pytest.raises(ValueError, match="can overlap"):
        ChatTemplate("<a>", ("<b>", "<c>", "<d>"), "##")
