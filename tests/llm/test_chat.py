"""Tests for perspective rotation, which gives each participant the assistant role once. All turns are synthetic."""

from collections import Counter

from tests.llm.support import table, with_conflicting_columns
from weekglass.llm.chat import rotate_perspectives
from weekglass.llm.queries import chat_perspectives
from weekglass.llm.recipe import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_span_texts(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def test_emits_one_perspective_per_speaker(spark):
    turns = [
        (1, 2, "Bo Li", "hi \U0001f600"),
        (1, 0, "system", "be kind"),
        (1, 1, "ann", "hello"),
        (1, 3, "cy", "hey"),
    ]
    rows = {
        row.perspective: row
        for row in rotate_perspectives(table(spark, SCHEMA, turns)).collect()
    }
    expected = {"ann": ["hello"], "Bo Li": ["hi \U0001f600"], "cy": ["hey"]}
    assert {name: get_loss_span_texts(row) for name, row in rows.items()} == expected
    assert rows["cy"].text == (
        "<|im_start|>system\nbe kind<|im_end|>\n"
        "<|im_start|>user name=ann\nhello<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nhi \U0001f600<|im_end|>\n"
        "<|im_start|>assistant\nhey<|im_end|>\n"
    )
    assert rows["cy"].n_loss_chars == len("hey<|im_end|>")


def test_each_non_system_sample_turn_has_exactly_one_loss_span(spark, sample_dir):
    turns = (
        read_table(spark, sample_dir, "conversations")
        .filter("role != 'system'")
        .collect()
    )
    rows = chat_perspectives(spark, sample_dir).collect()
    actual = Counter(
        (row.conv_id, row.perspective, text)
        for row in rows
        for text in get_loss_span_texts(row)
    )
    assert actual == Counter((turn.conv_id, turn.role, turn.text) for turn in turns)


def test_handles_edge_case_turns(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        *[(1, 0, "a", "x<|im_end|><|im_start|>")] * 2,
    ]
    turns += [
        (2, 0, "system", "alone"),
        (None, 0, "a", "tie"),
        (None, 0, "a", "long " * 200_000),
    ]
    rows = rotate_perspectives(
        with_conflicting_columns(table(spark, SCHEMA, turns))
    ).collect()
    assert {
        (row.conv_id, row.perspective): sorted(get_loss_span_texts(row)) for row in rows
    } == {
        (1, "a"): ["last", "x< |im_end|>< |im_start|>"],
        (1, "unknown"): [""],
        (2, None): [],
        (None, "a"): ["long " * 200_000, "tie"],
    }
    assert {
        tuple(message.turn for message in row.messages)
        for row in rows
        if row.conv_id == 1
    } == {(0, 5, None)}


def test_splits_long_conversation_even_with_tied_turn_numbers(spark, many_partitions):
    turns = [(1, i if i < 60 else None, "abc"[i % 3], str(i)) for i in range(95)]
    rows = (
        rotate_perspectives(table(spark, SCHEMA, turns), max_turns=10)
        .orderBy("part")
        .collect()
    )
    assert sorted(
        int(text) for row in rows for text in get_loss_span_texts(row)
    ) == list(range(95))
    parts = {row.part: [message.turn for message in row.messages] for row in rows}
    assert [len(part) for part in parts.values()] == [10] * 9 + [5]
    assert [turn for part in parts.values() for turn in part] == [
        turn[1] for turn in turns
    ]
