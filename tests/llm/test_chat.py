"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

import random
from hashlib import sha256

import pytest

from lendlake.llm import ChatTemplate, format_conversations
from lendlake.llm.chat import digest_conversations, parse_messages
from tests.llm.support import with_clashing_columns
from tests.support.spark import physical_plan, collect_tuples

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_same_role_turns_and_trains_only_on_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "hé😀"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    (example,) = format_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).collect()
    assert example.formatted == (
        "<s><|turn|>user<|text|>hé😀<|end|><|turn|>assistant<|text|>a<|more|>b&#60;/s><|end|>"
        "<|turn|>user<|text|><|end|></s>"
    )
    assert [
        example.formatted[start:][:length] for start, length in example.loss_mask
    ] == ["a", "b&#60;/s>"]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_round_trips_adversarial_and_edge_case_rows(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "&#60;",
        "&#38;",
        "60;",
        "<|",
        "end|>",
        *"&#<|\n\\😀 ",
    ]
    roles = ["user", "assistant", "assistant", None, "<|text|>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))),
        )
        for conv_id in [None, *range(30)]
        for turn in rng.choices(range(8), k=rng.randint(1, 12))
    ]
    rows += [
        rows[0],
        (5, 7, "assistant", None),
        (6, 7, "assistant", "long [INST] " * 100_000),
    ]
    expected = set()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns).encode()
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = (
            sha256(transcript).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
        expected.add((conv_id, len(turns), *digests))
    messages = with_clashing_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    actual = collect_tuples(
        digest_conversations(
            format_conversations(messages, turns_per_part=turns_per_part)
        )
    )
    assert len(actual) == len(expected) and {row[:5] for row in actual} == expected


def test_null_turn_numbers_sort_last(spark):
    messages = spark.createDataFrame(
        [(1, None, "a", "last"), (1, 5, "b", "first")], MESSAGES_SCHEMA
    )
    assert collect_tuples(
        format_conversations(messages).select(parse_messages().text)
    ) == [(["first", "last"],)]


def test_splits_long_conversation_without_python_udfs(spark):
    examples = format_conversations(
        spark.range(5000).selectExpr("1 conv_id", "id turn", "'user' role", "'hi' text")
    )
    assert sorted(collect_tuples(examples, "part")) == [(0,), (1,), (2,), (3,), (4,)]
    assert "Python" not in physical_plan(examples)


@pytest.mark.parametrize("conversation", [1, None])
def test_respects_part_size_with_duplicate_and_null_turn_numbers(cluster, conversation):
    turns = [
        (-1, "first"),
        *[(7, "same")] * 150,
        (500, "late"),
        *((None, f"{i:03}") for i in range(98)),
    ]
    rows = [(conversation, turn, "user", text) for turn, text in reversed(turns)] + [
        (2, 700, "user", "apart")
    ]
    examples = format_conversations(
        cluster.createDataFrame(rows, MESSAGES_SCHEMA), turns_per_part=100
    )
    texts = [text for _, text in turns]
    actual = collect_tuples(examples.select("part", "conv_id", parse_messages().text))
    assert sorted(actual, key=lambda row: (row[1] == 2, row[0])) == [
        *((part, conversation, texts[100 * part :][:100]) for part in range(3)),
        (0, 2, ["apart"]),
    ]


def test_does_not_split_short_conversation_with_sparse_turn_numbers(spark):
    rows = [
        (1, -5, "user", "q"),
        (1, 1000, "assistant", "a"),
        (1, 2000, "assistant", "b"),
    ]
    assert collect_tuples(
        format_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA)),
        "part",
        "formatted",
    ) == [
        (
            0,
            "<s><|turn|>user<|text|>q<|end|><|turn|>assistant<|text|>a<|more|>b<|end|></s>",
        )
    ]


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_concatenated_parts_match_unsplit_conversation(cluster, turns_per_part):
    rng = random.Random(2)
    turns = [
        (
            rng.choice(["assistant", "assistant", "<s>", ""]),
            rng.choice(["", "é😀", "</s>"]),
        )
        for _ in range(40)
    ]
    messages = cluster.createDataFrame(
        [(1, turn, *message) for turn, message in enumerate(turns)], MESSAGES_SCHEMA
    )
    (unsplit,) = format_conversations(messages).collect()
    parts = format_conversations(messages, turns_per_part=turns_per_part).withColumn(
        "read", parse_messages()
    )
    formatted, mask, parsed = "", [], []
    for part in sorted(parts.collect(), key=lambda row: row.part):
        assert len(part.read) == turns_per_part
        mask += [(len(formatted) + start, length) for start, length in part.loss_mask]
        formatted, parsed = formatted + part.formatted, parsed + part.read
    assert (formatted, mask, parsed) == (unsplit.formatted, unsplit.loss_mask, turns)


def test_empty_input_produces_no_examples(spark):
    assert (
        digest_conversations(
            format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("control", ["###", "<s>", "<a<b>"])
def test_rejects_ambiguous_control_strings(control):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn=control)
