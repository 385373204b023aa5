"""Test that formatted conversations round-trip and invalid role transitions are reported.

All turns in this file are synthetic test data.
"""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from bazaargraph.llm.chat import chat_digests, format_chats, formatted_text
from bazaargraph.llm.chat_template import END, START, ChatTemplate
from bazaargraph.operators import joins
from tests.llm.support import add_conflicting_columns, make_text, table
from tests.support import assert_same_rows, collect_rows

EXPECTED_ERRORS = {
    "user assistant": None,
    "system user assistant tool tool assistant user assistant": None,
    "assistant": "<start> -> assistant",
    "user user user": "user -> user",
    "user assistant system user assistant": "assistant -> system",
    "user assistant user": "user -> <end>",
    "user assistant <end>": "assistant -> <end>",
}


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def number_turns(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def expected_digest(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_formats_conversation_into_segments(spark):
    rows = [(1, 20, "assistant", "a</turn>\\"), (1, 10, "user", "hi")]
    (result,) = (
        format_chats(make_turns_df(spark, rows))
        .withColumn("text", formatted_text())
        .collect()
    )
    assert (
        result.text
        == "<turn>user<text>hi</turn>\n<turn>assistant<text>a\\3\\0</turn>\n"
    )
    assert [segment.text for segment in result.segments if segment.loss] == ["a\\3\\0"]


@pytest.mark.parametrize("part_bytes", [10**6, 100, 1])
def test_reports_first_invalid_transition(spark, part_bytes):
    conversations = {
        n: [(role, "…") for role in roles.split()]
        for n, roles in enumerate(EXPECTED_ERRORS)
    }
    formatted_df = format_chats(
        make_turns_df(spark, number_turns(conversations)), part_bytes=part_bytes
    )
    assert_same_rows(
        chat_digests(formatted_df).select("conv_id", "fault"),
        enumerate(EXPECTED_ERRORS.values()),
    )


@pytest.mark.parametrize(
    ("part_bytes", "broadcast_rows"), [(10**6, 100), (300, 100), (300, 0)]
)
def test_embedded_markers_round_trip_as_text(
    spark, monkeypatch, part_bytes, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(3)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<|endoftext|>",
        "</",
        "turn>",
        *"\\03\n😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(100)
    }
    formatted_df = format_chats(
        make_turns_df(spark, number_turns(conversations)), part_bytes=part_bytes
    )
    assert formatted_df.filter(formatted_text().contains("<|endoftext|>")).isEmpty()
    digests_df = chat_digests(formatted_df).drop("formatted_chars", "fault")
    assert_same_rows(
        digests_df,
        [expected_digest(*conversation) for conversation in conversations.items()],
    )


def test_splits_large_conversation_into_parts_without_changing_text(spark):
    turns_df = make_turns_df(
        spark, number_turns({1: [("user", "u" * 36), ("assistant", "a" * 36)] * 500})
    )
    parts_df = format_chats(turns_df, part_bytes=1000).withColumn(
        "text", formatted_text()
    )
    assert_same_rows(
        parts_df.select("part", "n_parts", "fault"),
        [(n, 100, None) for n in range(100)],
    )
    full_text = format_chats(turns_df).select(formatted_text()).first()[0]
    assert "".join(row.text for row in parts_df.orderBy("part").collect()) == full_text
    assert chat_digests(parts_df).first().formatted_chars == len(full_text)


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", long_text),
        (2, None, "user", "last"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", ""),
    ]
    conversations = {
        None: [("", ""), ("assistant", long_text)],
        2: [
            ("assistant", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
    }
    digests_df = chat_digests(format_chats(make_turns_df(spark, rows))).drop(
        "formatted_chars", "fault"
    )
    assert_same_rows(
        digests_df,
        [expected_digest(*conversation) for conversation in conversations.items()],
    )
    assert chat_digests(format_chats(make_turns_df(spark, []))).collect() == []


def test_template_supports_custom_markers_roles_and_loss_mask(spark):
    template = ChatTemplate(
        role_marker="[",
        text_marker="]",
        end_marker="$.",
        separator="",
        escape="%",
        transitions={START: ("q",), "q": ("a",), "a": (END,)},
        learned_roles=("a",),
        learns_to_stop=True,
    )
    formatted_df = format_chats(
        make_turns_df(spark, number_turns({1: [("q", "[5%]"), ("a", "$")]})), template
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    result_df = formatted_df.select(
        "fault", formatted_text(), loss_texts, template.parsed(formatted_text())
    )
    expected_turns = [{"role": "q", "text": "[5%]"}, {"role": "a", "text": "$"}]
    assert collect_rows(result_df) == [
        (None, "[q]%15%0%2$.[a]$$.", ["$", "$."], expected_turns)
    ]


@pytest.mark.parametrize(
    "fields", [{"end_marker": "<1>"}, {"text_marker": "##"}, {"escape": ""}]
)
def test_rejects_template_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
