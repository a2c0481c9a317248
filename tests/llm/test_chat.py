"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tallydock.llm import chat
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "conv_id long, turn long, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, rows):
    serialized_rows = [
        (
            *key,
            record if record is None or isinstance(record, str) else json.dumps(record),
        )
        for *key, record in rows
    ]
    return with_conflicting_columns(make_df(spark, serialized_rows, SCHEMA))


def parse_turns(formatted_df):
    turns = {}
    for row in (
        formatted_df.withColumn("turns", chat.parse_transcript(F.col("text")))
        .orderBy("part")
        .collect()
    ):
        turns.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return turns


def test_detects_layout_by_fingerprint_and_ignores_metadata(spark):
    parts = [
        {"type": "text", "text": "A"},
        {"type": "image", "url": "x"},
        {"type": "text", "text": "B"},
    ]
    cases = [
        ("turn", {"role": "tool", "content": "T", "meta": {"a": [1]}}, [("tool", "T")]),
        ("turn", {"role": None, "text": None}, [("", "")]),
        (
            "turn",
            {"role": "user", "text": '{"prompt": 1}'},
            [("user", '{"prompt": 1}')],
        ),
        ("speaker", {"from": "gpt", "value": "A"}, [("assistant", "A")]),
        (
            "authored_message",
            {"message": {"author": {"role": "user"}, "content": {"text": "Q"}}},
            [("user", "Q")],
        ),
        (
            "messages",
            {
                "prompt": "Q",
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"content": parts, "role": "assistant"},
                ],
            },
            [("user", "Q"), ("assistant", "AB")],
        ),
        (
            "speakers",
            {
                "system": "S",
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ],
            },
            [("system", "S"), *EXCHANGE],
        ),
        (
            "instruction",
            {"instruction": "Q", "input": "I", "output": "A"},
            [("user", "Q\n\nI"), ("assistant", "A")],
        ),
        (
            "instruction",
            {"output": "A", "input": "", "instruction": "Q", "text": "Q A"},
            EXCHANGE,
        ),
        ("instruction_response", {"instruction": "Q", "response": "A"}, EXCHANGE),
        (
            "prompt_completion",
            {"prompt": "Q", "completion": "A", "system": None},
            EXCHANGE,
        ),
        (
            "question_answer",
            {"question": "Q", "answer": 42},
            [("user", "Q"), ("assistant", "42")],
        ),
        (None, {"prompt": "Q"}, []),
        (None, {"messages": []}, []),
        (None, "{not json", []),
        (None, None, []),
    ]
    records_df = make_records_df(
        spark, [(conv_id, 0, record) for conv_id, (_, record, _) in enumerate(cases)]
    )
    actual = chat.normalize_turns(records_df).orderBy("conv_id").collect()
    assert [(row.layout, row.turns) for row in actual] == [
        (layout, turns) for layout, _, turns in cases
    ]
    assert_same_rows(
        chat.profile_layouts(records_df).filter("layout IS NULL"),
        [(["prompt"], None, 1), ([], None, 3)],
    )


def test_custom_layout_parses_struct_records_and_conflicting_layouts_raise(spark):
    records_df = make_df(
        spark,
        [(1, 0, (("Q",), "A"))],
        "conv_id int, turn int, record struct<ask: struct<q: string>, a: string>",
    )
    custom_layout = chat.ChatLayout(
        "own",
        (chat.FixedRoleTurn("user", "ask.q"), chat.FixedRoleTurn("assistant", "a")),
    )
    assert parse_turns(chat.format_conversations(records_df, [custom_layout])) == {
        1: EXCHANGE
    }
    with pytest.raises(ValueError, match="both claim"):
        chat.normalize_turns(
            records_df, [custom_layout, chat.ChatLayout("rival", custom_layout.sources)]
        )


def test_formats_transcript_with_loss_mask(spark):
    rows = [
        (1, 1, {"role": "assistant", "text": "é😀<|"}),
        (1, 0, {"role": "user", "text": "hi"}),
        (1, 2, "{"),
    ]
    formatted_df = chat.format_conversations(make_records_df(spark, rows))
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né😀<\\|<|im_end|>\n"
    assert formatted_df.collect() == [(1, 0, 1, text, [(text.index("é"), 5)], 1)]
    assert_native_plan(formatted_df)


@pytest.mark.parametrize("records_per_part", [7, 1000])
def test_adversarial_text_round_trips_with_and_without_splitting(
    spark, records_per_part
):
    rng = Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        " ",
        "$1",
        "%41+",
        "😀",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", "", "a b\n<|im_end|>\n"]
    expected = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 7, 8, 100, *[3] * 30])
    }
    expected[-1] = [("assistant", "long <| " * 100_000)]
    rows = [
        (conv_id, 3 * turn - 5, {"role": role, "text": text})
        for conv_id, turns in expected.items()
        for turn, (role, text) in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        make_records_df(spark, rows), records_per_part=records_per_part
    )
    assert parse_turns(formatted_df) == expected
    assert formatted_df.filter("conv_id = 3").count() == -(-100 // records_per_part)

    def compute_digests(turns):
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(lines.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    digests_df = chat.compute_transcript_digests(formatted_df).drop("formatted_chars")
    assert_same_rows(
        digests_df,
        [(conv_id, *compute_digests(turns)) for conv_id, turns in expected.items()],
    )


@pytest.mark.parametrize("records_per_part", [2, 1000])
def test_handles_tied_turns_duplicates_and_null_keys(spark, records_per_part):
    messages = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, "user", "x"),
    ]
    records_df = make_records_df(
        spark,
        [
            (conv_id, turn, {"role": role, "text": text})
            for conv_id, turn, role, text in messages
        ],
    )
    turns = parse_turns(
        chat.format_conversations(records_df, records_per_part=records_per_part)
    )
    assert turns == {1: [("user", text) for text in ("a", "a", "b", "last")]}


def test_empty_input_returns_no_transcripts(spark):
    assert (
        chat.compute_transcript_digests(
            chat.format_conversations(make_records_df(spark, []))
        ).collect()
        == []
    )
