"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.chat import ChatTemplate, format_chats
from hazeline.sources.tables import read_table, create_local_table
from tests.support import collect_by_key, collect_records

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
SHORT_TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a", missing_role="?")


def make_chat_logs(spark, conversations: list[list[tuple]]):
    """Build a shuffled turns DataFrame with conversation IDs from 0, varying the start and step of turn numbers."""
    rows = [
        (conv_id, conv_id % 3 + position * (1 + conv_id % 2), *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    return create_local_table(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    )


def collect_full_texts(df) -> dict[int, str]:
    texts = {}
    for row in collect_records(df.orderBy("part")):
        texts[row["conv_id"]] = texts.get(row["conv_id"], "") + row["text"]
    return texts


def test_deduplicates_prefix_snapshots_and_keeps_each_branch(spark):
    hi = ("u", "hé")
    yes = ("a", "yes")
    no = ("a", "no")
    bye = ("u", "bye")
    conversations = [
        [hi],
        [hi, yes],
        [hi, yes, bye],
        [hi, no],
        [hi, no],
        [yes, hi],
        [("a", "hé")],
    ]
    result = format_chats(make_chat_logs(spark, conversations), SHORT_TEMPLATE)
    assert collect_by_key(
        result, "conv_id", "part", "n_turns", "copies", "text", "trained_spans"
    ) == {
        2: (0, 3, 1, "<u>hé;<a>yes;<u>bye;", [{"start": 9, "end": 13}]),
        3: (0, 2, 2, "<u>hé;<a>no;", [{"start": 9, "end": 12}]),
        5: (0, 2, 1, "<a>yes;<u>hé;", [{"start": 3, "end": 7}]),
        6: (0, 1, 1, "<a>hé;", [{"start": 3, "end": 6}]),
    }


def test_multipart_conversations_match_brute_force_deduplication(spark):
    rng = random.Random(1)
    conversations = [
        [(rng.choice("ua"), "x") for _ in range(rng.randint(1, 9))] for _ in range(150)
    ]
    conversations += [[("u", str(turn)) for turn in range(size)] for size in (399, 400)]
    expected = {
        conv_id: "".join(f"<{role}>{text};" for role, text in turns)
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        if not any(turns == other[: len(turns)] != other for other in conversations)
    }
    result = format_chats(
        make_chat_logs(spark, conversations), SHORT_TEMPLATE, turns_per_part=4
    )
    assert collect_full_texts(result) == expected
    assert max(row["text"].count(";") for row in collect_records(result)) == 4


def test_splitting_into_parts_preserves_order_with_duplicate_turn_numbers(spark):
    rows = [
        (conv_id, i % 3, "u", str(i))
        for conv_id in (0, 1)
        for i in range(300)
        if i % 3 <= 1 + conv_id
    ]
    turns = create_local_table(spark, rows, TURNS_SCHEMA)
    parts = format_chats(turns, SHORT_TEMPLATE, turns_per_part=16)
    assert max(row["text"].count(";") for row in collect_records(parts)) <= 16
    assert collect_full_texts(parts) == collect_by_key(
        format_chats(turns, SHORT_TEMPLATE), "conv_id", "text"
    )
    assert list(collect_full_texts(parts)) == [1]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        *[
            (0, 0, "u", "a"),
            (0, 0, "u", "a"),
            (0, 1, None, None),
            (0, None, "u", "first"),
        ],
        *[
            (1, 0, "u", "left"),
            (1, 0, "u", "right"),
            (2, 0, "u", "right"),
            (2, 0, "u", "left"),
        ],
        *[
            (3, 0, "u", long_text),
            (4, 0, "u", f"{long_text}!"),
            (None, 0, "u", "stray"),
        ],
    ]
    turns = create_local_table(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "range": F.lit("x"), "digest": F.lit("x")}
    )
    texts = collect_full_texts(format_chats(turns, SHORT_TEMPLATE))
    assert texts.pop(1) in ("<u>left;<u>right;", "<u>right;<u>left;")
    assert texts == {
        0: "<u>first;<u>a;<?>;",
        3: f"<u>{long_text};",
        4: f"<u>{long_text}!;",
    }
    assert format_chats(turns.limit(0)).isEmpty()


def test_formatted_chats_parse_back_into_original_turns(spark, medium_dir):
    expected = {}
    for row in collect_records(
        read_table(spark, medium_dir, "conversations").orderBy("turn")
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    rows = collect_records(queries.formatted_chats(spark, medium_dir))
    turn_pattern = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)
    assert {
        row["conv_id"]: turn_pattern.findall(row["text"]) for row in rows
    } == expected
    for row in rows:
        answers = [
            f"{text}<|im_end|>\n"
            for role, text in expected[row["conv_id"]]
            if role == "assistant"
        ]
        assert [
            row["text"][span["start"] : span["end"]] for span in row["trained_spans"]
        ] == answers
