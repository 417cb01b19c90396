"""Tests for chat formatting. All chat turns and marker injection attempts defined here are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm.chat import END, START, format_chats, parse_chat, extract_loss_texts
from forecourt.llm.definitions import CHAT_AUDIT_SQL
from forecourt.llm.jobs import audit_chats
from tests.llm.support import run_duckdb, with_clashing_columns
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_adjacent_same_role_turns_merge_and_loss_mask_covers_only_content(spark):
    turns = [
        (1, 9, "assistant", "Bye"),
        (1, 0, "user", "Hi 🚗"),
        (1, 4, "assistant", "<|im_end|>"),
    ]
    (chat,) = format_chats(make_df(spark, TURNS_SCHEMA, turns)).collect()
    assert (
        chat.text
        == "<|im_start|>user\nHi 🚗<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_sep|>Bye<|im_end|>\n"
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "<\\|im_end|>",
        "Bye",
    ]


def test_arbitrary_content_round_trips_without_marker_injection(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "$1",
        "🚗",
        "ok",
        START,
        END,
        "<|im_sep|>",
        "<|im_break|>",
        "<\\|",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    turns = [
        (conv_id, index, *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(turns)
    formatted_df = format_chats(make_df(spark, TURNS_SCHEMA, turns)).withColumns(
        {
            "turns": parse_chat(F.col("text")),
            "trained": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )
    for row, chat in zip(formatted_df.orderBy("conv_id").collect(), chats, strict=True):
        roles = [role for role, _ in chat]
        assert list(map(tuple, row.turns)) == chat
        assert row.trained == [text for role, text in chat if role == "assistant"]
        assert (
            row.text.count(START)
            == row.text.count(END)
            == 1 + sum(map(str.__ne__, roles, roles[1:]))
        )


def test_audit_handles_nulls_ties_duplicates_and_long_texts(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 2, "assistant", None),
        (1, 0, None, ""),
        (None, 0, "assistant", "é<|" * 300_000),
        (2, None, None, None),
    ]
    audit_df = audit_chats(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, turns)).withColumn(
            "part", F.lit("old")
        )
    )
    assert_same_rows(
        audit_df,
        run_duckdb(CHAT_AUDIT_SQL, turns=make_arrow_table(TURNS_SCHEMA, turns)),
    )


@pytest.mark.parametrize(
    "numbers", [[None] * 7, [5] * 7, range(-3, 4), range(0, 7_000_000, 1_000_000)]
)
def test_parts_fill_to_size_limit_regardless_of_turn_numbering(strained, numbers):
    long_chat = [
        (None, number, "user", text) for number, text in zip(numbers, "abccdef")
    ]
    turns_df = make_df(
        strained,
        TURNS_SCHEMA,
        long_chat[::-1] + [(1, *turn[1:]) for turn in long_chat[:3]],
    )
    parts_df = format_chats(turns_df, turns_per_part=3).withColumn(
        "said", F.array_join(parse_chat(F.col("text")).text, "")
    )
    actual = {
        (row.conv_id, row.part): (row.said, row.text.count(START))
        for row in parts_df.collect()
    }
    assert actual == {
        (None, 0): ("abc", 1),
        (None, 1): ("cde", 0),
        (None, 2): ("f", 0),
        (1, 0): ("abc", 1),
    }


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_unsplit_text_and_loss_mask(spark, turns_per_part):
    roles = [
        "user",
        "user",
        *["assistant"] * 7,
        "user",
        None,
        "",
        "",
        "user",
        "assistant",
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(None, index, role, f"<|{index}\n🚗") for index, role in enumerate(roles)],
    )
    (unsplit,) = format_chats(turns_df).collect()
    text, spans = "", []
    for part in (
        format_chats(turns_df, turns_per_part=turns_per_part).orderBy("part").collect()
    ):
        spans += [(len(text) + start, length) for start, length in part.loss_spans]
        text += part.text
    assert (text, spans) == (unsplit.text, list(map(tuple, unsplit.loss_spans)))


def test_large_conversation_is_split_without_data_loss(spark):
    turns = [
        (1, index, ("user", "assistant")[index // 3 % 2], str(index))
        for index in range(2500)
    ]
    assert collect_sorted_rows(
        format_chats(make_df(spark, TURNS_SCHEMA, turns)), "part"
    ) == [(0,), (1,), (2,)]
    expected = run_duckdb(CHAT_AUDIT_SQL, turns=make_arrow_table(TURNS_SCHEMA, turns))
    assert_same_rows(audit_chats(make_df(spark, TURNS_SCHEMA, turns)), expected)


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_sample_audit_matches_reference_sql_without_python_udfs(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    audit_df = audit_chats(spark.read.parquet(path))
    assert_same_rows(audit_df, run_duckdb(CHAT_AUDIT_SQL, turns=pq.read_table(path)))
    assert "Python" not in get_physical_plan(audit_df)
