"""Test chat formatting with exact round trips. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_matches_sql, sorted_rows
from wardlight.llm import jobs, jobs_sql
from wardlight.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from wardlight.llm.chat_audit import audit_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", reserved=("[X]",))


def test_turns_are_delimited_and_loss_spans_use_code_point_offsets(spark):
    rows = [
        (1, 1, "assistant", "é🙂"),
        (1, 0, "user", "<c>\\ [X]"),
        (2, 0, "user", "hi"),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), SHORT_TEMPLATE
    )
    assert sorted_rows(formatted_df, "conv_id", "is_whole", "text", "loss_spans") == [
        (1, True, r"<a>user<b><\c>\\ [\X]<c><a>assistant<b>é🙂<c>", [(39, 41)]),
        (2, True, "<a>user<b>hi<c>", []),
    ]


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<|im_",
        "|>",
        "\n",
        "\r",
        "é",
        "🙂",
        "$1",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)]
    texts[7] = random_text(1, 100_000)
    roles = [rng.choice(["user", "assistant", "<|im_sep|>\\"]) for _ in texts]
    rows = [
        (i // 6, i % 6, role, text) for i, (role, text) in enumerate(zip(roles, texts))
    ]
    text_col = col("text")
    spans_col = col("loss_spans")
    formatted_df = format_conversations(make_df(spark, SCHEMA, rows[::-1]))
    parsed_rows = formatted_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_text(text_col, spans_col),
    ).collect()

    assert len(parsed_rows) == 100
    for conv_id, formatted_text, turns, loss_text in parsed_rows:
        expected_turns = [row[2:] for row in rows[6 * conv_id : 6 * conv_id + 6]]
        assert [tuple(turn) for turn in turns] == expected_turns
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert [formatted_text.count(control) for control in template.controls] == [
            6,
            6,
            6,
            0,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_tied_turns_and_duplicates(spark):
    rows = [(1, 0, "u", "y"), (1, 0, "u", "x"), (1, 0, "u", "x"), (1, None, None, None)]
    rows += [(None, 1, "u", "2"), (None, -1, "u", "1")]
    assert sorted_rows(
        format_conversations(make_df(spark, SCHEMA, rows), SHORT_TEMPLATE),
        "conv_id",
        "text",
    ) == [
        (None, "<a>u<b>1<c><a>u<b>2<c>"),
        (1, "<a><b><c><a>u<b>x<c><a>u<b>x<c><a>u<b>y<c>"),
    ]


def test_splits_large_conversations_into_bounded_parts_without_data_loss(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(25_000)]
    rows += [(2, 0, "assistant", "again")] * 250 + [
        (3, i, "user", "") for i in range(100)
    ]
    formatted_df = format_conversations(
        make_df(spark, SCHEMA, rows), turns_per_part=100
    )
    part_counts_df = formatted_df.groupBy("conv_id", "is_whole").count()
    assert sorted_rows(part_counts_df) == [(1, False, 250), (2, False, 3), (3, True, 1)]

    def build_expected_row(conv_id: int) -> tuple:
        turns = [row[2:] for row in rows if row[0] == conv_id]
        transcript_bytes = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_bytes = "".join(
            text for role, text in turns if role == "assistant"
        ).encode()
        digests = [
            hashlib.sha256(data).hexdigest() for data in (transcript_bytes, loss_bytes)
        ]
        return conv_id, len(turns), digests[0], len(loss_bytes), digests[1]

    audit_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert sorted_rows(audit_df) == [
        build_expected_row(1),
        build_expected_row(2),
        build_expected_row(3),
    ]


@pytest.mark.parametrize("turn_end", ["><", "<a>", "\n"])
def test_rejects_control_strings_that_allow_injection(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<a>", "<b>", turn_end)


def test_empty_input_returns_no_conversations(spark):
    assert jobs.compute_conversation_digests(make_df(spark, SCHEMA, [])).count() == 0


def test_digest_job_matches_reference_sql(spark, small_folder):
    digests_df = jobs.compute_conversation_digests(
        jobs.read_table(spark, small_folder, "conversations")
    )
    assert_matches_sql(
        digests_df.drop("formatted_chars"),
        small_folder,
        jobs_sql.CONVERSATION_DIGESTS_SQL,
    )
