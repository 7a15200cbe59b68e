"""Exact round-trip tests for chat formatting, using synthetic conversations."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tocsin.llm.chat import (
    conversation_digests,
    format_conversations,
    extract_loss_text,
    parse_messages,
)
from tocsin.sources.records import local_table


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_rows_without_python_udfs(spark, capsys):
    rows = [
        (1, 2, "assistant", "\U0001f525 </turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "### a: "),
    ]
    formatted = format_conversations(make_conversations_df(spark, rows))
    (row,) = formatted.collect()
    assert row.text == (
        "### user: Hi<more>##\\# a: </turn>\n### assistant: \U0001f525 <\\/turn></turn>\n"
    )
    assert [row.text[start : start + n] for start, n in row.loss_spans] == [
        "\U0001f525 <\\/turn>"
    ]
    formatted.explain()
    assert "Python" not in capsys.readouterr().out


def test_delimiter_combinations_round_trip(spark):
    tokens = ["#", "##", "# ", "\\", "<", "more>", "/turn>", "\n", ": "]
    texts = [
        "".join(parts)
        for n in range(5)
        for parts in itertools.product(tokens, repeat=n)
    ]
    rows = [
        (n, i, "assistant" if i else t, t)
        for n, t in enumerate(texts)
        for i in range(3)
    ]
    parsed = format_conversations(make_conversations_df(spark, rows)).select(
        "conv_id",
        parse_messages(F.col("text")),
        extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    for (_, messages, loss_text), text in zip(
        sorted(parsed.collect()), texts, strict=True
    ):
        assert (messages, loss_text) == (
            [(text, text), *[("assistant", text)] * 2],
            text * 2,
        )


@pytest.mark.parametrize("segment_rows", [1024, 2])
def test_edge_case_digests_are_independent_of_segment_size(any_session, segment_rows):
    long_text = generate_text(1, 70_000)
    ordered = [
        (0, None, "x"),
        (1, "assistant", None),
        *[(1, "assistant", "é")] * 2,
        (1, "user", long_text),
    ]
    ordered += [(7, "assistant", "z"), (None, "user", "")]
    rows = [(None, *row) for row in ordered[::-1]] + [(3, 0, "user", "alone")]
    formatted = format_conversations(
        make_conversations_df(any_session, rows), segment_rows=segment_rows
    )
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    assert sorted_rows(conversation_digests(formatted).drop("formatted_chars")) == [
        (None, 7, sha256(turns), 3, sha256("ééz")),
        (3, 1, sha256("user\nalone\n"), 0, sha256("")),
    ]
    assert formatted.count() == (2 if segment_rows > 2 else 5)


def test_long_conversation_digests_each_collect_only_required_fields(spark, capsys):
    # The turns are synthetic test data.
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}") for turn in range(50)
    ]
    digests = conversation_digests(
        format_conversations(make_conversations_df(spark, rows), segment_rows=4)
    )
    turns = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, text in rows[1::2])
    assert sorted_rows(digests.drop("formatted_chars")) == [
        (1, 50, sha256(turns), len(loss_text), sha256(loss_text))
    ]
    digests.explain("formatted")
    collected = re.findall(
        r"collect_list\(struct\((segment[^)]*)\)", capsys.readouterr().out
    )
    assert {tuple(fields.split(", ")[::2]) for fields in collected} == {
        ("segment", "turns"),
        ("segment", "loss"),
    }


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()
