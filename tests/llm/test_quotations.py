"""Tests for quotation parsing and message threading. All messages and names are synthetic."""

import re

import pytest

from quizcrate.llm.quotations import parse_quotations, thread_messages
from quizcrate.runtime import create_literal_table
from tests.helpers import plan_of
from tests.llm.corpora import generate_text, with_clashing_columns

SCHEMA = "message_id string, sent int, author string, text string"
QUESTION = "Hello all. Which glue holds best on wet slate?\nThanks."
MESSAGES = [
    ("ask", 1, "ann", QUESTION),
    (
        "top",
        2,
        "bo",
        "Use epoxy.\n\nOn Monday, Ann wrote:\n> HELLO all. Which glue\n> holds best on wet slate? Thanks",
    ),
    ("trimmed", 3, "cy", "> Which glue holds best on wet slate?\r\n\r\nDry it first."),
    (
        "nested",
        4,
        "ann",
        "> > Which glue holds best on wet slate?\n> Use epoxy.\nIt worked.",
    ),
    ("gap", 5, "di", ">> Use epoxy.\n> A message that was lost.\nAgreed."),
    ("early", 0, "ed", "> Dry it first.\nQuoted before it was said."),
    ("again", 6, "flo", QUESTION),
    ("late", 7, "gus", "> Which glue holds best on wet slate?\nSee above."),
    ("twin-a", 8, "hal", "Same words."),
    ("twin-b", 8, "hal", "Same words."),
    ("tie", 9, "ivy", "> Same words.\nWhich one?"),
    ("tie", 9, "ivy", "> Same words.\nWhich one?"),
    ("null", None, None, None),
    ("marks", 9, "jo", ">\n> >\n> ..."),
    (None, 9, "kim", "No id."),
    ("long", 10, "lu", generate_text(20_000, 1).replace(". ", ".\n")),
    ("long-reply", 11, "mo", "> " + generate_text(20_000, 1) + "\nToo long."),
    *[
        (f"chain-{step}", 20 + step, "ned", f"> step {step - 1}\nstep {step}")
        for step in range(7)
    ],
]


@pytest.fixture(scope="module")
def threaded(spark):
    rows = thread_messages(
        with_clashing_columns(create_literal_table(spark, MESSAGES, SCHEMA))
    ).collect()
    assert len(rows) == len({row.message_id for row in rows}) == len(MESSAGES) - 2
    return {row.message_id: row for row in rows}


def test_parses_quote_depth_without_python_udfs(spark):
    text = "Top\nmore\n\nBo writes:\n\n> one\n> two\n>\n> three\n > > deep\nLast > not a mark"
    parsed_df = parse_quotations(create_literal_table(spark, [(text,)], "text string"))
    assert not re.search("Python|Arrow", plan_of(parsed_df))
    row = parsed_df.first()
    assert row.own_text == "Top\nmore\n\nLast > not a mark"
    assert row.passages == [
        (0, "Top more"),
        (1, "one two"),
        (1, "three"),
        (2, "deep"),
        (0, "Last > not a mark"),
    ]


def test_conversation_is_in_reply_order_with_quotations_stripped(threaded):
    assert sorted(
        row[1:] for row in threaded.values() if row.conversation_id == "ask"
    ) == [
        (0, "ask", None, 0, "ann", QUESTION),
        (1, "top", "ask", 1, "bo", "Use epoxy."),
        (2, "trimmed", "ask", 1, "cy", "Dry it first."),
        (3, "nested", "top", 2, "ann", "It worked."),
        (4, "gap", "top", 2, "di", "Agreed."),
    ]


def test_quotation_resolves_to_latest_preceding_original(threaded):
    assert [
        threaded[message_id].parent_id for message_id in ("early", "late", "tie")
    ] == [None, "again", "twin-b"]


def test_handles_long_reply_chains_and_edge_cases(threaded):
    assert threaded["chain-6"][:5] == ("chain-0", 6, "chain-6", "chain-5", 6)
    assert (threaded["long-reply"].parent_id, threaded["long-reply"].text) == (
        "long",
        "Too long.",
    )
    assert threaded["null"] == ("null", 0, "null", None, 0, None, "")
    assert threaded["marks"] == ("marks", 0, "marks", None, 0, "jo", "")


def test_handles_empty_input(spark):
    assert thread_messages(create_literal_table(spark, [], SCHEMA)).collect() == []
