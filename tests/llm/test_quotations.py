"""Tests for quote-based reply threading. All messages are synthetic."""

import random

from pyspark.sql.functions import inline, lit

from seedline.llm import jobs
from seedline.llm.quotations import build_chats, link_replies
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, stored

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_replies_to_quoted_messages(spark):
    texts = [
        "Shall we meet on Monday? Bring the maps.",
        "Who has my pen?",
        "On Friday, Kim wrote:\r\n> shall we meet\r\n> on MONDAY?\r\n\r\nMonday suits me.",
        "I do.\n\n> Who has my pen?",
        "> > Shall we meet on Monday? Bring the maps.\n> Monday suits me.\nMe too.",
        "> Bring the maps.\nWhich ones?\n> Shall we meet on Monday?\nYes.",
        ">> Who has my pen?\n> A lost message.\nAsk again.",
        "> Said only later.\nOdd.",
        "Said only later.\n```\n>>> 1 + 1\n```\n",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 5, "user", "> Who has my pen?\nElsewhere."))
    expected = [
        (1, 0, 0, None, 0, 0, 0, texts[0]),
        (1, 1, 2, 0, 0, 1, 1, "Monday suits me."),
        (1, 2, 5, 0, 0, 1, 1, "Which ones?\nYes."),
        (1, 3, 4, 2, 0, 2, 2, "Me too."),
        (1, 4, 1, None, 1, 0, 0, texts[1]),
        (1, 5, 3, 1, 1, 1, 1, "I do."),
        (1, 6, 6, 1, 1, 1, 2, "Ask again."),
        (1, 7, 7, None, 7, 0, 1, texts[7]),
        (1, 8, 8, None, 8, 0, 0, texts[8]),
        (2, 0, 5, None, 5, 0, 1, rows[-1][-1]),
    ]
    columns = "conv_id position turn reply_to thread depth quote_level text"
    assert_rows(link_replies(make_df(spark, MESSAGES_SCHEMA, rows)), columns, expected)


def test_preserves_unmatched_quotes(spark):
    texts = [
        "Try this:\n>>> print(1)\n1",
        "Read it.",
        f"{'Far ' * 100}wrote:\n> Read it.\n>> A line from a book.\nI did.",
    ]
    linked = link_replies(
        make_df(
            spark, MESSAGES_SCHEMA, [(1, n, "user", t) for n, t in enumerate(texts)]
        )
    )
    expected = [
        (0, texts[0], []),
        (1, texts[1], []),
        (2, "I did.", [">> A line from a book."]),
    ]
    assert_rows(linked, "turn text unmatched_quotes", expected)


def test_links_for_frequent_sentences_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    sentences = [f"Sentence {i}." for i in range(6)]
    rows, authored_by_turn, expected = [], [], []
    for turn in range(120):
        authored, quoted = (rng.sample(sentences, rng.randint(0, 3)) for _ in range(2))
        rows.append(
            (1, turn, "user", "\n".join([*(f"> {line}" for line in quoted), *authored]))
        )
        source_turns = [
            [n for n in range(turn) if line in authored_by_turn[n]] for line in quoted
        ]
        candidates = [
            (len(authored_by_turn[turns[-1]] & set(quoted)), turns[-1])
            for turns in source_turns
            if turns
        ]
        expected.append((turn, max(candidates)[1] if candidates else None))
        authored_by_turn.append(set(authored))
    assert_rows(
        link_replies(make_df(spark, MESSAGES_SCHEMA, rows)), "turn reply_to", expected
    )


def test_job_leaves_conversations_without_quotes_unchanged(spark, data_dir):
    chats = jobs.reply_ordered_chats(spark, data_dir).select(
        "conv_id", inline("messages")
    )
    expected = stored(data_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(chats, "conv_id position role text", expected)


def test_splits_long_chain_of_nested_quotes_into_parts(spark):
    bodies, rows, text = [generate_text(turn, 12) for turn in range(50)], [], ""
    for turn, body in enumerate(bodies):
        text = "\n".join([body, *(f"> {line}" for line in text.splitlines())])
        rows.append((1, turn, "user", text))
    chats = (
        build_chats(link_replies(make_df(spark, MESSAGES_SCHEMA, rows[::-1])), 20)
        .orderBy("part")
        .collect()
    )
    assert [len(chat.messages) for chat in chats] == [20, 20, 10]
    actual = [(m.depth, m.quote_level, m.text) for chat in chats for m in chat.messages]
    assert actual == [(turn, turn, body) for turn, body in enumerate(bodies)]


def test_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 10) for seed in range(5000))
    rows = [
        (None, 0, None, long_text),
        (None, None, "user", "> " + long_text.replace("\n", "\n> ")),
    ]
    rows += [(1, 0, "user", None), (1, 1, "user", "Twice."), (1, 1, "user", "Twice.")]
    messages = make_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {c: lit(c) for c in ("node", "position")}
    )
    expected = [
        (None, 0, 0, None, long_text),
        (None, 1, None, 0, ""),
        (1, 0, 0, None, ""),
    ]
    expected += [(1, 1, 1, None, "Twice."), (1, 2, 1, None, "Twice.")]
    assert_rows(link_replies(messages), "conv_id position turn reply_to text", expected)


def test_empty_input(spark):
    assert (
        build_chats(link_replies(make_df(spark, MESSAGES_SCHEMA, []))).collect() == []
    )
