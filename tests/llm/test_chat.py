"""Tests for merging chat log events and rendering conversations. All messages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radiocov.llm.chat import ChatTemplate, format_chats, unescape
from tests.llm.corpus import LONG_TEXT

_LOG_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
_ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(["#", "###", "</turn>", "<", "\\", ":", " ", "\n", "é", "]"])
)
_MESSAGES = st.lists(
    st.tuples(
        st.just("assistant") | _ADVERSARIAL_FRAGMENTS.map("".join),
        _ADVERSARIAL_FRAGMENTS.map("".join),
    )
)


def _collect_conversations(log_df, **options) -> dict:
    conversations = {}
    for part in format_chats(log_df, **options).orderBy("part").collect():
        conversations.setdefault(part.conv_id, []).extend(
            ChatTemplate().parse(part.text)
        )
    return conversations


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("<<", "::", "]]")])
@settings(deadline=None)
@given(messages=_MESSAGES)
def test_escaping_prevents_turn_injection(template, messages):
    text, spans = template.render(messages)
    assert list(template.parse(text)) == messages
    assert text.count(template.opening) == text.count(template.closing) == len(messages)
    assistant_messages = [message for role, message in messages if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_messages


def test_merges_out_of_order_events_into_final_messages(spark):
    events = [
        (1, 1, 0, "message", "user", "What 😀 is too and two?", None, None),
        (1, 2, 1, "delta", "assistant", "Fi", None, None),
        (1, 3, 1, "delta", None, "ve", None, None),
        (1, 4, 2, "message", "user", "Wrong!", None, None),
        (1, 5, 2, "delete", None, None, None, None),
        (1, 6, 0, "edit", None, "two", 10, 13),
        (1, 7, 1, "regenerate", None, None, None, None),
        (1, 8, 1, "delta", None, "Fo", None, None),
        (1, 8, 1, "delta", None, "Fo", None, None),
        (1, 9, 1, "delta", None, "ur", None, None),
        (1, 10, 1, "rating", None, "good", None, None),
        (2, 1, 0, "message", "user", "Withdrawn", None, None),
        (2, 2, 0, "delete", None, None, None, None),
    ]
    random.Random(0).shuffle(events)
    (part,) = format_chats(
        spark.createDataFrame(events, f"{_LOG_SCHEMA}, start int, end int")
    ).collect()
    assert (
        part.text
        == "### user: What 😀 is two and two?</turn>\n### assistant: Four</turn>\n"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == ["Four"]
    assert (part.conv_id, part.n_turns) == (1, 2)


def test_splits_long_conversation_into_parts(spark):
    log_df = spark.range(5000).selectExpr(
        "1 AS conv_id",
        "id AS seq",
        "id AS turn",
        "NULL AS kind",
        "'user' AS role",
        "id AS text",
    )
    assert format_chats(log_df, turns_per_part=100).count() == 50
    assert _collect_conversations(log_df, turns_per_part=100) == {
        1: [("user", str(n)) for n in range(5000)]
    }


def test_handles_edge_case_rows(spark):
    events = [
        (None, None, None, None, None, None),
        (1, 1, None, "message", "user", "last"),
        (1, None, 0, "delta", None, "c"),
        (1, 2, 0, "delta", "user", "b"),
        (1, 2, 0, "delta", "user", "a"),
        (1, 3, 1, "message", "assistant", ""),
        (2, 1, 0, "message", "user", "replaced"),
        (2, 2, 0, "edit", None, LONG_TEXT),
    ]
    log_df = spark.createDataFrame(events, _LOG_SCHEMA).selectExpr(
        "*", "'mine' AS part", "0 AS n_turns"
    )
    assert _collect_conversations(log_df) == {
        None: [("", "")],
        1: [("user", "abc"), ("assistant", ""), ("user", "last")],
        2: [("user", LONG_TEXT)],
    }


def test_handles_empty_input(spark):
    assert format_chats(spark.createDataFrame([], _LOG_SCHEMA)).collect() == []
