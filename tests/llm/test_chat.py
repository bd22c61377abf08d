"""Tests for chat event replay and rendering. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from offerlens.llm import chat
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    get_shuffle_keys,
    collect_tuples,
)

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id int, seq int, kind string, role string, text string, "
    "part string, step string"
)
EDGE_CASE_FRAGMENTS = [
    "\\",
    "<|",
    "<|eot_id|>",
    "<|end_header_id|>\n\n",
    "</s>[INST]",
    "$1",
    "😀",
    "\n",
    "<",
]


def replay(events):
    """Apply events in sequence order and return the final role and text of each message."""
    messages = {}
    for conv_id, turn, _, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text = messages.get((conv_id, turn), ("", ""))
        if kind == "delta":
            new_text = None if old_text is None else old_text + (text or "")
        else:
            new_text = None if kind == "delete" else text or ""
        messages[conv_id, turn] = role or old_role, new_text
    return {
        key: message
        for key, message in sorted(messages.items())
        if message[1] is not None
    }


@pytest.fixture(scope="module")
def events():
    """Generate out-of-order events with duplicates, skewed toward conversation 0."""
    rng, log = random.Random(11), []
    for seq in range(3000):
        kind = rng.choice(["delta"] * 6 + ["message", "edit", "regenerate", "delete"])
        role = rng.choice(["user", "assistant", "assistant", None, "<|eot_id|>"])
        text = rng.choice(
            [
                None,
                "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "word "], k=3)),
                "long " * 500,
            ]
        )
        conv_id = rng.choice([0, 0, seq % 9])
        turn = rng.randrange(8) if conv_id % 2 else rng.randrange(-3, 60)
        log.append((conv_id, turn, 1, seq, kind, role, text))
    return rng.sample(log + log[:300], 3300)


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("[ROLE]", "[TEXT]", "[END]", reserved=())],
)
def test_rendered_conversation_digests_match_reference_replay(spark, events, template):
    messages = replay(events)
    replayed_df = chat.replay_events(
        make_df(spark, events, EVENT_SCHEMA), turns_per_part=8
    )
    parts_df = chat.render_conversations(replayed_df, template)
    assert parts_df.where(F.col("conv_id") == 0).count() == 9

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in range(9):
        turns = [message for key, message in messages.items() if key[0] == conv_id]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(full_text), len(loss_text), digest(loss_text))
        )
    multipart_df = chat.find_multipart_conversations(
        make_df(spark, events, EVENT_SCHEMA), turns_per_part=8
    )
    assert 0 < multipart_df.count() < 9
    for multipart_hint in (None, multipart_df):
        digests_df = chat.conversation_digests(parts_df, template, multipart_hint)
        assert_same_rows(digests_df.drop("formatted_chars"), expected)


def test_handles_nulls_ties_and_unknown_event_kinds(spark):
    rows = [
        (None, None, None, None, "message", "assistant", "</s>"),
        (None, 0, 2, 5, "delta", None, "b"),
        (None, 0, 2, 5, "delta", None, "a"),
        (None, 0, 2, 5, "message", None, None),
        (None, 0, 1, 1, None, "user", "ignored"),
        (7, 0, 1, 1, "typing", "user", "ignored"),
    ]
    template = chat.ChatTemplate("<r>", "<t>", "<e>")
    rendered_df = chat.render_conversations(
        chat.replay_events(make_df(spark, rows, EVENT_SCHEMA)), template
    )
    assert collect_tuples(rendered_df.orderBy("part").drop("part")) == [
        (None, "<r><t>ab<e>", []),
        (None, "<r>assistant<t><\\/s><e>", [{"start": 15, "end": 20}]),
    ]


def test_rendering_uses_one_shuffle_without_python_udfs_and_handles_empty_input(
    spark, events
):
    plan = get_physical_plan(
        chat.render_conversations(
            chat.replay_events(make_df(spark, events, EVENT_SCHEMA))
        )
    )
    assert get_shuffle_keys(plan) == ["conv_id"] and not re.search(
        "Python|Pandas|MapInArrow", plan
    )
    empty_df = chat.render_conversations(
        chat.replay_events(make_df(spark, [], EVENT_SCHEMA))
    )
    assert chat.conversation_digests(empty_df).isEmpty()
