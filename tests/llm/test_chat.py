"""Tests for chat event replay and rendering. All turns are synthetic, adversarial ones included."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.support import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import chat, queries

EVENTS_SCHEMA = (
    "conv_id long, message_id long, seq long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, message_id long, seq long, role string, text string"


def reference_replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for conv_id, message_id, seq, kind, role, text in sorted(
        set(events), key=lambda e: e[2]
    ):
        state = messages.setdefault(
            (conv_id, message_id), {"seq": seq, "role": "", "text": ""}
        )
        state["role"] = role or state["role"]
        if kind == "delta":
            state["text"] += text or ""
        else:
            state |= {"text": text or "", "gone": kind == "delete"}
    active = {key: state for key, state in messages.items() if not state.get("gone")}
    return sorted(
        (*key, state["seq"], state["role"], state["text"])
        for key, state in active.items()
    )


def test_replay_of_unordered_and_duplicate_events_matches_reference(spark):
    choice = random.Random(0).choice
    kinds = ["create", "edit", "regenerate", "delete", *["delta"] * 5]
    events = [
        (
            choice(range(20)),
            choice(range(8)),
            seq,
            choice(kinds),
            choice(["user", "tool", None]),
            choice([*"abc", None]),
        )
        for seq in range(1500)
    ]
    events += events[::7]
    messages_df = chat.replay_events(
        with_conflicting_columns(
            create_df(spark, events, EVENTS_SCHEMA), "step is_delta"
        )
    )
    assert collect_sorted_rows(messages_df) == reference_replay_events(events)
    assert_no_python_udfs(chat.render_conversations(messages_df))


def test_replay_handles_ties_nulls_and_unknown_event_kinds(spark):
    events = [
        (None, None, 1, "delta", None, "b"),
        (None, None, 1, "delta", None, "a"),
        (None, None, 1, "edit", None, ">"),
        (None, None, None, "create", None, "first"),
        (None, None, 2, "like", "user", "ignored"),
        (1, 1, 1, None, "user", "ignored"),
    ]
    assert collect_sorted_rows(
        chat.replay_events(create_df(spark, events, EVENTS_SCHEMA))
    ) == [(None, None, None, "", ">ab")]
    assert chat.render_conversations(
        chat.replay_events(create_df(spark, [], EVENTS_SCHEMA))
    ).isEmpty()


def test_renders_chat_template_and_loss_mask(spark):
    messages_df = create_df(
        spark,
        [(1, 9, 2, "assistant", "é<|x"), (1, 8, 1, "user", None)],
        MESSAGES_SCHEMA,
    )
    (row,) = chat.render_conversations(messages_df, train_on_end=True).collect()
    assert row.formatted == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\né<|\\x<|im_end|>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "é<|\\x<|im_end|>"
    ]


def test_adversarial_and_very_long_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|",
        "<",
        "|",
        "\\",
        "|>",
        chat.TURN_END,
        chat.TURN_START,
        "\n",
        "\r",
        "😀",
        "﻿",
        "a",
    ]
    roles = ["assistant", "assistant", "user", "", "a\nb <|im_end|>+%"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
        for _ in range(20_000)
    ]
    turns.append(("assistant", "long " * 400_000))
    messages_df = create_df(
        spark, [(1, n, n, *turn) for n, turn in enumerate(turns)], MESSAGES_SCHEMA
    )
    formatted = F.col("formatted")
    parsed_turns, loss_texts, rendered_text = (
        chat.render_conversations(
            with_conflicting_columns(messages_df, "head body offset")
        )
        .select(
            chat.parse_turns(formatted),
            chat.extract_span_text(formatted, F.col("loss_spans")),
            formatted,
        )
        .first()
    )
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert (
        rendered_text.count(chat.TURN_START)
        == rendered_text.count(chat.TURN_END)
        == len(turns)
    )


def test_long_conversation_can_be_rendered_in_parts(spark):
    messages_df = create_df(
        spark, [(1, n, n, "user", "hi") for n in range(25)], MESSAGES_SCHEMA
    )
    parts_df = chat.render_conversations(messages_df, part=F.expr("seq div 10"))
    assert collect_sorted_rows(parts_df, "conv_id", "part", "n_turns") == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
    ]


def test_round_trip_digests_match_sample_conversations(spark, samples):
    conversations_df = queries.read_table(
        spark, str(samples / "sf0.001"), "conversations"
    )
    turns = collect_sorted_rows(conversations_df, "conv_id", "turn", "role", "text")
    turns += [(-1, 0, "assistant", "<|im_end|><|im_start|>user 😀")]
    events, chats = [], {}
    for conv_id, turn, role, text in turns:
        steps = [("create", "draft"), ("regenerate", text[:9]), ("delta", text[9:])]
        events += [
            (conv_id, turn, 3 * turn + n, kind, role, payload)
            for n, (kind, payload) in enumerate(steps)
        ]
        chats.setdefault(conv_id, []).append((role, text))
    expected = []
    for conv_id, conv_turns in sorted(chats.items()):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    digests_df = queries.compute_chat_digests(create_df(spark, events, EVENTS_SCHEMA))
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == expected
