"""Tests for chat reconstruction and formatting, using synthetic conversations."""

from __future__ import annotations

import random

import pytest

from starledger.llm.chat import (
    EVENT_KINDS,
    format_chats,
    parse_chats,
    reconstruct,
    turns_to_events,
)
from starledger.operators.frames import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import get_final_plan, collect_sorted

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_messages(events):
    texts, last_seq, regenerations = {}, {}, []
    for conv_id, seq, turn, kind, _, text in sorted(set(events)):
        prefix = texts.get((conv_id, turn), "") if kind == "delta" else ""
        texts[conv_id, turn], last_seq[conv_id, turn] = prefix + text, seq
        regenerations += [(conv_id, turn, seq)] * (kind == "regenerate")
    return sorted(
        (conv_id, turn, text)
        for (conv_id, turn), text in texts.items()
        if not any(
            c == conv_id and t < turn and s > last_seq[c, turn]
            for c, t, s in regenerations
        )
    )


def test_format_chats_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", "Go "),
        (1, 3, 1, "delta", None, "away"),
        (1, 4, 2, "message", "user", "Rude!"),
        (1, 5, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "😀"),
        (1, 6, 1, "delta", None, "Hi "),
        (1, 6, 1, "delta", None, "Hi "),
        (1, 8, 0, "edit", None, "Hello"),
        (1, 9, 1, "rating", None, "good"),
        (None, 1, 0, "message", "user", "lost"),
        (2, None, None, None, None, None),
    ]
    chats_df = format_chats(
        with_clashing_columns(create_local_table(spark, events, EVENT_SCHEMA))
    )
    expected_chat = (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    empty_chat = "<|im_start|>\n<|im_end|>\n"
    assert collect_sorted(chats_df) == [
        (1, 0, expected_chat, [(55, 4)]),
        (2, 2**53 - 1, empty_chat, []),
    ]
    assert "Python" not in get_final_plan(chats_df)


@pytest.mark.parametrize("turns_per_part, events_per_run", [(1024, 50_000), (4, 25)])
def test_chunked_reconstruction_matches_sequential_replay(
    spark, turns_per_part, events_per_run
):
    rng = random.Random(8)
    kinds = rng.choices(EVENT_KINDS, weights=(2, 30, 2, 1), k=1500)
    events = [
        (
            rng.choice([0, seq % 40]),
            seq - 700,
            rng.randrange(12),
            kind,
            "user",
            f"{seq},",
        )
        for seq, kind in enumerate(kinds)
    ]
    events_df = create_local_table(spark, rng.sample(events * 2, 3000), EVENT_SCHEMA)
    messages_df = reconstruct(events_df, turns_per_part, events_per_run)
    assert collect_sorted(messages_df, "conv_id", "turn", "text") == reference_messages(
        events
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    texts = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|a<\\\\|", "|>\\", "a<"]
    texts += ["", "\r\n", "é" * 300_000]
    turns = [("assistant", text) for text in texts] + [("a\n<|im_end|> +%", "$1")]
    turns_df = create_local_table(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts = sorted(
        parse_chats(format_chats(turns_to_events(turns_df), turns_per_part=3)).collect()
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.loss_texts] == texts
    assert [part.formatted.count("<|") for part in parts] == [6, 6, 4]


def test_turns_to_events_preserves_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
    ]
    messages_df = reconstruct(
        turns_to_events(create_local_table(spark, rows, TURN_SCHEMA))
    )
    expected = [(0, "user", "b"), (1, "user", "b"), (2, "", ""), (3, "user", "z")]
    assert collect_sorted(messages_df, "turn", "role", "text") == expected


def test_empty_input(spark):
    assert (
        collect_sorted(format_chats(create_local_table(spark, [], EVENT_SCHEMA))) == []
    )
