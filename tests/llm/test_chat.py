"""Tests for chat event replay and conversation formatting, using synthetic event logs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from filmstrata.llm.chat import (
    replay_events,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.support import assert_rows, physical_plan

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def test_formats_conversation_with_expected_text_and_loss_spans(frame):
    log = [
        (1, 1, 0, 7, "delta", None, "lo ###"),
        (1, 0, 0, 1, "message", "user", "Hu"),
        (1, 1, 0, 3, "message", "assistant", "Wha"),
        (1, 0, 0, 2, "edit", None, "Hi 😀"),
        (1, 1, 0, 4, "delta", None, "t?"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hel"),
        (1, 1, 0, 6, "delta", None, "Hel"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 1, 0, 10, "typing", None, "ignored"),
    ]
    formatted = format_conversations(frame(EVENTS_SCHEMA, log))
    text = "### user:\nHi 😀</turn>\n### assistant:\nHello \\h</turn>\n"
    assert [tuple(row) for row in formatted.collect()] == [(1, 0, text, [(37, 8)])]


def test_plan_has_one_shuffle_and_no_python_udfs(frame):
    plan = physical_plan(
        format_conversations(frame(EVENTS_SCHEMA, [(1, 0, 0, 0, "edit", "user", "a")]))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_out_of_order_and_duplicate_events_match_sequential_replay(frame):
    rng, log, texts = random.Random(0), [], {}
    for seq in range(600):
        key = rng.randrange(4), rng.randrange(12), 0
        kind = rng.choice(["message", "edit", "regenerate", "delete", *["delta"] * 6])
        log.append((*key, seq, kind, "user", f"{seq};"))
        if kind != "delta":
            texts[key] = None if kind == "delete" else f"{seq};"
        elif texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + f"{seq};"
    messages = replay_events(frame(EVENTS_SCHEMA, rng.sample(log * 2, 1200))).drop(
        "part", "role"
    )
    assert_rows(
        messages, [(*key, text) for key, text in texts.items() if text is not None]
    )


def test_escapes_turn_delimiters_in_text_and_role(frame):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "### ",
        "</turn>",
        "</turn",
        "\n",
        ":",
        "b",
        "h",
        "e",
        "n",
        "😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(250)]
    log = [(1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)]
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    result = format_conversations(frame(EVENTS_SCHEMA, log))
    parsed, loss_text = result.select(
        parse_turns(formatted), extract_loss_text(formatted, spans)
    ).first()
    assert parsed == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_splits_long_conversation_without_losing_turns(frame):
    log = [(1, turn, 0, turn, "message", "user", str(turn)) for turn in range(1000)]
    parts = format_conversations(frame(EVENTS_SCHEMA, log), turns_per_part=100).orderBy(
        "part"
    )
    texts = [
        row[0]
        for row in parts.select(parse_turns(F.col("formatted"))["text"]).collect()
    ]
    assert texts == [
        [str(turn) for turn in range(i, i + 100)] for i in range(0, 1000, 100)
    ]


def test_handles_nulls_ties_long_texts_and_conflicting_columns(frame):
    long_text = "word " * 300_000
    log = [
        (None, None, None, None, "message", None, None),
        (None,) * 7,
        (2, 0, 0, 1, "delta", None, "b"),
        (2, 0, 0, 1, "delta", None, "a"),
        (2, 0, 0, 1, "message", "assistant", long_text),
    ]
    events = frame(
        f"{EVENTS_SCHEMA}, part int, event int", [(*event, 5, 5) for event in log]
    )
    assert {row.conv_id: row[1:] for row in format_conversations(events).collect()} == {
        None: (None, "### :\n</turn>\n", []),
        2: (0, f"### assistant:\n{long_text}ab</turn>\n", [(15, len(long_text) + 2)]),
    }
    assert format_conversations(events.limit(0)).isEmpty()
