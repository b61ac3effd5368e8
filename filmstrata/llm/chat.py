"""Reconstruct conversations from a chat service's event log and render them as training text.

The log has one row per event, with the columns ``conv_id``, ``turn``, ``message_id``, ``seq``,
``kind``, ``role`` and ``text``. The first three identify a message; ``seq`` orders the events.

==============  =====================================================================
``message``     creates a message with its role and initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text for a new attempt, which further deltas may continue
``delete``      removes the message, unless it is later recreated, edited or regenerated
==============  =====================================================================

This module uses only built-in column functions, so no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")

# Chat template: "### role:", a newline, the text, "</turn>" and a newline.
OPENING, AFTER_ROLE, CLOSING = "### ", ":\n", "</turn>\n"

# Control strings and their escape sequences. The escape character must come first.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))

_PART_KEY_COLUMNS = ["conv_id", "part"]


def format_conversations(
    events: DataFrame, turns_per_part: int = 256, trained_role: str = "assistant"
) -> DataFrame:
    """Convert an event log to training text.

    Runs :func:`replay_events`, then :func:`render_conversations`, with a single shuffle in total.
    """
    return render_conversations(replay_events(events, turns_per_part), trained_role)


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    The log is partitioned by conversation and part. Each part covers ``turns_per_part`` turn
    numbers, so a very long conversation is spread across tasks without being truncated.

    Events are deduplicated, and events of unknown kind are ignored. Ties on ``seq`` are broken by
    applying deltas last, then by kind and text; a null ``seq`` sorts first. A null text or role
    becomes an empty string. Null is a valid conversation, turn or message id, and rows with a null
    turn get a null part. Other columns are ignored.
    """
    kind = F.col("kind")
    event = F.struct("seq", (kind == "delta").alias("appends"), "kind", "text", "role")
    histories = (
        events.filter(kind.isin(*_RESET_EVENT_TYPES, "delta"))
        .select("conv_id", "turn", "message_id", event.alias("event"))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .repartition(*_PART_KEY_COLUMNS)
        .groupBy(*_PART_KEY_COLUMNS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("history"))
    )
    # Accumulate only the index of the last reset event, so long streamed text is copied once.
    history = F.col("history")
    last_reset_index = F.aggregate(
        F.transform(history, lambda x, i: F.when(~x["appends"], i + 1)),
        F.lit(1),
        lambda acc, reset_index: F.coalesce(reset_index, acc),
    )
    live_events = F.col("live")
    role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
    return (
        histories.withColumn(
            "live", F.slice(history, last_reset_index, F.size(history))
        )
        .filter(live_events[0]["kind"] != "delete")
        .select(
            *_PART_KEY_COLUMNS,
            "turn",
            "message_id",
            F.coalesce(role, F.lit("")).alias("role"),
            F.array_join(live_events["text"], "").alias("text"),
        )
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its ``formatted`` text and ``loss_spans``.

    Messages are ordered by turn and message id, nulls last. Control strings in a role or text are
    escaped, so a message cannot end its turn early or inject another. Each loss span gives the
    zero-based ``start`` and the ``length``, in code points, of one escaped ``trained_role`` text.
    """
    message_window = Window.partitionBy(*_PART_KEY_COLUMNS).orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("message_id"), "role", "text"
    )
    running_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role = _escape(F.col("role"), _ROLE_ESCAPES)
    rendered_turn = F.concat(
        F.lit(OPENING), role, F.lit(AFTER_ROLE), "body", F.lit(CLOSING)
    )
    start = F.col("end") - len(CLOSING) - F.length("body")
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    turn = F.struct(
        "end", "piece", F.when(F.col("role") == trained_role, span).alias("span")
    )
    return (
        messages.select(*_PART_KEY_COLUMNS, "turn", "message_id", "role", "text")
        .fillna("", ["role", "text"])
        .withColumn("body", _escape(F.col("text"), _TEXT_ESCAPES))
        .withColumn("piece", rendered_turn)
        .withColumn("end", F.sum(F.length("piece")).over(running_window))
        .groupBy(*_PART_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            *_PART_KEY_COLUMNS,
            F.array_join("turns.piece", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        colon_pos = F.instr(turn, AFTER_ROLE)
        role = F.substr(turn, F.lit(len(OPENING) + 1), colon_pos - len(OPENING) - 1)
        text = F.substr(turn, colon_pos + len(AFTER_ROLE))
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSING), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substr(formatted, span["start"] + 1, span["length"]), _TEXT_ESCAPES
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
