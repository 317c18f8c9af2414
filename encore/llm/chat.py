"""Convert a chat service's event log into training transcripts with a loss mask.

An event has `conv_id`, `seq`, `turn`, `kind`, `role` and `text`. Its kind determines how it applies
to the latest message of its turn:

    message      starts a new message with this role and text
    edit         replaces the text
    regenerate   discards the current response and restarts with this text
    delta        appends streamed text
    delete       removes the message

The log is partitioned by conversation. Conversations longer than `turns_per_part` turns are split
into parts to distribute them across tasks and keep each row within memory. Event replay and
rendering share a single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.errors import InputError

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256

# The ChatML template formats a turn as TURN_START, role, newline, text, TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PART_KEYS = ("conv_id", "part")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE = re.compile(r"\\(.)")


def escape(text: Column) -> Column:
    r"""Escape `\` as `\\` and `<|` as `<\|` so that text cannot inject a control token."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: str) -> str:
    """Restore an escaped text or role to its original value."""
    return _ESCAPE.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Parse a rendered transcript into unescaped (role, text) pairs."""
    return (
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(transcript)
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The columns are `conv_id`, `part`, `turn`, `message` (index within the turn), `role` and `text`.

    Events are applied in `seq` order, nulls last; ties are broken by `EVENT_KINDS` order, then by
    role and text. Duplicate events are applied once. A message takes the first non-null role of its
    events, and events that precede the first `message` of their turn form a separate message.
    Deltas may split a character; bytes that remain invalid UTF-8 after concatenation become U+FFFD.

    A null text or role is treated as empty, and a null kind as `message`. An unknown kind fails the
    job. Null turns form a final part with a null `part`, and null conversation ids form a single
    conversation. An empty log produces no messages. Each message is concatenated in a single task,
    however long it is. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise InputError("turns_per_part must be at least 1")
    kind, step = F.col("kind"), F.col("step")
    kind_error = F.raise_error(F.concat(F.lit("unknown kind of chat event: "), kind))
    normalized = events.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        F.when(~kind.isin(*EVENT_KINDS), kind_error)
        .otherwise(F.nvl(kind, F.lit("message")))
        .alias("kind"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), kind)
    running_window = (
        Window.partitionBy(*_PART_KEYS, "turn")
        .orderBy(F.asc_nulls_last("seq"), precedence, "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counters = {"step": F.count("*"), "message": F.count(F.when(kind == "message", 1))}
    deduplicated = normalized.repartition(*_PART_KEYS).distinct()
    numbered = deduplicated.withColumns(
        {name: count.over(running_window) for name, count in counters.items()}
    )
    histories = numbered.groupBy(*_PART_KEYS, "turn", "message").agg(
        F.min_by("role", F.when(F.isnotnull("role"), step)).alias("role"),
        F.max(F.when(kind != "delta", F.struct(step, kind))).alias("restart"),
        F.sort_array(F.collect_list(F.struct(step, "text"))).alias("pieces"),
    )
    current_pieces = F.filter(
        "pieces", lambda piece: piece.step >= F.zeroifnull("restart.step")
    )
    return histories.filter(~F.col("restart.kind").eqNullSafe("delete")).select(
        *_PART_KEYS,
        "turn",
        "message",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(F.array_join(current_pieces.text, "")).alias("text"),
    )


def render_transcripts(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render the output of `replay_events` as `conv_id`, `part`, `transcript` and `loss_spans`.

    A conversation's full transcript is its parts concatenated in order, nulls last. Loss spans are
    half-open code point ranges within the part, one for the escaped text of each `trained_role`
    message.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    turns = messages.withColumns(
        {
            "head": F.concat(F.lit(TURN_START), role, F.lit("\n")),
            "body": escape(F.col("text")),
        }
    )
    running_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "message")
    length = F.length("head") + F.length("body") + len(TURN_END)
    with_offsets = turns.withColumn(
        "end", F.sum(length).over(running_window) - len(TURN_END)
    )
    turn = F.struct("end", F.concat("head", "body", F.lit(TURN_END)).alias("text"))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    loss_span = F.when(F.col("role") == trained_role, span)
    return with_offsets.groupBy(*_PART_KEYS).agg(
        F.array_join(F.sort_array(F.collect_list(turn)).text, "").alias("transcript"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
