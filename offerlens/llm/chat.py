"""Reconstruct conversations from a chat event log and render them for training.

Uses only built-in DataFrame functions. The log has these columns:

- ``conv_id``; ``turn``, the message's position in the conversation; ``message_id``, which identifies
  a message within a turn; and ``seq``, the event sequence number.
- ``kind``: a ``message`` or an ``edit`` sets the text, a ``regenerate`` discards it and starts a
  new response, a ``delta`` appends to it, and a ``delete`` removes it until it is set again.
- ``role``, for which the latest non-null value is used, and ``text``.

The log is shuffled once, by conversation and part (a fixed range of turns). This mitigates skew: a
conversation with a third of all events is replayed and rendered by many tasks, and its parts can be
concatenated in order.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.skew import join_dimension

TURNS_PER_PART = 256
_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]
_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each delimiter and ``reserved`` string. This prevents delimiter injection and is reversible.
    """

    before_role: str = "<|start_header_id|>"
    before_text: str = "<|end_header_id|>\n\n"
    after_text: str = "<|eot_id|>"
    # Control strings from other common templates, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls)
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final ``role`` and ``text`` per ``conv_id``, ``part``, ``turn`` and ``message_id``.

    Duplicate events are applied once, and events with an unknown or null kind are ignored. Ties on
    ``seq`` are broken by kind (deltas last), then text and role; a null ``seq`` sorts first. A null
    text or role becomes an empty string. Null ids and turns are valid grouping keys, and a null
    turn sorts last. Other columns are ignored.
    """
    part = _part_index(turns_per_part)
    is_reset = F.col("kind").isin(*_RESET_EVENT_TYPES)
    sort_key = F.struct("seq", (~is_reset).alias("is_delta"), "kind", "text", "role")
    message_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(sort_key)
    full_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_events = (
        events.select(
            "conv_id",
            part.alias("part"),
            *_MESSAGE_KEYS[2:],
            "seq",
            "kind",
            "role",
            "text",
        )
        .where(is_reset | (F.col("kind") == "delta"))
        .repartition(*_PART_KEYS)
        .withColumns(
            {
                "step": F.row_number().over(message_window),
                "rank": F.rank().over(message_window),
            }
        )
        .withColumn(
            "last_reset",
            F.zeroifnull(F.max(F.when(is_reset, F.col("rank"))).over(full_window)),
        )
        .withColumn("final_role", F.last("role", ignorenulls=True).over(full_window))
    )
    row_number = F.col("step")
    active_events = ranked_events.where(
        (row_number == F.col("rank")) & (row_number >= F.col("last_reset"))
    )
    fragments = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    messages = active_events.groupBy(*_MESSAGE_KEYS).agg(
        F.array_join(F.collect_set("final_role"), "").alias("role"),
        F.array_join(fragments, "").alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("is_deleted"),
    )
    return messages.where(~F.col("is_deleted")).drop("is_deleted")


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render replayed messages as ``formatted`` text and a loss mask per ``conv_id`` and ``part``.

    ``loss_spans`` holds the start and end offsets, in code points, of each ``trained_role`` text.
    """
    header = F.concat(
        F.lit(template.before_role),
        template.escape(F.col("role")),
        F.lit(template.before_text),
    )
    turn = F.struct(
        "turn",
        "message_id",
        header.alias("header"),
        template.escape(F.col("text")).alias("body"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    running_window = Window.partitionBy(*_PART_KEYS).orderBy(
        "own.turn", "own.message_id"
    )
    turn_length = (
        F.length("own.header") + F.length("own.body") + len(template.after_text)
    )
    turns_with_offsets = messages.select(*_PART_KEYS, turn.alias("own")).withColumn(
        "end", F.sum(turn_length).over(running_window) - len(template.after_text)
    )
    text = F.concat("own.header", "own.body", F.lit(template.after_text))
    span = F.struct((F.col("end") - F.length("own.body")).alias("start"), "end")
    texts = F.sort_array(F.collect_list(F.struct("end", text.alias("text"))))["text"]
    return turns_with_offsets.groupBy(*_PART_KEYS).agg(
        F.array_join(texts, "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("own.is_trained"), span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        content = F.substr(turn, F.lit(len(template.before_role) + 1))
        escaped_fields = (
            F.substring_index(content, template.before_text, side) for side in (1, -1)
        )
        role, text = map(template.unescape, escaped_fields)
        return F.struct(role.alias("role"), text.alias("text"))

    turns = F.split(formatted, re.escape(template.after_text))
    return F.transform(F.array_remove(turns, ""), parse_turn)


def masked_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the text selected by the loss mask."""

    def extract_span(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return template.unescape(
            F.substr(formatted, start.cast("int"), length.cast("int"))
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def conversation_digests(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    multipart_df: DataFrame | None = None,
) -> DataFrame:
    """Parse rendered parts and compute each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the masked text. Digests cannot be partially aggregated, so unlike
    replay and rendering, this audit collects a conversation's text into one row. Pass the output of
    :func:`find_multipart_conversations` as ``multipart_df`` to collect only those conversations.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parsed_parts = parts.select(
        *_PART_KEYS,
        parse_turns(formatted, template).alias("turns"),
        masked_text(formatted, F.col("loss_spans"), template).alias("loss"),
        F.length(formatted).alias("n_chars"),
    ).withColumn("lines", F.array_join(lines, ""))
    is_single_part = F.lit(False)
    if multipart_df is not None:
        parsed_parts = join_dimension(parsed_parts, multipart_df, ["conv_id"])
        is_single_part = F.col("conv_id").isNotNull() & F.col("n_parts").isNull()

    def compute_digest(column: str) -> Column:
        fragments = F.sort_array(
            F.collect_list(F.when(~is_single_part, F.struct("part", column)))
        )[column]
        single_part_digests = F.collect_list(
            F.when(is_single_part, F.sha2(column, 256))
        )
        return F.coalesce(
            F.get(single_part_digests, 0), F.sha2(F.array_join(fragments, ""), 256)
        )

    return parsed_parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def find_multipart_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``n_parts`` for conversations whose turns span multiple parts."""
    n_parts = F.count_distinct(_part_index(turns_per_part)).alias("n_parts")
    return turns.groupBy("conv_id").agg(n_parts).where(F.col("n_parts") > 1)


def _part_index(turns_per_part: int) -> Column:
    return F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_LAST_PART))
