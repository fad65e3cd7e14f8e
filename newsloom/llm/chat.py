"""Chat conversations as training text, with the parts to learn from marked.

A template states the marks around a turn, which roles may follow each other and which are learned. All
work is done by column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written and which orders of roles are valid.

    ``start`` and ``end`` begin with ``<|``, which escaping keeps out of the texts between them.
    ``follows`` has, for each state (a role, or ``""`` before the first turn), the roles that may come next.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escape(text: Column) -> Column:
    """``text`` without ``<|``: each run of backslashes between ``<`` and ``|`` grows by one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on a line of its own, so line ends in it are escaped as well."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _first_wrong_turn(turns: Column, template: ChatTemplate) -> Column:
    """Runs the roles through the template's state machine; the number of the first turn that may not
    follow the one before it (from 0), null if all may."""
    moves = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])
    begin = F.struct(F.lit("").alias("state"), F.lit(0).alias("turn"), F.lit(None).cast("int").alias("wrong"))

    def move(at: Column, turn: Column) -> Column:
        allowed = F.array_contains(moves, F.concat(at["state"], F.lit("\n"), turn["role"]))
        return F.struct(
            turn["role"].alias("state"),
            (at["turn"] + 1).alias("turn"),
            F.coalesce(at["wrong"], F.when(~allowed, at["turn"])).alias("wrong"),
        )

    return F.aggregate(turns, begin, move, lambda at: at["wrong"])


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole text. ``segments`` has the same text in pieces, each with ``learned``: true
    for the texts of learned roles, false for marks and other texts. ``wrong_turn`` is the number (from 0)
    of the first turn out of order, null for a valid conversation; invalid ones are formatted as well, so
    a caller can decide what to do with them. Null roles and texts count as empty. Turns with equal or
    null numbers come in order of role and text, nulls first; repeated turns stay. Other columns are not
    read. A conversation is one row, as it is one training sample.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    grouped = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(value: Column, learned: Column) -> Column:
            return F.struct(value.alias("text"), learned.alias("learned"))

        head = F.concat(F.lit(template.start), _escape_role(turn["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    cut = grouped.select(
        "conv_id",
        _first_wrong_turn(F.col("turns"), template).alias("wrong_turn"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )
    return cut.select("*", F.array_join(F.col("segments.text"), "").alias("formatted"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        rest = F.length(turn) - F.length(role) - 1 - len(template.end)
        text = F.substring(turn, F.length(role) + 2, rest)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(template.start))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), read)


def learned_text(segments: Column) -> Column:
    """What a model learns from a conversation: the original texts under the loss mask, joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation, read the output back and sum it up in counts and SHA-256 digests.

    ``turns_sha256`` covers role, line end, text and line end of every turn, ``loss_sha256`` the learned
    text; equal digests show that nothing was lost or added on the way.
    """
    formatted = format_conversations(turns, template)
    read = formatted.select(
        "conv_id", "wrong_turn", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("loss"),
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        "wrong_turn",
    )
