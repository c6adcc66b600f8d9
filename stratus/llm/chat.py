"""Chat formatting: turns become text segments that say which text a model learns.

Everything here is a DataFrame expression.  A :class:`ChatTemplate` declares how
a turn is marked, which roles are learned and which role may follow which.  The
last declared role seen is the state of the machine that checks the order of the turns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# State before the first turn of a conversation.
START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``turn_start`` role ``role_end`` text ``turn_end``.

    ``follows`` names for every state (:data:`START` or a role) the roles that may come
    next, ``learned`` the roles whose text counts for the loss, ``closing`` those that
    may end a conversation.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    learned: frozenset[str] = frozenset({"assistant"})
    closing: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )

    def __post_init__(self) -> None:
        for mark in (self.turn_start, self.role_end, self.turn_end):
            overlaps = any(mark.endswith(mark[:n]) for n in range(1, len(mark)))
            if len(mark) < 2 or "\\" in mark or overlaps:
                raise ValueError(f"{mark!r} must have two characters or more, no backslash, and not overlap itself")


def escape(text: Column, *marks: str) -> Column:
    """``text`` with none of ``marks`` in it: a backslash after a mark's first character breaks it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a double backslash stands for one, a single one for nothing."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` (from 1), ``segments``, ``in_order`` and ``closes``.

    ``segments`` is an array of (``text``, ``learned``); written one after another they
    are the formatted conversation.  ``in_order`` says whether the role may come at
    this place, ``closes`` whether a conversation may end with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls first, then by role and text, so repeated
    rows follow each other.  A null role or text is empty, and an undeclared role is
    formatted but never in order.  Rows without a ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    state = F.lag("role", 1, START).over(order)
    allowed = [f"{before}>{after}" for before, roles in template.follows.items() for after in roles]
    marks = (template.turn_start, template.turn_end)
    header = F.concat(F.lit(template.turn_start), escape(F.col("role"), *marks, template.role_end), F.lit(template.role_end))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    segments = F.array(
        segment(header, F.lit(False)),
        segment(escape(F.col("text"), *marks), F.col("role").isin(*template.learned)),
        segment(F.lit(template.turn_end), F.lit(False)),
    )
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        segments.alias("segments"),
        F.concat(state, F.lit(">"), "role").isin(*allowed).alias("in_order"),
        F.col("role").isin(*template.closing).alias("closes"),
    )


def join_turns(formatted: DataFrame) -> DataFrame:
    """One row per conversation of :func:`format_turns`: ``conv_id``, ``segments`` and ``valid``.

    ``valid`` means that every turn is in order and the last one may close.  A
    conversation becomes one cell, so this suits those of up to 2 GB; longer ones
    stay as rows.
    """
    turns = F.array_sort(F.collect_list(F.struct("position", "segments", "closes")))
    whole = formatted.groupBy("conv_id").agg(turns.alias("turns"), F.every("in_order").alias("in_order"))
    return whole.select(
        "conv_id",
        F.flatten("turns.segments").alias("segments"),
        (F.col("in_order") & F.element_at("turns", -1)["closes"]).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    """The text of all segments."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Roles and texts read back from a formatted conversation: an array of (``role``, ``text``)."""
    turns = F.split(formatted, rf"\Q{template.turn_end}\E", -1)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def read(turn: Column) -> Column:
        at = F.locate(template.role_end, turn)
        first = len(template.turn_start) + 1
        role = F.substring(turn, F.lit(first), at - first)
        text = F.substring(turn, at + len(template.role_end), F.length(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)
