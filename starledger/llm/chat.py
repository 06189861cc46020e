"""Rebuilding conversations from an event log and rendering them, with built-in functions only.

An event is a ``conv_id, seq, turn, kind, role, text`` row. ``turn`` is the place of its message in
the conversation, ``seq`` the order in which things happened, and ``kind`` one of:

``message``
    starts the message with ``text``.
``delta``
    appends streamed ``text``.
``edit``
    replaces the message's text.
``regenerate``
    replaces it too, and abandons the later turns that were written until then.

A conversation is handled in *parts* of a bounded number of turns, so no task or row holds a huge
one. Nearly all have a single part, and the texts of several can simply be concatenated.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.corpus import coalesce_empty
from starledger.operators.numbering import add_row_numbers
from starledger.operators.skew import ManyToOne
from starledger.storage.scratch import materialize

EVENT_KINDS = ("message", "delta", "edit", "regenerate")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024
EVENTS_PER_RUN = 50_000

_PART_KEY = ["conv_id", "part"]
_MAX_LONG = 2**63 - 1


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conv_id, part, formatted, loss_spans`` of a log: ``reconstruct``, then ``render``."""
    return render(reconstruct(events, turns_per_part), trained_role)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """One ``message`` event for each finished ``conv_id, turn, role, text`` row.

    Turns are renumbered from 0, so that rows with the same number all stay, ordered by role and
    text. Rows without a number come last. Rows without a ``conv_id`` are left out.
    """
    order = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), coalesce_empty("text")]
    known = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", "text"
    )
    numbered = add_row_numbers(known, {"seq": order}, within="conv_id", stored=True)
    return numbered.withColumns({"turn": F.col("seq") - 1, "kind": F.lit("message")})


def reconstruct(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    events_per_run: int = EVENTS_PER_RUN,
) -> DataFrame:
    """The final ``conv_id, part, turn, role, text`` messages of an event log.

    A part with more than ``events_per_run`` events is first folded in runs of that many, by
    different tasks. A folded run is again an edit or a delta, so the result is the same.

    A message has the last role that any of its events names, or an empty one. Null text is empty,
    a null ``kind`` is a message, and a null ``seq`` or ``turn`` comes last. Repeated events count
    once. Within one ``seq`` the greatest replacement stands, and deltas follow in order of their
    text. Events of other kinds or without a ``conv_id``, and other columns, are ignored.
    """
    changes = _changes(events, turns_per_part)
    long_parts, cut_parts = _find_skewed_and_post_regeneration_parts(
        changes, events_per_run
    )
    if not long_parts.isEmpty():
        in_part = ManyToOne(changes, _PART_KEY, row_id="seq")
        run = F.expr(f"seq div {events_per_run:d}").alias("run")
        runs = _compact_changes(
            in_part.join(changes, long_parts, "left_semi"), run
        ).drop("run")
        changes = in_part.join(changes, long_parts, "left_anti").unionByName(runs)

    earlier = (
        Window.partitionBy(_PART_KEY)
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    messages = _compact_changes(
        changes.withColumn("cut", F.max("regenerated_at").over(earlier)), "cut"
    )
    current = F.col("seq") == F.greatest("seq", "cut", "earlier_cut")
    return (
        messages.join(cut_parts, _PART_KEY, "left")
        .filter(current)
        .select(*_PART_KEY, "turn", coalesce_empty("role").alias("role"), "text")
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, part, formatted, loss_spans`` of reconstructed messages.

    Each turn is its start mark, its URL-encoded role, a line break, its escaped text and its end
    mark. ``loss_spans`` has the ``start``, from 0, and the ``length`` in code points of every text
    of ``trained_role``.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.withColumn("text", escape_control_tokens("text")).withColumn(
        "rendered", F.concat(header, "text", F.lit(TURN_END))
    )
    end = F.sum(F.length("rendered")).over(
        Window.partitionBy(_PART_KEY).orderBy("turn")
    )
    length = F.length("text").alias("length")
    span = F.struct((end - len(TURN_END) - length).cast("int").alias("start"), length)
    masked = turns.withColumn("span", F.when(F.col("role") == trained_role, span))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "rendered", "span"))).alias(
        "turns"
    )
    return (
        masked.groupBy(_PART_KEY)
        .agg(in_order)
        .select(
            *_PART_KEY,
            F.array_join("turns.rendered", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Add the ``role, text`` of a rendered chat's ``turns``, and its ``loss_texts``, unescaped."""

    def each_turn(group: int) -> Column:
        turn = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
        return F.regexp_extract_all("formatted", F.lit(turn), group)

    def decoded(role: Column, text: Column) -> Column:
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    def under(span: Column) -> Column:
        return unescape_control_tokens(
            F.substring("formatted", span["start"] + 1, span["length"])
        )

    turns = F.zip_with(each_turn(1), each_turn(2), decoded)
    return chats.withColumns(
        {"turns": turns, "loss_texts": F.transform("loss_spans", under)}
    )


def escape_control_tokens(text: Column | str) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no text spells a control string."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _changes(events: DataFrame, turns_per_part: int) -> DataFrame:
    seq, turn = (
        F.coalesce(F.col(name).cast("long"), F.lit(_MAX_LONG))
        for name in ("seq", "turn")
    )
    kind = F.coalesce("kind", F.lit("message"))
    changes = events.filter(
        F.col("conv_id").isNotNull() & kind.isin(*EVENT_KINDS)
    ).select(
        "conv_id",
        turn.alias("turn"),
        seq.alias("seq"),
        "role",
        coalesce_empty("text").alias("text"),
        (kind != "delta").alias("replaces"),
        F.when(kind == "regenerate", seq).alias("regenerated_at"),
    )
    return changes.withColumn("part", F.expr(f"turn div {turns_per_part:d}"))


def _find_skewed_and_post_regeneration_parts(
    changes: DataFrame, events_per_run: int
) -> tuple[DataFrame, DataFrame]:
    """The parts with very many events, and those that follow a part with a regeneration."""
    in_order = Window.partitionBy("conv_id").orderBy("part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = changes.groupBy(_PART_KEY).agg(
        (F.count("*") > events_per_run).alias("long"),
        F.max("regenerated_at").alias("cut"),
    )
    long = F.col("long")
    cut = F.col("earlier_cut").isNotNull()
    parts = parts.withColumn("earlier_cut", F.max("cut").over(earlier))
    unusual = materialize(parts.filter(long | cut))
    return unusual.filter(long).select(_PART_KEY), unusual.filter(cut).select(
        *_PART_KEY, "earlier_cut"
    )


def _compact_changes(changes: DataFrame, within: Column | str) -> DataFrame:
    """One change per message that has the effect of all: its last replacement and later deltas."""
    change = F.struct("seq", "text")
    gathered = changes.groupBy(*_PART_KEY, "turn", within).agg(
        F.max(F.when(F.col("replaces"), change)).alias("base"),
        F.sort_array(F.collect_set(F.when(~F.col("replaces"), change))).alias("deltas"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias(
            "role"
        ),
        F.max("seq").alias("seq"),
        F.max("regenerated_at").alias("regenerated_at"),
    )
    base = F.col("base")
    appended = F.filter(
        "deltas", lambda delta: base.isNull() | (delta["seq"] >= base["seq"])
    )
    text = F.concat(coalesce_empty(base["text"]), F.array_join(appended["text"], ""))
    return gathered.withColumns({"text": text, "replaces": base.isNotNull()}).drop(
        "base", "deltas"
    )
