"""Chat formatting: conversations as one training string each, with loss flags per segment.

A template names the roles that may open a conversation, the roles that may
follow each role, and the roles whose text is trained on.  A finite-state
machine over the roles checks the order of turns.  Every turn becomes three
segments: a header, the text and a closing mark; only texts of trained roles
carry the loss flag.  Control marks inside texts are escaped and come back
unchanged when the string is read.

All steps are column expressions and one aggregation by conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written, which orders of roles are valid, and what is trained on.

    Marks must begin with ``<|``: escaping keeps that pair of characters out of texts.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column) -> Column:
    """``text`` without the pair ``<|``, reversibly; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``valid`` (the order of roles follows the template),
    ``formatted`` and ``segments``, an array of (text, loss) whose texts joined
    together are ``formatted``.  Turns that share a number are ordered by role
    and text, and repeated rows stay.  Null roles are written as empty and make
    a conversation invalid; invalid conversations are formatted all the same.
    Rows with a null conv_id form one conversation.  Other columns are ignored.
    """
    follows = F.create_map(*[F.lit(x) for pair in (
        (f"{a}\n{b}", b) for a, after in template.follows.items() for b in after) for x in pair])
    said = (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))
    # The state is the last role; a pair of roles that the template lacks leads to null, which no pair leaves.
    state = F.aggregate("turns", F.lit(START), lambda was, now: F.get(
        F.array(F.element_at(follows, F.concat(was, F.lit("\n"), now["role"]))), F.lit(0)))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.text)), F.lit(False)),
        _segment(escaped(t["text"]), t["role"].isin(*template.trained)),
        _segment(F.lit(template.end), F.lit(False)))))
    return (said.select("conv_id", state.isNotNull().alias("valid"), segments.alias("segments"))
            .select("conv_id", "valid", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    parts = F.slice(_pieces(formatted, template.turn), 2, F.size(_pieces(formatted, template.turn)))
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(part, template.text, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(part, template.end, 1), template.text, -1)).alias("text")))


def _pieces(text: Column, mark: str) -> Column:
    return F.split(text, "\\Q" + mark + "\\E")


def trained_text(segments: Column) -> Column:
    """The text that carries the loss flag, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
