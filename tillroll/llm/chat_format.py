"""Formats conversations for training, from a declarative template.

A finite-state machine over the roles checks the order of the turns.  The output
is a list of text segments, each with a flag that says whether training learns
from it.  Column expressions do all of it inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, what is learned, and which role may follow which."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: Strings that mark structure in this or other common templates; texts never contain them unescaped.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    #: State -> role -> next state; any other role ends in ``broken``.
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "told", "user": "asked"},
            "told": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    complete: tuple[str, ...] = ("answered",)


CHAT = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHAT) -> Column:
    """``text`` with a backslash inside every control string, and its own backslashes doubled."""
    doubled = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + _ESCAPE + c[1:])), template.control, doubled)


def unescape(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The text that ``escape`` was given."""
    plain = reduce(lambda t, c: F.replace(t, F.lit(c[0] + _ESCAPE + c[1:]), F.lit(c)), template.control, text)
    return F.replace(plain, F.lit(_ESCAPE * 2), F.lit(_ESCAPE))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """(conv_id, segments, valid) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` lists (text, learned); joined, they are the formatted conversation.
    ``valid`` says whether the roles follow the template's order and end with an
    answer; conversations that break it are formatted all the same.  Rows of one
    conversation are taken by ``turn``, then by role and text, repeated ones
    included.  A null role or text counts as empty, a null ``turn`` comes first.
    A line break in a role becomes a space.  Other columns are ignored.
    """
    turn = F.struct(
        "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(row: Column) -> Column:
        parts = [
            (F.concat(F.lit(template.turn_start), escape(row["role"], template), F.lit("\n")), F.lit(False)),
            (escape(row["text"], template), row["role"].isin(*template.learned_roles)),
            (F.lit(template.turn_end), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts])

    moves = F.create_map(*[F.lit(x) for state, roles in template.order.items() for role, after in roles.items() for x in (f"{state} {role}", after)])
    final = F.aggregate("turns", F.lit("start"), lambda state, row: F.coalesce(F.element_at(moves, F.concat_ws(" ", state, row["role"])), F.lit("broken")))
    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), final.isin(*template.complete).alias("valid"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments", template: ChatTemplate = CHAT) -> Column:
    """All text that training learns from, unescaped, with nothing between the turns."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) back from a formatted conversation."""
    parts = F.split(formatted, r"\Q" + template.turn_start + r"\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.turn_end))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)
