"""Format conversations for training with a declarative template.

The template says how a turn is marked, which roles may follow which, and whose
words count in the loss. A finite-state machine over the roles checks the order
of turns. The output is a list of text segments with a loss flag each; joined,
they are the formatted text. Control strings inside texts are escaped, so a
text can't forge a turn and everything can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings start with one of these characters and have two or more, the
#: second no backslash. In roles and texts a backslash follows each of these
#: characters, and each backslash, so no control string can occur there.
CONTROL = r"([<\[\]\\])"


@dataclass(frozen=True)
class Template:
    """``start`` + role + ``middle`` + text + ``end`` for each turn.

    ``follows`` gives the roles that may come next in each state; the state is
    the role of the last turn, ``""`` at the beginning. ``learned`` are the
    roles whose texts count in the loss.
    """

    start: str = "<s>["
    middle: str = "]\n"
    end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"\\", "$1")


def _breaks(template: Template) -> Column:
    """Index of the first turn that the state machine doesn't allow, else null."""
    moves = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}>{role}", True)))
    step = lambda at, turn: F.struct(
        turn["role"].alias("state"),
        (at["n"] + 1).alias("n"),
        F.coalesce(at["broken"], F.when(F.try_element_at(moves, F.concat(at["state"], F.lit(">"), turn["role"])).isNull(), at["n"])).alias("broken"),
    )
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("broken"))
    return F.aggregate("turns", start, step, lambda at: at["broken"])


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` and ``first_bad_turn``.

    Turns are taken in order of ``turn`` (nulls first; ties by role, then text).
    A null role or text is empty. Conversations whose turns break the template's
    order are formatted all the same; ``first_bad_turn`` is the index of the turn
    that breaks it, else null. Rows with a null conversation id form one
    conversation. A conversation becomes one training text, so its turns meet
    in one row.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.start), escaped(t["role"]), F.lit(template.middle)), F.lit(False)),
                segment(escaped(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    return (
        turns.groupBy(F.col(conv_col).alias("conversation"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conversation", segments.alias("segments"), _breaks(template).alias("first_bad_turn"))
        .select(F.col("conversation").alias(conv_col), "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "first_bad_turn")
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    turns = F.split(formatted, rf"\Q{template.end}\E")

    def parts(turn: Column) -> Column:
        told = F.substr(turn, F.lit(len(template.start) + 1))
        role = F.substring_index(told, template.middle, 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(told, F.length(role) + len(template.middle) + 1)).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parts)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def digest(formatted: DataFrame, conv_col: str = "conv_id", template: Template = Template()) -> DataFrame:
    """Sizes and SHA-256 sums of what the formatted conversations hold, read back from them."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumns({"turns": read_turns(F.col("formatted"), template), "learned": learned_text(F.col("segments"))})
        .select(
            conv_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "first_bad_turn",
        )
    )
