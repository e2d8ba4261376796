"""Chat formatting: conversations as training text with a loss flag on each segment.

A template names the marks around a turn, the roles a model learns to write and
which role may follow which.  The order of roles is a finite-state machine whose
state is the role before; a window function hands each turn that state, so no
conversation is gathered in memory to be checked or formatted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``begin`` role ``middle`` text ``end``."""

    begin: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    #: Strings with a meaning to some model, which texts and roles must not contain as they are.
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    #: Roles whose texts count in the loss.
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; the empty role stands before the first turn.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """The text with a backslash inside every control string, and its own backslashes doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.begin, template.middle, template.end, *template.control):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` from 1, ``in_order`` and ``segments``.

    Segments hold ``text`` and ``loss``: the marks and the role, the escaped text,
    the end mark.  Turns go by ``turn``, null last, ties by role and text; repeated
    rows are turns of their own.  Null roles and texts are empty.  Turns out of
    order are formatted like the rest and marked, for the caller to drop or mend.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "_role", "_text")
    turns = conversations.select("conv_id", "turn", role.alias("_role"), text.alias("_text")).select(
        "*", F.row_number().over(by_turn).alias("position"), F.lag("_role", 1, "").over(by_turn).alias("_before"))
    moves = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, after in template.order.items() for b in after]
    first = (F.col("position") == 1) == (F.col("_before") == "")  # an empty role later on is no new start
    segment = lambda part, loss: F.struct(part.alias("text"), loss.alias("loss"))
    return turns.select(
        "conv_id", "position",
        (first & F.array_contains(F.array(*moves), F.struct(F.col("_before").alias("a"), F.col("_role").alias("b")))).alias("in_order"),
        F.array(segment(F.concat(F.lit(template.begin), escape(F.col("_role"), template), F.lit(template.middle)), F.lit(False)),
                segment(escape(F.col("_text"), template), F.col("_role").isin(*template.trained)),
                segment(F.lit(template.end), F.lit(False))).alias("segments"))


def join_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` (every turn is) and the ``segments`` of all turns."""
    joined = turns.groupBy("conv_id").agg(
        F.bool_and("in_order").alias("in_order"), F.array_sort(F.collect_list(F.struct("position", "segments"))).alias("turns"))
    return joined.select("conv_id", "in_order", F.flatten("turns.segments").alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The training text of the segments."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """What the loss counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    begin, middle, end = map(re.escape, (template.begin, template.middle, template.end))
    pattern = F.lit(f"(?s){begin}(.*?){middle}(.*?){end}")
    roles, texts = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def conversation_digest(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per conversation, size and digests of its turns and its loss text, read back from the formatted text."""
    joined = join_turns(format_turns(conversations, template)).select(
        "conv_id", "in_order", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    turns = joined.withColumn("turns", read_turns(F.col("formatted"), template))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
