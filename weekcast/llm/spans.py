"""Spans of text, start and exclusive end in code points, found and replaced with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "array<struct<start:long,end:long,text:string>>"


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, each with its place and its text.

    The text between the matches gives their places, as built-in functions return
    matches without them.  The pattern must not match an empty text.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), pair["match"].alias("text"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    none = F.array().cast(FOUND)
    found = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def replace_spans(text: Column, spans: Column, by: str) -> Column:
    """The text with each span replaced; spans come in order of start, and overlapping ones count as one."""
    def piece(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    def step(state: Column, span: Column) -> Column:
        added = F.when((span["start"] < state["at"]) & (state["at"] > 0), F.lit("")).otherwise(
            F.concat(piece(state["at"], span["start"]), F.lit(by)))
        return F.struct(F.concat(state["done"], added).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    first = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, first, step, lambda s: F.concat(s["done"], piece(s["at"], F.length(text).cast("long"))))
