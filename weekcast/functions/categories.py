"""Category keys and keyword relabelling.

A category key joins the two category levels with ``_``; a null level becomes
the empty string, so the separator is always present.  Keys are then relabelled
by keyword rules tested on the lower-cased original key; rules are applied in
order and a later match overwrites an earlier one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Relabel rules of the weekly job, in order: (keywords tested on the lower-cased
# key, new category).  The last matching rule wins.
DEFAULT_RELABEL_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("accessoire", "zubehör"), "Accessoire"),
    (("wimpern",), "Pflege_Augenpflege"),
    (("nischenpflege", "detox", "anti-aging"), "Pflege_Gesichtspflege"),
    (("sonnen",), "Sonnenpflege"),
)

Rules = Sequence[tuple[Sequence[str], str]]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_key(level_1: str | Column = "category_level_1", level_2: str | Column = "category_level_2") -> Column:
    """``level_1 + '_' + level_2`` with null levels as empty strings; never null."""
    return F.concat(F.coalesce(_col(level_1), F.lit("")), F.lit("_"), F.coalesce(_col(level_2), F.lit("")))


def _matches(low: Column, keywords: Sequence[str]) -> Column:
    cond = None
    for kw in keywords:
        c = low.contains(kw)
        cond = c if cond is None else (cond | c)
    return cond


def relabel_rule(key: Column, rules: Rules = DEFAULT_RELABEL_RULES) -> Column:
    """1-based number of the last rule whose keyword the lower-cased key contains, 0 if none."""
    low = F.lower(key)
    expr = F.lit(0)
    for number, (keywords, _label) in enumerate(rules, start=1):
        expr = F.when(_matches(low, keywords), F.lit(number)).otherwise(expr)
    return expr.cast("int")


def relabel_category(key: Column, rules: Rules = DEFAULT_RELABEL_RULES) -> Column:
    """The label of the last matching rule, else the key unchanged (case and spaces kept)."""
    low = F.lower(key)
    expr = key
    for keywords, label in rules:
        expr = F.when(_matches(low, keywords), F.lit(label)).otherwise(expr)
    return expr


def plain_text(text: Column) -> Column:
    """The text in composed Unicode form, lower-cased and without white space, for comparing names people typed.

    Spark has no function for Unicode forms, so this runs in Python: use it on distinct names, not on sales rows.
    """

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if name is None else "".join(unicodedata.normalize("NFC", name).lower().split()) for name in names.to_pylist()],
                        pa.string())

    return plain(text)
