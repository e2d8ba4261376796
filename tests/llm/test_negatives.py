"""Hard negatives against a plain search of all rows, on vectors made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from weekcast.llm import negatives


def plain(rows, anchors, positives, count, least):
    rows = sorted({(i, l, tuple(v)) for i, l, v in rows if None not in (i, l, v)})
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        score = lambda v: sum(a * b for a, b in zip(vector, v))
        near = sorted((-score(v), i) for i, l, v in rows if l == label and i != anchor)[:positives]
        others = sorted((-score(v), i) for i, l, v in rows if l != label)
        for high, positive in near:
            fit = [(s, i) for s, i in others if least * -high <= 100 * -s <= 100 * -high][:count]
            out += [(anchor, positive, k + 1, i, -high, -s) for k, (s, i) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once,rows_at_once", [(8192, 4096), (3, 17)])
def test_negatives_match_a_plain_search(spark, monkeypatch, anchors_at_once, rows_at_once):
    monkeypatch.setattr(negatives, "ANCHORS", anchors_at_once)
    monkeypatch.setattr(negatives, "ROWS", rows_at_once)
    rng = random.Random(7)
    rows = [(k, rng.randrange(3), [rng.randrange(-4, 9) for _ in range(3)]) for k in range(120)]
    rows += [(200 + k, k % 2, [5, 5, 5]) for k in range(30)] + [rows[0]] * 3  # one common vector, one repeated row
    rows += [(300, None, [1, 1, 1]), (301, 1, None), (None, 1, [1, 1, 1]), (302, 1, []), (303, 2, [7]), (10, 9, [1, 2, 3])][:5]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, slot string").repartition(4)
    anchors = {0, 10, 20, 200, 302, 303}
    for positives, count, least in [(5, 5, 80), (2, 3, 30)]:
        found = negatives.hard_negatives(docs, F.col("vec_id").isin(*anchors), positives, count, least)
        assert sorted(tuple(r) for r in found.collect()) == plain(rows, anchors, positives, count, least)


def test_no_rows_without_anchors_or_other_labels(spark):
    docs = spark.createDataFrame([(1, 1, [1, 2]), (2, 1, [2, 2])], "vec_id long, label int, vector array<long>")
    for some, anchor in [(docs.limit(0), F.lit(True)), (docs, F.lit(False)), (docs, F.lit(True))]:
        assert negatives.hard_negatives(some, anchor).count() == 0
