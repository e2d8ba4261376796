"""Collocations against a plain count of all phrases, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from weekcast.llm.collocations import collocations


def plain(rows, least, covered, top):
    """Every phrase counted one by one."""
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in f.items():
        if a < least or len(words) < 2:
            continue
        if any(100 * b >= covered * a and any(list(other[k : k + len(words)]) == words for k in range(1, len(other) - len(words) + 1))
               for other, b in f.items() if b >= least and len(other) > len(words) + 1 and other[0] == lang):
            continue
        cuts = [(2_000_000 * a // (f[(lang, *words[:k])] + f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, f[(lang, *words[:k])], f[(lang, *words[k:])], total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    kept, place = [], Counter()
    for lang, *rest in out:
        place[lang] += 1
        if place[lang] <= top:
            kept.append((lang, place[lang], *rest))
    return kept


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(4)
    said = ["New York City", "new york", "é über zwei drei", "a a a a a", "\tx\t y", "one. two", "l\r\nm n", "   z", "the"]
    rows = [(rng.choice(["en", "de", None, "und"]), rng.choice([" ", "; ", "\n"]).join(rng.choice(said) for _ in range(rng.randrange(30)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("fr", "?!"), ("en", " \t")] + [("es", "same words here")] * 9
    rows += [(lang, f"rare{k}") for k, lang in enumerate(["en", "de", "it"] * 3)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for least, covered, top in [(8, 80, 2000), (3, 50, 7)]:
        found = [tuple(r) for r in collocations(docs, least, covered, top).orderBy("lang", "rank").collect()]
        assert found == plain(rows, least, covered, top) and len(found) > 10
    assert collocations(docs.limit(0)).count() == 0
