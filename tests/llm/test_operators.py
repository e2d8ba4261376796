"""The training-data operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from weekcast.llm import chat, components, decontamination, licenses, pieces, quality, secrets, simhash, topk, wrappers


def words(rng: random.Random, count: int, vocabulary: int = 60) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def model() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.default_model()


@pytest.mark.parametrize("max_bytes", [1 << 20, 100])
def test_contamination_matches_brute_force(spark, max_bytes):
    rng = random.Random(1)
    items = [(k, words(rng, n)) for k, n in enumerate([14, 12, 3, 1, 30])] + [(9, None), (None, "Only Here now"), (8, "...")]
    texts = [words(rng, 40) + f" {items[k % 5][1].upper()}, " + words(rng, 5) for k in range(20)] + [None, "", "…", "é w1 É", "only, HERE - now"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, hits string")
    found = {r.doc_id: r for r in decontamination.find_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string"), max_bytes=max_bytes).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for doc, text in enumerate(texts):
        own, hit, ids = split(text), set(), set()
        for item, said in items:
            w = split(said)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == w[i : i + n]:
                        hit |= set(range(j, j + n))
                        ids |= {str(item)} if item is not None else set()
        row = found[doc]
        assert (row.n_words, row.item_ids) == (len(own), sorted(ids))
        assert {k for h in row.hits for k in range(h.first_word, h.end_word)} == hit
        assert all(split(text[h.start : h.end]) == own[h.first_word : h.end_word] for h in row.hits)


def test_contaminated_spans_or_documents_go(spark):
    docs = spark.createDataFrame([(1, "Ä before. One two THREE! after"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    cut = decontamination.remove_contamination(docs, items, "spans")
    assert {tuple(r) for r in cut.collect()} == {(1, "Ä before. ! after"), (2, "clean"), (3, None)}
    assert {r.doc_id for r in decontamination.remove_contamination(docs, items).collect()} == {2, 3}
    assert decontamination.remove_contamination(docs, items.limit(0)).count() == 3


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(k, words(rng, 60) if k % 3 else " | ".join(words(rng, 60).split()) + " |", int(k % 3 > 0)) for k in range(600)]
    docs = spark.createDataFrame([r[:2] + (7,) for r in rows] + [(-1, None, 7), (-2, "", 7)], "doc_id long, text string, score int")
    fitted = quality.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, fitted).collect()}
    assert sum((scores[k] >= 0.5) == (good == 1) for k, _, good in rows[400:]) >= 195
    assert scores[-1] == scores[-2] and all(0 <= s <= 1 for s in scores.values())
    for labels in ([], [(1, 1), (2, 1)], [(-1, 1), (-2, 0)]):
        with pytest.raises(ValueError, match="no quality to learn"):
            quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))


def test_quality_is_learnt_from_long_texts(spark):
    rng = random.Random(9)
    rows = [(k, words(rng, 30_000) if k % 2 else " | ".join(words(rng, 15_000).split())) for k in range(60)]
    assert min(len(t) for _, t in rows) > 50_000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fitted = quality.fit(docs, docs.where("doc_id < 40").selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, fitted).collect()}
    assert all((scores[k] >= 0.5) == (k % 2 == 1) for k in range(40, 60))


def test_word_vectors_match_brute_force(spark):
    rng = random.Random(10)
    texts = [[rng.choice([3, 4, 300, quality.AGAIN]) for _ in range(n)] for n in (0, 1, 2, 30, 50)]
    index = quality.index_vectors(8, 1)
    sums = index.astype(float)
    for reach in (1, 2):
        pairs = Counter((t[k], t[k + reach]) for t in texts for k in range(len(t) - reach))
        for (one, other), count in pairs.items():
            sums[one] += np.log1p(count) * index[other]
            sums[other] += np.log1p(count) * index[one]
    found = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "tokens array<int>").repartition(3), 8, 1)
    assert np.allclose(found, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), atol=1e-5)


def test_secrets(spark):
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(33)).decode() for _ in range(100)]  # made-up keys
    names = ["".join(rng.choice(["Get", "Set", "User", "Name", "Value", "Table", "Index"]) for _ in range(6)) + "2" for _ in range(300)]
    known = 'é password: "abcdef12" AKIA' + "Z" * 16 + " " + "0a" * 12 + " token=short"  # made-up credentials
    rows = [(k, f"see {x} there", "x") for k, x in enumerate(keys + names)] + [(1000, known, "x"), (1001, None, "x"), (1002, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in secrets.with_secrets(docs).collect()}
    assert found[1000] == [(2, 0, 21), (23, 1, 43), (44, 2, 68)] and not found[1001] and not found[1002]
    assert sum(found[k] == [(4, 3, 48)] for k in range(100)) >= 97
    assert sum(bool(found[k]) for k in range(100, 400)) <= 30
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(docs, "*").collect()}
    assert hidden[1000] == 'é *" * * token=short' and hidden[1001] is None


def test_chat_round_trip(spark):
    odd = ["\\", "a\\\\b</s>", "<|turn|>user<|text|>x<|end|>", "[INST\\]", "<|<|end|>end|>", "", None, "é\n "]  # made-up turns
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(8) for t in range(5)]
    rows += [(50, 0, "assistant", "first"), (51, None, None, "later"), (51, 1, "user", "now")]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    joined = chat.join_turns(turns).select("conv_id", "in_order", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                                           chat.trained_text(F.col("segments")).alias("trained"))
    found = {r.conv_id: r for r in joined.collect()}
    for c in range(8):
        own = [(r, t or "") for conv, _, r, t in rows if conv == c]
        assert [tuple(t) for t in found[c].turns] == own and found[c].in_order
        assert found[c].trained == "".join(t for r, t in own if r == "assistant")
    assert not found[50].in_order and not found[51].in_order
    assert [tuple(t) for t in found[51].turns] == [("user", "now"), ("", "later")]


def test_pieces_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdeinorst  -_.\n0159éß日😀▁", k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["a" * 3000, " " * 50 + "x", "</s><0x0A>", "def f(x):\n    return x"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None])], "doc_id long, text string, lossless string")
    coded = pieces.with_decoded(pieces.with_pieces(docs, model), model).collect()
    for row in coded:
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.piece_ids) and row.lossless == (row.decoded == (row.text or ""))
        assert row.lossless or "▁" in row.text


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET", 16)
    monkeypatch.setattr(topk, "STEEP", 0.5)
    monkeypatch.setattr(topk, "QUERIES", 50)
    monkeypatch.setattr(topk, "ROWS", 100)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.integers(-9, 9, (40, 5)), 8, 0)
    vectors[::3] *= rng.integers(1, 20, (107, 1))
    vectors[5] = 0
    rows = [(k, [int(x) for x in v]) for k, v in enumerate(vectors)] + [(1000, None), (None, [1, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, vector array<long>").withColumns({"block": F.lit(1), "score": F.lit("x")})
    found = topk.top_products(table, F.col("vec_id") % 2 == 0)
    expected = set()
    for q in range(0, 320, 2):
        scores = vectors @ vectors[q]
        order = [k for k in np.lexsort((np.arange(320), -scores)) if k != q][:5]
        expected |= {(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert not topk.top_products(table.limit(0), F.col("vec_id") % 2 == 0).take(1)
    assert not topk.top_products(table, F.col("vec_id") < 0).take(1)
    few = topk.top_products(table.where("vec_id in (7, 8, 9)"), F.col("vec_id") == 8).collect()
    assert {r.vec_id for r in few} == {7, 9}


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><div class="site-header">Site</div><div class="sidebar"><li>x<li>y</div>
<div class="text-{0}"><h2>Head {0}</h2><p title="a>b">One &amp; two<p>Three&nbsp;<b>bo</b>ld<br>er<ul><li>a<li>b</ul><!-- no --><div class="cookie-notice">Yes?</div>
<form>Name <input></form><script>var x = "</p>";</script><p>End</div></div><section id="comments"><article>Says a reader</article></section></body>"""


def test_articles(spark):
    rows = [(k, "http://u:p@Shop.example:80/x", PAGE.format(k)) for k in range(4)] + [(9, None, None), (10, "x", ""), (11, "//b.example", "plain <text")]
    found = {r.page_id: r.article for r in wrappers.with_article(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"Head {k} One & two Three bold er a b End" for k in range(4)}, 9: "", 10: "", 11: "plain"}


def test_articles_by_what_varies_on_a_host(spark):
    layouts = {
        "a.example": '<body><div id="page" class="site sidebar-right"><div class="menu">Home</div><article>{0}</article><section id="comments">Hi {1}</section></div></body>',
        "b.example": '<body><form id="all"><div class="menu">Home</div><div>{0}</div></form></body>',
        "c.example": "<body><article><p>{0}</p><p>Read us on paper, too.</p></article></body>",
        "d.example": '<body><span class="widget"><p>{0}</p></span><p>All rights reserved.</p></body>',
    }
    rng = random.Random(11)
    texts = {(host, k): words(rng, 30, 999) for host in layouts for k in range(5)}
    rows = [(f"//{host}/{k}", layouts[host].format(text, k)) for (host, k), text in texts.items()]
    found = {r.url: r.article for r in wrappers.with_article(spark.createDataFrame(rows, "url string, html string").repartition(3)).collect()}
    assert found == {f"//{host}/{k}": text for (host, k), text in texts.items()}


def test_wrappers_align_optional_and_repeated_parts():
    first = wrappers.page_wrapper("<main><h1>a</h1><p>b</p></main>")
    first.take(wrappers.page_wrapper("<main><h1>a</h1><div>c</div><p>b</p><p>d</p></main>"))
    assert str(first) == "<><main><h1>#</> <div>#</>? (<p>#</>)+</></>"


def test_licenses(spark):
    rows = [(1, "Foo.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."), (2, None), (3, "Under the bridge"), (4, ""),
            (5, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
                "1. Redistributions of source code must retain the above copyright notice, this list\nof conditions and the following disclaimer.\n\n"
                "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the\n"
                "documentation and/or other materials provided with the distribution.")]
    found = {r.doc_id: r.licenses for r in licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["CC-BY-NC-4.0", "MIT"], 2: [], 3: [], 4: [], 5: ["BSD-2-Clause"]}


def licences_of(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in licenses.with_licenses(docs).orderBy("doc_id").collect()]


def test_wrapped_notices_and_lines_are_read_together(spark):
    mit = """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software."""
    assert licences_of(spark, ["This work is licensed under the Creative Commons\nAttribution 4.0 International License.",
                               f"/* SPDX-License-Identifier: Apache-2.0\n * Copyright A. Person\n{mit}\n */"]) == [["CC-BY-4.0"], ["Apache-2.0", "MIT"]]
    assert all(re.search(licenses.HINT, sentence) for sentence in licenses.SENTENCES)


def test_licence_tags_and_standard_notices(spark):
    grant = ("This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public\nLicense as published by the Free "
             "Software Foundation; either\nversion {2} of the License, or (at your option) any later version.")
    known = {
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"], "// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": ["BSD-3-Clause", "GPL-2.0-only"],
        grant.format("library", "Lesser ", "2.1"): ["LGPL-2.1-or-later"], grant.format("program", "Affero ", "3"): ["AGPL-3.0-or-later"],
        grant.format("program", "", "2"): ["GPL-2.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under either of Apache License, Version 2.0 or MIT license.": ["Apache-2.0", "MIT"],
        "Released under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": ["CC-BY-NC-SA-3.0"],
        "Sold under Ruby": [], "Under Python 2.0 it fails": [],
    }
    assert dict(zip(known, licences_of(spark, list(known)))) == known


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1200)] + [(5, 5), (None, 1), (7, 6)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[k] for k in range(301)}) == 1 and len({found[k] for k in range(1000, 1200)}) == 1
    assert found[0] != found[1000]
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [8192, 20])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(6)
    texts = [None, "", " ", "one", "One"]
    for _ in range(12):
        base = words(rng, 150, 9999).split()
        for _ in range(12):
            texts.append(" ".join(base[:-1] + [f"x{rng.randrange(4)}"]))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([found[k].fingerprint for k in range(len(texts))]).view(np.uint64)
    group = np.arange(len(texts))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in range(len(texts)):
        group = np.array([group[row].min() for row in near])
    assert [found[k].component_id for k in range(len(texts))] == group.tolist()
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == len(set(group.tolist()))


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    one, two, three, four = (words(rng, 50, 9999) for _ in range(4))
    rows = [(3, one), (5, one), (5, two), (5, two), (None, three), (None, four), (None, one), (6, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(3, one), (5, two), (None, three), (None, four), (6, None)], "doc_id long, text string").collect()))
