"""Secret spans against plain regular expressions, and very long strings; all credentials are made up here."""

from __future__ import annotations

import base64
import random
import re
import time

from weekcast.llm import decontamination, secrets


def plain(text):
    """Base spans by start and then kind, each kind searched for on its own."""
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_base_spans_match_plain_expressions(spark):
    rng = random.Random(8)
    parts = ["password", "TOKEN", "api_key", "ApiKey", "secret", ": ", "=", " = '", '"', "'", "abc", "x1+/_.=-", "AKIA", "A1B2" * 5, "0a1b" * 7,
             "ff", " ", "é", "🙂", "\n", ".", "passwd=", "hunter22"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.with_secrets(docs).collect():
        assert [tuple(s) for s in row.secrets if s.kind < 3] == plain(row.text or "")


def test_a_long_encoded_string_takes_seconds(spark):
    image = base64.b64encode(random.Random(9).randbytes(750_000)).decode()
    docs = spark.createDataFrame([(1, f"data:image/png;base64,{image} end", "mine")], "doc_id long, text string, secrets string")
    start = time.monotonic()
    row = secrets.redact_secrets(docs, "*").first()
    assert time.monotonic() - start < 60
    assert row.secrets == "mine" and row.text.startswith("data:image/png;base64,") and row.text.endswith(" end")


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([(1, "one two", "h", 5, ["a"], "r")], "doc_id long, text string, hits string, n_words int, item_ids array<string>, row string")
    items = spark.createDataFrame([(1, "something else")], "item_id long, text string")
    for what in ("documents", "spans"):
        assert decontamination.remove_contamination(docs, items, what).collect() == docs.collect()
    assert secrets.redact_secrets(docs).collect() == docs.collect()
    assert secrets.with_secrets(docs.limit(0)).count() == 0
