"""Byte-level BPE against the library that the vocabulary was made for, on texts made up here."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from weekcast.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.default_ranks()


def library(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=merges, special_tokens={})


def odd_texts(rng: random.Random) -> list[str]:
    parts = ["The", " quick", "brown", "  ", "\n\n", "\t", "'s", "'RE", "123", "½", "é", "é", "漢字", "🙂", "\x00", "\x1c", "\x85", "　",
             "<|endoftext|>", "aaaa", "====", "​", "ß", "ﬁ", "Straße", " tokenization", "xqzj", "\r\n"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)] + [
        "", "a" * 5000, " " * 3000 + "x", "ab" * 4000, "".join(chr(rng.randrange(97, 123)) for _ in range(20_000))]


def test_ids_equal_the_librarys(ranks):
    texts, own, other = odd_texts(random.Random(5)), byte_pairs.BytePairs(ranks), library(ranks)
    for found, text in zip(own.encode(texts), texts):
        assert found.tolist() == other.encode_ordinary(text)
        assert own.decode(found) == text.encode()


def test_every_character_is_split_as_in_the_library(ranks):
    text = "".join(f"a{chr(c)}{chr(c)} b" for c in range(0x3100) if not 0xD800 <= c < 0xE000)
    assert byte_pairs.BytePairs(ranks).encode([text])[0].tolist() == library(ranks).encode_ordinary(text)


def test_merges_that_make_an_earlier_pair_are_in_order():
    tokens = [bytes([b]) for b in range(256)] + [b"xabc", b"bc", b"abc", b"xa", b"cx"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens))
    own, other, rng = byte_pairs.BytePairs(ranks), library(ranks), random.Random(6)
    texts = ["".join(rng.choice("xabc") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    assert [ids.tolist() for ids in own.encode(texts)] == [other.encode_ordinary(text) for text in texts]


def test_short_words_are_merged_side_by_side(ranks, monkeypatch):
    own, other, rng, alone = byte_pairs.BytePairs(ranks), library(ranks), random.Random(7), []
    monkeypatch.setattr(own, "merge", lambda words: alone.extend(words) or byte_pairs.BytePairs.merge(own, words))
    texts = [" ".join("".join(rng.choice("etaoin shrdlué") for _ in range(size)).replace(" ", "") for _ in range(9)) for size in range(1, 90)]
    assert [ids.tolist() for ids in own.encode(texts)] == [other.encode_ordinary(text) for text in texts]
    assert alone and min(map(len, alone)) > byte_pairs.SHORT


def test_bytes_outside_the_vocabulary():
    own = byte_pairs.BytePairs(b"\n".join(base64.b64encode(token) + b" %d" % k for k, token in enumerate([b"x", b"ab", b"xab"])))
    assert [ids.tolist() for ids in own.encode(["abx", "xabab"])] == [[1, 0], [2, 1]]
    with pytest.raises(KeyError):
        own.encode(["xa"])


def test_columns(spark, ranks):
    rows = [(1, "Hello, Wörld", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "<|endoftext|>", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    coded = byte_pairs.with_decoded(byte_pairs.with_tokens(docs, ranks), ranks).withColumn("digest", byte_pairs.ids_digest(F.col("token_ids")))
    assert coded.columns == ["doc_id", "text", "token_ids", "decoded", "digest"]
    for row in coded.collect():
        ids = library(ranks).encode_ordinary(row.text or "")
        assert row.token_ids == ids and bytes(row.decoded) == (row.text or "").encode()
        assert tuple(row.digest) == (len(ids), sha256(np.array(ids, "<u4")).hexdigest())
    assert byte_pairs.with_tokens(docs.limit(0), ranks).count() == 0
    assert byte_pairs.with_decoded(docs.select(F.lit(None).cast("array<int>").alias("token_ids")), ranks).distinct().count() == 1
