"""Byte-level BPE encoding and decoding by replaying the merges over all words of a slice of the corpus.

A text is cut into words by the split pattern of its vocabulary, and merges are
replayed over the distinct words of a slice of texts.  Short words stand side by
side as the columns of a matrix: each step joins the first pair of least rank in
every word at once, and looks up only the two pairs beside it anew.  Long words,
which would need many steps, are laid out in a row, with an index that holds, for
each merge, the places of the pairs it joins; merges are applied in order of rank.
The work so depends on the number of distinct words, not on the length of the
texts, and a very long word costs no more than others.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import read_table, slices

#: How the texts of the vocabulary ``byte_bpe_50k`` are cut into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that one Python worker remembers before it starts anew, and the longest of them.
REMEMBERED, SHORT = 1 << 19, 64
#: Stands for no pair among pairs ordered by rank and place.
NONE = np.iinfo(np.int64).max


class BytePairs:
    """Encodes texts to token ids and back, by the ranks of a vocabulary and its split pattern."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        """``ranks`` has one line per token: its bytes in base 64, a space and its rank, which is also its id."""
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        #: The rank of each pair of single bytes, -1 for none.
        self.pairs = np.full(1 << 16, -1, np.int64)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.pairs[int.from_bytes(token)] = rank
        #: The id of each single byte; those that are no tokens have ids past the vocabulary's.
        self.past = max(self.tokens, default=-1) + 1
        self.bytes = np.array([self.ranks.get(bytes([b]), self.past + b) for b in range(256)])
        #: All pairs of ids that make a token, as one number each, in order, and the ids that they make.
        self.end = self.past + 256
        ids = {bytes([b]): k for b, k in enumerate(self.bytes.tolist())} | self.ranks
        made = [(ids[token[:k]] * (self.end + 1) + ids[token[k:]], rank) for token, rank in self.ranks.items()
                for k in range(1, len(token)) if token[:k] in ids and token[k:] in ids]
        self.joined, self.makes = np.array(sorted(made) + [(NONE, 0)]).T.copy()

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word of up to ``SHORT`` bytes, as little-endian 32-bit integers."""
        out, sizes = [b""] * len(words), np.array([len(word) for word in words])
        for high in range(8, SHORT + 8, 8):
            chosen = np.flatnonzero((sizes > high - 8) & (sizes <= high))
            if len(chosen):
                for k, ids in zip(chosen.tolist(), self._merge_columns([words[k] for k in chosen.tolist()], sizes[chosen], high)):
                    out[k] = ids
        return out

    def _ranked(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The order of the pairs of two ids at a place: by rank, then by place."""
        pair = left * (self.end + 1) + right
        at = np.searchsorted(self.joined, pair)
        return np.where(self.joined[at] == pair, self.makes[at] * SHORT + place, NONE)

    def _merge_columns(self, words: list[bytes], sizes: np.ndarray, high: int) -> list[bytes]:
        # one row per byte and one past the end, whose id is in no pair; it also stands before the first byte
        raw = np.frombuffer(b"".join(word.ljust(high, b"\0") for word in words), np.uint8).reshape(-1, high).T
        rows = np.arange(high + 1, dtype=np.int32)[:, None]
        ids = np.full((high + 1, len(words)), self.end)
        ids[:-1] = np.where(rows[:-1] < sizes, self.bytes[raw], self.end)
        after, before = np.repeat(rows + 1, len(words), 1), np.repeat(rows - 1, len(words), 1)
        before[0] = high
        order = np.full(ids.shape, NONE)
        first = np.where(rows[1:-1] < sizes, self.pairs[raw[:-1].astype(np.int64) << 8 | raw[1:]], -1)
        order[:-2] = np.where(first >= 0, first * SHORT + rows[:-2], NONE)
        del raw, first
        while True:
            least = order.min(0)
            word = np.flatnonzero(least < NONE)
            if not len(word):
                break
            made, place = np.divmod(least[word], SHORT)
            gone = after[place, word]
            last, prior = after[gone, word], before[place, word]
            ids[place, word], ids[gone, word] = made, -1
            after[place, word], before[last, word] = last, place
            order[gone, word] = NONE
            order[place, word] = self._ranked(made, ids[last, word], place)
            order[prior, word] = self._ranked(ids[prior, word], made, prior)
        ids = ids.T
        kept = (ids >= 0) & (ids < self.end)
        limits, ids = np.cumsum(kept.sum(1)) * 4, ids[kept]
        if len(ids) and ids.max() >= self.past:
            raise KeyError(f"byte {int(np.flatnonzero(self.bytes == ids.max())[0])} is not in the vocabulary")
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *limits.tolist()], limits.tolist())]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, merges being applied to all words in order of rank."""
        text, ranks = b"".join(words), self.ranks
        limits = np.cumsum([len(word) for word in words])
        raw = np.frombuffer(text, np.uint8).astype(np.int64)
        pair = np.append(self.pairs[raw[:-1] << 8 | raw[1:]], -1)
        pair[limits - 1] = -1  # no pair goes from one word to the next
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0) :]
        cuts = np.flatnonzero(np.diff(pair[order], prepend=-1))
        index = defaultdict(list, zip(pair[order[cuts]].tolist(), map(np.ndarray.tolist, np.split(order, cuts[1:]))))
        waiting = sorted(index)
        # per start of a token: where it ends, where the one before starts, and the rank of it with the next
        end, before, joins = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1)), pair.tolist()
        first = set([0, *limits.tolist()])

        def look(start: int) -> None:
            """Set the rank of the token at ``start`` with the next one, and enter the pair into the index."""
            after = end[start]
            rank = -1 if after in first else ranks.get(text[start : end[after]], -1)
            joins[start] = rank
            if rank >= 0:
                if rank not in index:
                    heapq.heappush(waiting, rank)
                index[rank].append(start)

        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(index.pop(rank))
            for k, start in enumerate(places):
                if joins[start] != rank:
                    continue
                gone = end[start]
                end[start] = after = end[gone]
                joins[gone] = -1
                if after < len(text):
                    before[after] = start
                look(start)
                if start not in first:
                    look(before[start])
                if waiting and waiting[0] < rank:  # the new pair comes first
                    if rank not in index:
                        heapq.heappush(waiting, rank)
                    index[rank] += places[k + 1 :]
                    break

        out, start = [], 0
        for limit in limits.tolist():
            ids = []
            while start < limit:
                ids.append(ranks[text[start : end[start]]])
                start = end[start]
            out.append(ids)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.words.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [word for word in set().union(*split) if word not in known]
        whole = [self.ranks.get(word.encode()) for word in new]
        known.update((word, rank.to_bytes(4, "little")) for word, rank in zip(new, whole) if rank is not None)
        rest = [word for word, rank in zip(new, whole) if rank is None]
        coded = [word.encode() for word in rest]
        short = [k for k, word in enumerate(coded) if len(word) <= SHORT]
        known.update(zip([rest[k] for k in short], self.merge_short([coded[k] for k in short])))
        long = [k for k, word in enumerate(coded) if len(word) > SHORT]
        if long:
            known.update((rest[k], np.array(ids, "<u4").tobytes()) for k, ids in zip(long, self.merge([coded[k] for k in long])))
        out = [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]
        for word in rest:
            if len(word) > SHORT:
                del known[word]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def _compiled(ranks: bytes, pattern: str) -> BytePairs:
    """The coder of a vocabulary, built once in each Python worker."""
    return BytePairs(ranks, pattern)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(array) for array in arrays])).astype(np.int32)
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class Vocabulary:
    """Column functions that encode and decode by one vocabulary, which each Python worker gets once."""

    def __init__(self, spark: SparkSession, ranks: bytes, pattern: str = PATTERN):
        self.ranks, self.pattern = spark.sparkContext.broadcast(ranks), pattern

    def encoded(self, text: Column) -> Column:
        """The token ids of a text; a null or empty text has none."""
        ranks, pattern = self.ranks, self.pattern

        @F.arrow_udf("array<int>")
        def encode(column: pa.Array) -> pa.Array:
            coder = _compiled(ranks.value, pattern)
            parts = [_lists(coder.encode([text or "" for text in part.to_pylist()])) for part in slices(column)]
            return pa.concat_arrays(parts) if parts else _lists([])

        return encode(text)

    def decoded(self, ids: Column) -> Column:
        """The bytes of the ids; null ids give none.  An id outside the vocabulary is an error."""
        ranks, pattern = self.ranks, self.pattern

        @F.arrow_udf("binary")
        def decode(column: pa.Array) -> pa.Array:
            coder = _compiled(ranks.value, pattern)
            return pa.array([coder.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in column], pa.binary())

        return decode(ids)


def with_tokens(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``token_ids``, in place of any such column.

    Special tokens are plain text.  Null and empty texts have no ids, repeated rows
    are encoded alike, and an empty table stays empty.
    """
    return docs.withColumn("token_ids", Vocabulary(docs.sparkSession, ranks, pattern).encoded(F.col("text")))


def with_decoded(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the bytes that ``token_ids`` stand for as ``decoded``, in place of any such column; null ids give none."""
    return docs.withColumn("decoded", Vocabulary(docs.sparkSession, ranks, pattern).decoded(F.col("token_ids")))


def ids_digest(ids: Column) -> Column:
    """The number of ids and the SHA-256 digest of the ids as little-endian 32-bit integers; null counts as no ids."""

    @F.arrow_udf("struct<n:long,sha256:string>")
    def digest(column: pa.Array) -> pa.Array:
        found = [ids.values.to_numpy().astype("<u4") if ids.is_valid else np.zeros(0, "<u4") for ids in column]
        return pa.StructArray.from_arrays([pa.array(map(len, found), pa.int64()), pa.array((sha256(ids).hexdigest() for ids in found), pa.string())],
                                          ["n", "sha256"])

    return digest(ids)


def default_ranks() -> bytes:
    """The ranks of the byte-level vocabulary of 50,256 tokens in the folder that the variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, with digests of their ids and of the bytes that these decode to."""
    words = Vocabulary(spark, default_ranks())
    coded = read_table(spark, folder, "documents").select("doc_id", words.encoded(F.col("text")).alias("token_ids"))
    coded = coded.select("doc_id", ids_digest(F.col("token_ids")).alias("ids"), words.decoded(F.col("token_ids")).alias("decoded"))
    return coded.select("doc_id", F.col("ids.n").alias("n_tokens"), F.col("ids.sha256").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
