"""Text quality classifier: random-indexing word vectors, pooled, under a small neural network.

Every token has a sparse random index vector drawn from its hash; a word's
vector is the sum of the index vectors seen near it in the fitting sample, so
words used alike get similar vectors without any matrix factorisation.  A
document is the mean of its token vectors.  A two-layer numpy network scores it
and a temperature, fitted on rows it was not trained on, calibrates the score.

As pooling and the first layer are both linear, scoring needs only one row of
hidden values per token, which every task holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import byte_classes, lower_ascii, read_table, run_hashes, runs, slices, utf8
from weekcast.session import checkpoint_dir

TOKEN_BYTES = byte_classes("0123456789abcdefghijklmnopqrstuvwxyz", marks=True)
#: Tokens are hashed to this many rows of the vector table; the last stands for a token repeated at once.
ROWS = 1 << 16
AGAIN = ROWS - 1
#: Nearby tokens on each side that shape a word's vector.
REACH = 2
#: Table rows whose vectors are added up together.
BLOCK = 256


def token_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a column of token lists, one text after another, and the bounds of each text's tokens."""
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))


def token_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of every token of the texts, and the bounds of each text's tokens.

    Tokens are lower-cased words and runs of marks.  A token equal to one of the
    four before it counts as a repeat, whatever it says.
    """
    raw, at = utf8(column)
    raw = lower_ascii(raw)
    starts, ends, rows = runs(raw, at, TOKEN_BYTES)
    hashes = run_hashes(raw, starts, ends)
    tokens = (hashes % np.uint64(AGAIN)).astype(np.int64)
    word = TOKEN_BYTES[raw[starts]] == 1
    for back in range(1, 5):
        same = (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back]) & word[back:]
        tokens[back:][same] = AGAIN
    return tokens, np.searchsorted(rows, np.arange(len(column) + 1))


@lru_cache(maxsize=1)
def index_vectors(size: int, seed: int) -> np.ndarray:
    """The sparse random vector of every table row."""
    rng = np.random.default_rng(seed)
    index = np.zeros((ROWS, size), np.float32)
    places = rng.integers(0, size, (ROWS, 6))
    np.put_along_axis(index, places, rng.choice(np.float32([-1, 1]), (ROWS, 6)), 1)
    return index


def count_pairs(tokens: np.ndarray, bounds: np.ndarray, step: int = 1 << 20):
    """Yields numbered pairs of nearby tokens of one text, in rising order, and how often each comes.

    A pair's number is (place * ROWS + one) * ROWS + other, the place telling on which side and how far away the other is.
    """
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    for low in range(0, len(tokens), step):
        found = []
        for reach in range(1, REACH + 1):
            high = min(low + step, len(tokens) - reach)
            if high <= low:
                continue
            near = text[low:high] == text[low + reach : high + reach]
            left, right = tokens[low:high][near].astype(np.int64), tokens[low + reach : high + reach][near].astype(np.int64)
            found += [((2 * reach - 2) * ROWS + left) * ROWS + right, ((2 * reach - 1) * ROWS + right) * ROWS + left]
        if found:
            yield np.unique(np.concatenate(found), return_counts=True)


def neighbour_sums(pairs: np.ndarray, count: np.ndarray, first: int, size: int, seed: int, step: int = 1 << 17) -> np.ndarray:
    """For the ``BLOCK`` table rows from ``first``, the index vectors of their neighbours, weighed by how often they meet."""
    index, sums = index_vectors(size, seed), np.zeros((BLOCK, size))
    pairs, same = np.unique(pairs, return_inverse=True)
    weight = np.log1p(np.bincount(same, count, len(pairs))).astype(np.float32)
    for low in range(0, len(pairs), step):
        part = pairs[low : low + step]
        starts = np.flatnonzero(np.diff(part // ROWS, prepend=-1))
        weighed = index[part % ROWS] * weight[low : low + step, None]
        np.add.at(sums, part[starts] // ROWS % ROWS - first, np.add.reduceat(weighed, starts, axis=0))
    return sums.astype(np.float32)


def word_vectors(texts: DataFrame, size: int, seed: int) -> np.ndarray:
    """Random-indexing vectors of unit length for all table rows, from the ``tokens`` of the sample texts.

    Pairs are counted where the texts are and added up by blocks of table rows, so what comes back has one size for any sample.
    """
    def count(batches):
        for batch in batches:
            for pairs, times in count_pairs(*token_lists(batch.column(0))):
                block = pairs // ROWS % ROWS // BLOCK
                order = np.argsort(block, kind="stable")
                cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
                parts = np.split(order, cuts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[order][cuts], pa.int32()), pa.array([pairs[p].tobytes() for p in parts], pa.binary()),
                     pa.array([times[p].astype(np.int32).tobytes() for p in parts], pa.binary())], ["block", "pairs", "times"])

    def add_up(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        pairs, times = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])
                        for name, kind in (("pairs", np.int64), ("times", np.int32)))
        return pa.table({"block": pa.array([block], pa.int32()),
                         "sums": pa.array([neighbour_sums(pairs, times, block * BLOCK, size, seed).tobytes()], pa.binary())})

    vectors = index_vectors(size, seed).copy()
    found = texts.select("tokens").mapInArrow(count, "block int, pairs binary, times binary").groupBy("block").applyInArrow(add_up, "block int, sums binary")
    for row in found.toLocalIterator():
        vectors[row.block * BLOCK : (row.block + 1) * BLOCK] += np.frombuffer(row.sums, np.float32).reshape(BLOCK, size)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(table: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """The mean of each text's token rows in ``table``; a text without tokens gets zeros."""
    out = np.zeros((len(bounds) - 1, table.shape[1]))
    for low in range(0, len(tokens), step):
        high = min(low + step, len(tokens))
        texts = np.unique(np.searchsorted(bounds, np.arange(low, high), "right") - 1) if high - low < 64 else np.flatnonzero(
            (bounds[:-1] < high) & (bounds[1:] > low) & (bounds[1:] > bounds[:-1]))
        out[texts] += np.add.reduceat(table[tokens[low:high]], np.maximum(bounds[texts], low) - low, axis=0)
    return out / np.maximum(np.diff(bounds), 1)[:, None]


@dataclass
class Network:
    """score = sigmoid((relu(x W1 + b1) W2 + b2) / temperature)."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, first: np.ndarray) -> np.ndarray:
        """Uncalibrated outputs from the first layer's input sums."""
        return np.maximum(first + self.b1, 0) @ self.w2 + self.b2

    def scores(self, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(first) / self.temperature, -60, 60)))


def train(x: np.ndarray, y: np.ndarray, hidden: int, seed: int, epochs: int = 60) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    net = Network(rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
                  rng.normal(0, (1 / hidden) ** 0.5, hidden), 0.0)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.w1, net.b1, net.w2, np.zeros(1))]
    turn = 0
    for _ in range(epochs):
        used = rng.permutation(used)
        for k in range(0, len(used), 64):
            rows = used[k : k + 64]
            active = np.maximum(x[rows] @ net.w1 + net.b1, 0)
            miss = (1 / (1 + np.exp(-np.clip(active @ net.w2 + net.b2, -60, 60))) - y[rows]) / len(rows)
            back = np.outer(miss, net.w2) * (active > 0)
            turn += 1
            steps = []
            for (mean, square), slope in zip(state, (x[rows].T @ back + 1e-4 * net.w1, back.sum(0), active.T @ miss, miss.sum(keepdims=True))):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                steps.append(0.003 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8))
            net.w1 -= steps[0]
            net.b1 -= steps[1]
            net.w2 -= steps[2]
            net.b2 -= steps[3][0]
    z = net.logits(x[held] @ net.w1)
    grid, good = np.geomspace(0.2, 10, 80), y[held].sum()
    # targets short of 0 and 1, by one made-up row of each class, keep a clean split from ending in certainty
    aim = np.where(y[held] == 1, (good + 1) / (good + 2), 1 / (len(held) - good + 2))
    loss = [(np.logaddexp(0, z / t) - aim * z / t).mean() for t in grid]
    net.temperature = float(grid[int(np.argmin(loss))]) if len(held) else 1.0
    return net


@dataclass
class QualityModel:
    """Hidden-layer sums of every token row, and the network above them."""

    table: np.ndarray
    network: Network

    def score(self, column: pa.Array) -> np.ndarray:
        return np.concatenate([self.network.scores(pooled(self.table, *token_rows(part))) for part in slices(column)] or [np.zeros(0)])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, size: int = 96, hidden: int = 24, seed: int = 7) -> QualityModel:
    """Learn the classifier from labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left
    out).  The fitting sample is the ``max_rows`` labelled rows of smallest id
    hash, with their whole texts; the driver holds one vector for each.  Raises
    ValueError if the sample lacks good texts, bad texts or any words, as there
    is nothing to learn then.
    """
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id"), F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)

    @F.arrow_udf("array<int>")
    def tokens(column: pa.Array) -> pa.Array:
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32())) for found, bounds in map(token_rows, slices(column))]
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    checkpoint_dir(docs.sparkSession)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", tokens("text").alias("tokens")).checkpoint()
    vectors = word_vectors(sample, size, seed)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def pool(column: pa.Array) -> pa.Array:
        means = pooled(shared.value, *token_lists(column))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(means) + 1) * size, pa.int32()), pa.array(means.ravel()))

    rows = sample.select("doc_id", "quality", pool("tokens").alias("mean")).toArrow().combine_chunks().sort_by("doc_id")
    shared.destroy()
    good = rows["quality"].to_numpy()
    x = rows["mean"].combine_chunks().flatten().to_numpy().reshape(len(rows), size)
    if len(np.unique(good)) < 2 or not x.any():
        raise ValueError(f"no quality to learn from {len(rows)} labelled documents: texts of both labels are needed")
    spread = x.std(0) + 1e-3
    network = train(x / spread, good.astype(float), hidden, seed)
    return QualityModel((vectors / spread @ network.w1).astype(np.float32), network)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the calibrated probability from 0 to 1 that ``text`` is good, in place of any such column.

    The whole text counts; null and empty texts get the score of a text without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column), pa.float64())

    return docs.withColumn("score", score.asNondeterministic()(F.col("text")))


def is_held_out() -> Column:
    """Whether a document belongs to the fixed quarter of ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return with_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
