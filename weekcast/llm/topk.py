"""Exact top-k search by inner product, with vectors grouped by length.

Blocks of queries meet blocks of rows in tasks of their own.  A task sorts its rows
by length into buckets, longest first.  A vector can only reach a query's k-th best
score so far if its cosine with the query passes a threshold that the score and the
bucket's greatest length give.  Where that exceeds 1 the whole bucket is left out.
A high threshold also bounds each single coordinate, so the query's heaviest
coordinates sort out most vectors; a low one leaves pruning by length alone.  What
remains is multiplied out.

The longest rows of all are searched first, so that every task starts with a score to
beat and returns few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.text import read_table
from weekcast.session import checkpoint_dir

#: Vectors in one bucket, and queries and rows that meet in one task at a time.
BUCKET, QUERIES, ROWS = 1024, 4096, 8192
#: From this cosine on, single coordinates are tested before products are formed.
STEEP = 0.9
#: Coordinates tested per query.
TESTED = 4


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix of doubles, zeros after a short list."""
    lists = lists.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to the smaller id, in that order."""
    order = np.lexsort((ids, -scores, query))
    start = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < k]


class Search:
    """The k best rows for some queries, updated bucket by bucket."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.floor = floor.copy()
        self.query, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.heavy = np.argsort(-np.abs(vectors), axis=1)[:, :TESTED]

    def _possible(self, open_: np.ndarray, cosine: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which vectors can have at least the given cosine with each open query, by single coordinates."""
        unit = vectors / np.maximum(lengths, 1e-12)[:, None]
        out = np.ones((len(open_), len(vectors)), bool)
        own = self.vectors[open_] / self.lengths[open_][:, None]
        for place in self.heavy[open_].T:
            q = own[np.arange(len(open_)), place]
            reach = np.sqrt(np.maximum((1 - cosine**2) * (1 - q**2), 0)) + 1e-9
            out &= unit[:, place].T * np.sign(q)[:, None] >= (cosine * np.abs(q) - reach)[:, None]
        return out

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one bucket of vectors."""
        lengths = np.linalg.norm(vectors, axis=1)
        cosine = self.floor / np.maximum(self.lengths * lengths.max(initial=0), 1e-12)
        open_ = np.flatnonzero((cosine <= 1 + 1e-9) | (self.floor <= 0))
        if not len(open_) or not len(ids):
            return
        steep = open_[(cosine[open_] >= STEEP) & (self.floor[open_] > 0)]
        flat = np.setdiff1d(open_, steep)
        found = []
        if len(flat):
            scores = self.vectors[flat] @ vectors.T
            scores[self.ids[flat][:, None] == ids[None, :]] = -np.inf
            if len(ids) > self.k:
                least = np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
                q, v = np.nonzero(scores >= np.maximum(self.floor[flat], least)[:, None])
            else:
                q, v = np.nonzero(scores >= self.floor[flat][:, None])
            found.append((flat[q], ids[v], scores[q, v]))
        if len(steep):
            q, v = np.nonzero(self._possible(steep, np.minimum(cosine[steep], 1), vectors, lengths))
            scores = np.einsum("ij,ij->i", self.vectors[steep[q]], vectors[v])
            good = (scores >= self.floor[steep[q]]) & (self.ids[steep[q]] != ids[v])
            found.append((steep[q[good]], ids[v[good]], scores[good]))
        query, near, scores = (np.concatenate([old, *new]) for old, new in zip((self.query, self.found, self.scores), zip(*found)))
        real = scores > -np.inf
        query, near, scores = query[real], near[real], scores[real]
        kept = best(query, near, scores, self.k)
        self.query, self.found, self.scores = query[kept], near[kept], scores[kept]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.ids)) == self.k)
        last = np.searchsorted(self.query, full, "right") - 1
        self.floor[full] = np.maximum(self.floor[full], self.scores[last])


def _search(queries: DataFrame, rows: DataFrame, blocks: int, parts: int, width: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): each query's k best rows of every part, if they reach its ``floor``."""
    def dealt(table: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "vector", F.lit(own)), F.lit(count)).cast("int")
        return table.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = Search(asked["vec_id"].to_numpy(), matrix(asked["vector"], width), k, asked["floor"].to_numpy())
        ids, vectors = given["vec_id"].to_numpy(), matrix(given["vector"], width)
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        for low in range(0, len(order) if len(asked) else 0, BUCKET):
            bucket = order[low : low + BUCKET]
            found.add(ids[bucket], vectors[bucket])
        return pa.table([found.ids[found.query], found.found.astype(np.int64), found.scores.astype(np.int64)], ["query_id", "vec_id", "score"])

    left = dealt(queries.toDF(*queries.columns), "block", blocks, "part", parts).groupBy("block", "part")  # toDF: columns of its own
    right = dealt(rows, "part", parts, "block", blocks).groupBy("block", "part")
    return left.cogroup(right).applyInArrow(meet, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product with each query, other than itself.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; sums of
    products must stay below 2**53.  Ties go to the smaller id.  Null ids and
    vectors take no part; a short vector counts as followed by zeros.  Rows repeated
    in full count once.  An empty table or one without queries gives no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), is_query.alias("asks")).dropDuplicates(["vec_id", "vector"]).checkpoint()
    given, asked, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, parts = max(1, -(-asked // QUERIES)), max(1, -(-given // ROWS))
    queries, rows = rows.where("asks").select("vec_id", "vector"), rows.drop("asks")

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(length.desc(), "vec_id").limit(BUCKET)
    first = _search(queries.withColumn("floor", F.lit(float("-inf"))), longest, blocks, 1, width, k)
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("floor"))
    ready = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _search(ready, rows, blocks, parts, width, k).withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows, by inner product of rounded components, of every fiftieth embedding."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(real).select("vec_id", whole.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
