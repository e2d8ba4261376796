"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The scores of an anchor's positives are upper limits.  They cut the scores of all
other rows into disjoint slots, one below each limit.  Every task keeps the best
rows of each slot, and tasks' rows are merged the same way.  The best rows below a
limit are then those of its own slot merged with the ones of all lower slots, so
one pass from the lowest slot up answers the overlapping ranges of all positives.

Anchors and rows meet in blocks: each block of anchors goes to each block of rows,
and a pair of blocks is one product of two matrices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.text import read_table
from weekcast.session import checkpoint_dir

#: Anchors and rows that meet in one task at a time, and anchors multiplied at once.
ANCHORS, ROWS, AT_ONCE = 8192, 4096, 256


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix, zeros after a short list."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest finite scores of each row, ties to the smaller id."""
    floor = np.full(len(scores), -np.inf)
    if scores.shape[1] > k:
        floor = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _against_all(anchors: DataFrame, rows: DataFrame, choose: Callable, k: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score): what ``choose`` keeps of each block of rows for each block of anchors.

    ``choose`` gets a table of anchors, their products with the rows, with -inf for
    the anchor itself, and the rows' labels; it yields each slot with its scores,
    of which the k highest stay.
    """
    asked, given = anchors.count(), rows.count()
    blocks, parts = max(1, -(-asked // ANCHORS)), max(1, -(-given // ROWS))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def dealt(table: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "vector", "label", F.lit(own)), F.lit(count)).cast("int")
        return table.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, labels, vectors = right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], width)
            for first in range(0, len(left), AT_ONCE):
                some = left.slice(first, AT_ONCE)
                own = some["vec_id"].to_numpy()
                scores = _matrix(some["vector"], width) @ vectors.T
                scores[own[:, None] == ids] = -np.inf
                for slot, kept in choose(some, scores, labels):
                    row, column = _best(kept, ids, k)
                    found.append((own[row], np.full(len(row), slot, np.int32), ids[column], kept[row, column]))
        anchor, slot, near, score = map(np.concatenate, zip(*found))
        return pa.table([anchor, slot, near, score.astype(np.int64)], ["anchor_id", "slot", "vec_id", "score"])

    left = dealt(anchors.toDF(*anchors.columns), "block", blocks, "part", parts).groupBy("block", "part")  # toDF: columns of its own
    right = dealt(rows, "part", parts, "block", blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(meet, "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _same_label(anchors: pa.Table, scores: np.ndarray, labels: np.ndarray):
    yield 0, np.where(anchors["label"].to_numpy()[:, None] == labels, scores, -np.inf)


def _slots(least: float) -> Callable:
    def choose(anchors: pa.Table, scores: np.ndarray, labels: np.ndarray):
        limits = anchors["limits"].combine_chunks()
        sizes = limits.value_lengths().to_numpy(zero_copy_only=False)
        upper = np.full((len(anchors), sizes.max(initial=0) + 1), -np.inf)
        upper[np.arange(upper.shape[1]) < sizes[:, None]] = limits.flatten().to_numpy()
        scores = np.where(anchors["label"].to_numpy()[:, None] == labels, -np.inf, scores)
        for slot in range(upper.shape[1] - 1):
            high, low = upper[:, slot, None], upper[:, slot + 1, None]
            yield slot, np.where((scores <= high) & (scores > low) & (100 * scores >= least * high), scores, -np.inf)

    return choose


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers;
    other columns play no part.  A row's score is its inner product with the anchor;
    sums must stay below 2**53.  Positives are an anchor's best rows of its own
    label, negatives the best rows of other labels that score at most as much as the
    positive and at least ``least`` percent of that.  Ties go to the smaller id.

    Rows with a null id, label or vector take no part, and a short vector counts as
    followed by zeros.  Ids are unique but for rows repeated in full, which count once.  An empty table,
    anchors without positives and positives without negatives give no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where("vec_id is not null and label is not null and vector is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("asks"))
    rows = rows.dropDuplicates(["vec_id", "label", "vector"]).checkpoint()
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    near = _against_all(anchors, rows, _same_label, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    limits = near.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_list(F.col("positive_score").cast("double")))).alias("limits"))
    asking = anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")

    below = _against_all(asking, rows, _slots(least), negatives).groupBy("anchor_id", "slot").agg(
        F.collect_list(F.struct((-F.col("score")).alias("under"), "vec_id")).alias("best"))
    upwards = Window.partitionBy("anchor_id").orderBy(F.desc("slot"))
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("best").over(upwards))), 1, negatives)
    ranges = near.join(below, ["anchor_id", "slot"], "left").withColumn("best", merged)
    return ranges.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "negative")).where(
        F.col("negative.under") * -100 >= F.col("positive_score") * least).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.under")).alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, by inner product of rounded components.

    Every seventh row counts under the next label, so that some rows close to an anchor are negatives.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").where(real).select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
