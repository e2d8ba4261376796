"""SimHash near-duplicates by the generalised pigeonhole principle.

Two 64-bit fingerprints within ``distance`` bits must, for any split of the
bits into parts and any part thresholds that sum to ``distance - parts + 1``,
lie within the threshold of some part.  Bits that vary together share a part,
and dynamic programming picks the number of parts and their thresholds from the
number of candidates that the value counts of all fingerprints predict.  Each
fingerprint is then dealt out under every part value within the threshold, and
those that meet are compared bit by bit.
"""

from __future__ import annotations

from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.text import read_table
from weekcast.session import checkpoint_dir

SEED = 42
#: Members of one key compared in one task; larger keys are dealt out as pairs of blocks of this size.
BLOCK = 8192
#: Cost of dealing out one row, in fingerprint comparisons.
ROW_COST = 200
#: Shingles hashed at once.
_CHUNK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    count, digest = len(words) - width + 1, xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, count, _CHUNK):
        spans = zip(starts[k : min(k + _CHUNK, count)].tolist(), ends[k + width - 1 : k + width - 1 + _CHUNK].tolist())
        hashes = np.array([digest(line[s:e], SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int = 4) -> DataFrame:
    """``docs`` with the SimHash of ``text`` as the long column ``fingerprint``, in place of any such column.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case; shingles of ``width`` words, repeats included, vote on each bit.  A
    shorter text is one shingle; null, empty and blank texts have fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint((x.as_py() or "").encode(), width) for x in column], pa.int64())

    return docs.withColumn("fingerprint", simhash.asNondeterministic()(F.col("text")))


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of near-equal size, strongly correlated bits sharing one.

    ``together[i, j]`` is the share of fingerprints with both bits set.
    """
    share = together.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    strength = np.abs(together - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts):
        size = 64 * (k + 1) // parts - 64 * k // parts
        block = strength[np.ix_(left, left)] - np.eye(len(left))
        group = [left[int(block.sum(1).argmax())]]
        while len(group) < size:
            rest = [b for b in left if b not in group]
            group.append(rest[int(strength[np.ix_(rest, group)].sum(1).argmax())])
        groups.append(sorted(group))
        left = [b for b in left if b not in group]
    return groups


def thresholds(sizes: list[int], squares: list[float], count: float, distance: int) -> tuple[float, list[int]]:
    """The cheapest part thresholds that miss no pair within ``distance``; -1 leaves a part out.

    ``squares`` has the sum of squared value counts of each part: within one
    part, that many pairs share a value, and no fixed bit change makes more
    pairs meet.  The thresholds, each plus one, sum to ``distance + 1``.
    """
    best = {0: (0.0, [])}
    for size, pairs in zip(sizes, squares):
        step = {}
        for used, (cost, chosen) in best.items():
            for units in range(distance + 2 - used):
                near = sum(comb(size, k) for k in range(units))
                total = cost + near * (count * ROW_COST + pairs / 2)
                if used + units not in step or total < step[used + units][0]:
                    step[used + units] = (total, [*chosen, units - 1])
        best = step
    return best[distance + 1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _mask(bits) -> int:
    return _signed(sum(1 << b for b in bits))


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """The share of all fingerprints that have bits i and j set, for every i and j."""
    def count(batches):
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            for k in range(0, len(bits), 1 << 16):
                total += bits[k : k + (1 << 16)].T @ bits[k : k + (1 << 16)]
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(4097)), pa.array([*total.ravel(), rows], pa.float64())],
                                         ["cell", "n"])

    cells = dict(prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect())
    return np.array([cells.get(k, 0.0) for k in range(4096)]).reshape(64, 64) / max(cells.get(4096, 0.0), 1.0)


def plan_parts(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, as (bits, threshold), for the distinct fingerprints ``prints``."""
    together = _bit_pairs(prints)
    choices = {m: correlated_parts(together, m) for m in range(2, distance + 2)} if distance else {1: [list(range(64))]}
    values = F.array(*[F.struct(F.lit(m * 100 + i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(bits))).alias("value"))
                       for m, groups in choices.items() for i, bits in enumerate(groups)])
    counts = prints.select(F.explode(values).alias("v")).groupBy("v.part", "v.value").count()
    stats = {r.part: (r.pairs, r.n) for r in counts.groupBy("part").agg(
        F.sum(F.col("count").cast("double") ** 2).alias("pairs"), F.sum("count").alias("n")).collect()}
    plans = []
    for m, groups in choices.items():
        found = [stats.get(m * 100 + i, (0.0, 0)) for i in range(m)]
        plans.append((*thresholds([len(g) for g in groups], [p for p, _ in found], found[0][1], distance), groups))
    _, chosen, groups = min(plans, key=lambda p: p[0])
    return [(bits, t) for bits, t in zip(groups, chosen) if t >= 0]


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance  # of a signed number it counts the absolute value's bits


def linked_pairs(prints: np.ndarray, distance: int) -> np.ndarray:
    """Pairs (fingerprint, representative) that connect what links within ``distance`` connect.

    At most one pair per fingerprint, so a dense group costs no more output than a sparse one.
    """
    step, linked = 256, np.zeros(len(prints), bool)
    for k in range(0, len(prints), step):
        linked[k : k + step] = _near(prints[k : k + step, None], prints[None, :], distance).sum(1) > 1
    left, out = prints[linked], []
    while len(left):
        seed, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = np.zeros(len(left), bool)
            for k in range(0, len(front), step):
                rest = np.flatnonzero(~hit)
                hit[rest[_near(front[k : k + step, None], left[None, rest], distance).any(0)]] = True
            front, left = left[hit], left[~hit]
            out.append(np.column_stack([front, np.full(len(front), seed)]))
    return np.concatenate(out) if out else np.zeros((0, 2), prints.dtype)


def _compare(distance: int):
    """Reads rows (key, fingerprint) in key order; yields the links within each key."""
    def pairs(keys: np.ndarray, prints: np.ndarray):
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        sizes = np.diff(bounds)
        for low, size in zip(bounds[:-1][sizes > 64], sizes[sizes > 64]):
            yield linked_pairs(np.unique(prints[low : low + size]), distance)
        small = np.repeat(sizes <= 64, sizes)
        keys, prints = keys[small], prints[small]
        for k in range(1, min(64, len(keys))):
            same = keys[k:] == keys[:-k]
            if not same.any():
                break
            near = np.flatnonzero(same & _near(prints[k:], prints[:-k], distance) & (prints[k:] != prints[:-k]))
            yield np.column_stack([prints[near + k], prints[near]])

    def compare(batches):
        held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                held_keys, held_prints = np.concatenate([held_keys, keys]), np.concatenate([held_prints, prints])
                whole = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0  # the last key may go on
            else:
                whole = len(held_keys)
            for found in pairs(held_keys[:whole], held_prints[:whole]) if whole else ():
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
            held_keys, held_prints = held_keys[whole:], held_prints[whole:]

    return compare


def candidate_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``distance`` bits of each other."""
    parts = plan_parts(prints, distance)
    probes = [F.struct(F.lit(k).alias("part"), F.lit(_mask(bits)).alias("mask"), F.lit(_mask(flip)).alias("flip"))
              for k, (bits, t) in enumerate(parts) for n in range(t + 1) for flip in combinations(bits, n)]
    dealt = prints.select("fingerprint", F.explode(F.array(*probes)).alias("p")).select(
        F.xxhash64("p.part", F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip"))).alias("key"),
        "fingerprint")
    large = dealt.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).checkpoint()
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = dealt.join(large, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other).select(
            F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
                F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"), "fingerprint")
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compare(distance), "a long, b long"))


def _grouped(docs: DataFrame, width: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their fingerprints, and (fingerprint, least, root), ``root`` naming the group of each fingerprint."""
    checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs, width).drop("text").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(candidate_links(prints, distance)).toDF("fingerprint", "root")
    return marked, prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Equal fingerprints, such as those of all empty texts, are linked
    like any others.  Repeated rows stay repeated; null ids never name a
    component unless it has no other.
    """
    marked, joined = _grouped(docs.select("doc_id", "text"), width, distance)
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    names = joined.join(least, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``, once if it is repeated.

    Different texts under one id, or without an id, are documents of their own.
    """
    keys = {"_none": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("text")}
    marked, joined = _grouped(docs.select("doc_id", "text", keys["_text"].alias("_text")), width, distance)
    first = F.min(F.struct(keys["_none"].alias("_none"), keys["_id"].alias("_id"), "_text")).alias("first")
    kept = marked.join(joined.select("fingerprint", "root"), "fingerprint").groupBy("root").agg(first).select("first.*")
    return docs.withColumns(keys).join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
