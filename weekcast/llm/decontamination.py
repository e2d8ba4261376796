"""Benchmark decontamination: find and remove training text that repeats test items.

The normalised word windows of all items form a hash set that every task
holds.  Documents are scanned once: each window of their words is looked up by
hash, and a hit counts only after its words are compared.  The set is broadcast
while it fits ``max_bytes`` of item text; larger benchmarks are dealt into
several sets of that size, one scan each, and their hits are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.spans import replace_spans
from weekcast.llm.text import beside, byte_classes, lower_ascii, read_table, restored, run_hashes, runs, slices, utf8

WORD_BYTES = byte_classes("0123456789abcdefghijklmnopqrstuvwxyz")
HIT = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
FOUND = f"struct<n_words:long,hits:{HIT},item_ids:array<string>>"
_HIT_FIELDS = ("first_word", "end_word", "start", "end")
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BITS = 20


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    count = len(words) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(width if count > 0 else 0):
        total = total * _STEP + words[k : k + count]
    return total


class WindowSet:
    """The word windows of some items, by width and hash, with the items each occurs in."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.windows: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        raw, at = utf8(pa.array([text for _, text in items], pa.string()))
        raw = lower_ascii(raw)
        starts, ends, rows = runs(raw, at, WORD_BYTES)
        hashes = run_hashes(raw, starts, ends)
        bounds = np.searchsorted(rows, np.arange(len(items) + 1))
        for (item, _), low, high in zip(items, bounds, bounds[1:]):
            size = min(width, high - low)
            if not size:
                continue
            words = [raw[s:e].tobytes() for s, e in zip(starts[low:high], ends[low:high])]
            held = self.windows.setdefault(int(size), {})
            for k, key in enumerate(_window_hashes(hashes[low:high], size).tolist()):
                ids = held.setdefault(key, {}).setdefault(b" ".join(words[k : k + size]), set())
                if item is not None:
                    ids.add(item)
        self.marked = {size: self._mark(held) for size, held in self.windows.items()}

    @staticmethod
    def _mark(held: dict[int, dict]) -> np.ndarray:
        marked = np.zeros(1 << _BITS, bool)
        marked[np.fromiter(held, np.uint64, len(held)) >> np.uint64(64 - _BITS)] = True
        return marked

    def scan(self, column: pa.Array) -> list[dict]:
        """What each text of the column shares with the items."""
        raw, at = utf8(column)
        raw = lower_ascii(raw)
        starts, ends, rows = runs(raw, at, WORD_BYTES)
        hashes = run_hashes(raw, starts, ends)
        bounds = np.searchsorted(rows, np.arange(len(column) + 1))
        hits: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for size, held in self.windows.items():
            keys = _window_hashes(hashes, size)
            for k in np.flatnonzero(self.marked[size][keys >> np.uint64(64 - _BITS)]).tolist():
                if rows[k] != rows[k + size - 1] or (texts := held.get(int(keys[k]))) is None:
                    continue
                words = b" ".join(raw[s:e].tobytes() for s, e in zip(starts[k : k + size], ends[k : k + size]))
                if (ids := texts.get(words)) is not None:
                    hits.setdefault(int(rows[k]), []).append((k, k + size))
                    items.setdefault(int(rows[k]), set()).update(ids)
        out = [{"n_words": int(n), "hits": [], "item_ids": []} for n in np.diff(bounds)]
        for row, spans in hits.items():
            low = at[row]
            points = np.cumsum((raw[low : at[row + 1]] & 0xC0) != 0x80)  # code points up to each byte
            for first, end in _joined(spans):
                start, stop = starts[first] - low, ends[end - 1] - low
                out[row]["hits"].append(dict(zip(_HIT_FIELDS, (
                    int(first - bounds[row]), int(end - bounds[row]), int(points[start]) - 1, int(points[stop - 1])))))
            out[row]["item_ids"] = sorted(items[row])
        return out


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping or touching ones made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _scanner(spark: SparkSession, items: list, width: int):
    """A column function that scans texts for the windows of ``items``."""
    shared = spark.sparkContext.broadcast(WindowSet(items, width))
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([(f, pa.int64()) for f in _HIT_FIELDS]))),
                      ("item_ids", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([row for part in slices(column) for row in shared.value.scan(part)], kind)

    return scan.asNondeterministic()


def _merged_hits(hits: Column) -> Column:
    """Hits of several scans in order, overlapping or touching ones made one."""
    def step(done: Column, hit: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.first_word.alias("first_word"), F.greatest(last.end_word, hit.end_word).alias("end_word"),
                          last.start.alias("start"), F.greatest(last.end, hit.end).alias("end"))
        return (F.when((F.size(done) > 0) & (hit.first_word <= F.try_element_at(done, F.lit(-1)).end_word),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(done, F.array(hit))))

    return F.aggregate(F.array_sort(hits), F.array().cast(HIT), step)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                       max_bytes: int = 32 << 20) -> DataFrame:
    """Each document with the benchmark passages it contains.

    ``docs`` needs a ``text`` column, ``benchmark`` has ``item_id`` and ``text``.
    A window is ``width`` consecutive words of an item, or all words of a shorter
    one.  Adds ``n_words``, ``hits`` (disjoint spans in words and in code points,
    end exclusive) and ``item_ids`` (as sorted strings); input columns of these
    names are replaced.  Null and empty texts have no words and no hits; an item
    without words or an empty benchmark hits nothing; an item without an id marks
    words but isn't listed.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hits", "item_ids", "_found")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sets = math.ceil(size / max_bytes) or 1
    found = []
    for k in range(sets):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).collect()
        found.append(_scanner(spark, [tuple(x) for x in part], width)(F.col("text")))
    if sets == 1:
        return docs.withColumn("_found", found[0]).select(*docs.columns, "_found.*")
    scanned = docs.withColumn("_found", F.array(*found))
    return scanned.select(
        *docs.columns, F.col("_found")[0].n_words.alias("n_words"),
        _merged_hits(F.flatten(F.col("_found.hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.col("_found.item_ids")))).alias("item_ids"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, what: str = "documents", width: int = 10) -> DataFrame:
    """The documents without benchmark passages, in the columns of ``docs``.

    ``what`` is ``documents``, to drop every document that holds a passage, or
    ``spans``, to cut the passages out of the text and keep the rest.
    """
    found = find_contamination(beside(docs), benchmark, width)
    if what == "documents":
        return restored(found.where(F.size("hits") == 0), docs)
    if what != "spans":
        raise ValueError("what is 'documents' or 'spans'")
    text = F.when(F.size("hits") > 0, replace_spans(F.col("text"), F.col("hits"), "")).otherwise(F.col("text"))
    return restored(found, docs, text)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h.end_word - h.first_word)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
