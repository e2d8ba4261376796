"""Vectorised access to text columns: runs of bytes of one class, and a 64-bit hash per run.

Arrow hands a text column to Python as one buffer of UTF-8 bytes.  Splitting
and hashing work on that buffer with numpy, a few megabytes at a time, so no
Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE, WORD, MARK = 0, 1, 2
#: Bytes whose powers are held at once while hashing.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def beside(docs: DataFrame) -> DataFrame:
    """``text`` with the whole row beside it as ``row``, so that columns an operator adds don't meet the caller's."""
    return docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))


def restored(found: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The rows of ``beside(docs)`` that are left, in the columns of ``docs``, with ``text`` as given."""
    return found.select(*(text.alias(name) if name == "text" and text is not None else F.col(f"row.`{name}`").alias(name) for name in docs.columns))


def byte_classes(words: str, marks: bool = False) -> np.ndarray:
    """Class of each byte value: the given ASCII characters and all non-ASCII bytes are word bytes.

    The rest are spaces, or with ``marks`` only white space is and other characters are marks.
    """
    classes = np.full(256, MARK if marks else SPACE, np.uint8)
    classes[list(b" \t\n\r\x0b\x0c")] = SPACE
    classes[list(words.encode())] = WORD
    classes[128:] = WORD
    return classes


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[raw]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row (one more than rows); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(column: pa.Array, limit: int = 4 << 20):
    """The column in consecutive pieces of about ``limit`` bytes, a row never being cut."""
    _, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield column.slice(first, last - first)
        first = last


def runs(raw: np.ndarray, at: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of one class within a row, spaces left out."""
    if not len(raw):
        return (np.zeros(0, np.int64),) * 3
    kind = classes[raw]
    edge = np.ones(len(raw) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[at] = True
    cuts = np.flatnonzero(edge)
    kept = kind[cuts[:-1]] != SPACE
    starts, ends = cuts[:-1][kept], cuts[1:][kept]
    return starts, ends, np.searchsorted(at, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    steps = np.full((2, size), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def run_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; equal runs have equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[last - 1]
        powers, inverse = _powers(BLOCK if high - low <= BLOCK else int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((raw[low:high].astype(np.uint64) + np.uint64(1)) * powers[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    out ^= out >> np.uint64(33)
    out *= _MIX
    return out ^ (out >> np.uint64(29))
