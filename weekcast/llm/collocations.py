"""Phrase collocations: phrases of two to four words whose parts mostly occur together.

Each word of a text leads one window: itself and the three words after it, empty
after the end of its piece of text.  Only these longest windows are counted.  A
phrase's count is the sum over all windows that begin with it, so one ROLLUP over
the columns of the window gives the counts of every length.

Most windows of a text occur once and no frequent phrase begins with them.  A
first pass therefore counts all phrases in a fixed number of buckets, and a window
ends where its beginning falls into a bucket below the least count.  All occurrences
of a phrase that reaches the least count remain, as its own beginnings reach it too;
a window that ends at once still counts as a word of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.text import MARK, SPACE, WORD, lower_ascii, read_table, run_hashes, runs, slices, utf8
from weekcast.session import checkpoint_dir

LONGEST = 4
WINDOW = [f"w{k + 1}" for k in range(LONGEST)]
#: Phrases are counted in 2**28 buckets, up to 255 from one row, and sent in chunks of 2**16 buckets.
BUCKET_BITS, CHUNK_BITS, FULL = 28, 16, 255
#: Bytes of text that are counted at once, and counted buckets that a task holds before it sends them.
SLICE, HELD = 1 << 19, 1 << 22
_TURN = np.uint64(0x9E3779B97F4A7C15)
#: Parts of a text that each get a window table of their own to rank in.
SHARES = 64

CLASSES = np.full(256, WORD, np.uint8)
CLASSES[list(b" \t")] = SPACE
CLASSES[list(b".,;:!?\n\x0b\x0c\r")] = MARK


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes, start, end and row of each word, and whether another follows in its piece."""
    raw, at = utf8(texts)
    raw = lower_ascii(raw)
    starts, ends, row = runs(raw, at, CLASSES)
    word = CLASSES[raw[starts]] == WORD
    follows = np.zeros(len(starts), bool)
    follows[:-1] = word[:-1] & word[1:] & (row[:-1] == row[1:])
    return raw, starts[word], ends[word], row[word], follows[word]


def _phrases(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, follows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two, and so on: where the phrases of that length start, and their buckets."""
    hashes = run_hashes(raw, starts, ends)
    first, key = np.arange(len(hashes)), hashes
    for k in range(LONGEST):
        if k:
            goes_on = follows[first + k - 1]
            first = first[goes_on]
            key = (key[goes_on] * _TURN) ^ hashes[first + k]
        yield first, ((key * _TURN) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _chunks(buckets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    place, count = np.unique(np.concatenate(buckets), return_counts=True)
    chunk, first = np.unique(place >> CHUNK_BITS, return_index=True)
    split = lambda values: [part.tobytes() for part in np.split(values, first[1:])]
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(chunk.astype(np.int32)), "places": pa.array(split(place.astype(np.uint16)), pa.binary()),
                                      "counts": pa.array(split(np.minimum(count, FULL).astype(np.uint8)), pa.binary())})


def fill_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, places, counts): how many phrases fell into each bucket."""
    found, held = [], 0
    for batch in batches:
        for texts in slices(batch["text"], SLICE):
            raw, starts, ends, _, follows = _words(texts)
            found += [bucket.astype(np.int32) for _, bucket in _phrases(raw, starts, ends, follows)]
            held += sum(map(len, found[-LONGEST:]))
            if held > HELD:
                yield from _chunks(found)
                found, held = [], 0
    if held:
        yield from _chunks(found)


def common_buckets(docs: DataFrame, min_count: int) -> np.ndarray:
    """One bit per bucket, in a fixed number of bytes: whether what fell into it reaches ``min_count``."""
    least = min(min_count, FULL)

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CHUNK_BITS, np.int64)
        for batch in batches:
            for places, counts in zip(batch["places"], batch["counts"]):
                total[np.frombuffer(places.as_py(), np.uint16)] += np.frombuffer(counts.as_py(), np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(total >= least).tobytes()]})

    counted = docs.select("text").mapInArrow(fill_buckets, "chunk int, places binary, counts binary")
    out = np.zeros((1 << (BUCKET_BITS - CHUNK_BITS), 1 << (CHUNK_BITS - 3)), np.uint8)
    for chunk, bits in counted.groupBy("chunk").applyInArrow(add, "chunk int, bits binary").collect():
        out[chunk] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def count_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, w1..w4, n): the longest windows and how often they occur, null after their end."""
    shared = docs.sparkSession.sparkContext.broadcast(common_buckets(docs, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in slices(batch["text"], SLICE):
                raw, starts, ends, row, follows = _words(texts)
                offsets = np.append(0, np.cumsum(ends - starts))
                words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[CLASSES[raw] == WORD])])
                words = words.dictionary_encode()
                langs = batch["lang"].slice(first, len(texts)).dictionary_encode()
                first += len(texts)
                ids, leads, goes_on = words.indices.to_numpy(), [], np.ones(len(starts), bool)
                for k, (place, bucket) in enumerate(_phrases(raw, starts, ends, follows)):
                    common = (shared.value[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 == 1
                    place = place[common & goes_on[place]]
                    goes_on = np.zeros(len(starts), bool)
                    goes_on[place] = True
                    leads.append(np.full(len(starts), -1, np.int32))
                    leads[k][place] = ids[place + k]
                table = pa.table([langs.indices.take(pa.array(row)), *leads], ["lang", *WINDOW])
                table = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                column = lambda name, values: values.take(pc.if_else(pc.less(table[name], 0), None, table[name])).cast(pa.string()).combine_chunks()
                first_word, *others = (column(name, words.dictionary) for name in WINDOW)
                window = pc.binary_join_element_wise(first_word.fill_null(""), *others, " ", null_handling="skip")  # rows of nulls alone would go
                yield pa.RecordBatch.from_arrays([column("lang", langs.dictionary), window, table["count_all"].combine_chunks()], ["lang", "window", "n"])

    counted = docs.mapInArrow(count, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = F.split("window", " ")
    return counted.select("lang", *(F.nullif(F.get(words, F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(WINDOW)), "n")


def frequent_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, size, phrase, f): phrases of one to four words with at least ``min_count`` occurrences.

    A row of size 0 per language has the number of all its words.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sums = count_windows(docs, min_count).rollup("lang", *WINDOW).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    size = LONGEST - F.length(F.replace(F.bin("left_out"), F.lit("0"), F.lit("")))
    last = F.coalesce(*reversed([F.when(size == k + 1, F.col(name)) for k, name in enumerate(WINDOW)]))
    return sums.withColumn("size", size).where((F.col("size") == 0) | (last.isNotNull() & (F.col("f") >= min_count))).select(
        "lang", "size", F.concat_ws(" ", *WINDOW).alias("phrase"), "f")


def collocations(docs: DataFrame, min_count: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of two to four words.

    ``docs`` has ``text`` and ``lang``; other columns play no part.  Words are
    lower-cased in A-Z and end at spaces and tabs; phrases don't go over ``.,;:!?``
    or line ends.  A phrase with ``a`` occurrences is cut into two parts with ``l``
    and ``r`` occurrences, where that scores least: ``floor(2000000 a / (l + r))``.
    A phrase goes if a longer one that holds it has ``covered`` percent of its
    occurrences.  Ties go to more occurrences, then to the first phrase by bytes.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count as often as they stand; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    frequent = frequent_phrases(docs, min_count).checkpoint()
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    phrases = frequent.where("size > 1").withColumnRenamed("f", "a")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).selectExpr(
        "*", "substring_index(phrase, ' ', k) first", "substring_index(phrase, ' ', k - size) rest")
    parts = frequent.where("size between 1 and 3")
    cuts = cuts.join(parts.selectExpr("lang", "phrase first", "f l"), ["lang", "first"]).join(
        parts.selectExpr("lang", "phrase rest", "f r"), ["lang", "rest"])
    cuts = cuts.withColumn("both", exact("l") + exact("r")).withColumn("whole", exact("a") * 2_000_000).withColumn("score", F.expr("whole div both"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: F.concat_ws(" ", F.slice(words, k, n)))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)).alias("share"))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(frequent.where("size = 0").selectExpr("lang", "f n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
