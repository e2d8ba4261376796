"""Fixity audit of web archives: hash trees over record offsets show where two replicas differ.

An archive file is a sequence of records, each at its own byte offset.  A tree's
leaves are the digests of the records; each node above them covers a range of
offsets and hashes the nodes within it in offset order; the root covers the
whole file.  A site that keeps a replica builds the tree from its own copy and
sends only the tree.  The audit compares the roots and goes down only where
nodes differ, so files that agree cost one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.session import checkpoint_dir

#: Powers of two: the bytes that a node of each level between records and root covers (64 KiB, 16 MiB, 4 GiB).
RANGES = (16, 24, 32)
ROOT = len(RANGES) + 1


def record_digest(content: Column) -> Column:
    """SHA-256 of a whole record, in hexadecimal digits."""
    return F.sha2(content.cast("binary"), 256)


def _range_start(level: int) -> Column:
    """Where the node of ``level`` that covers the offset ``start`` begins."""
    if level == ROOT:
        return F.lit(0).cast("long")
    return F.shiftleft(F.shiftright("start", RANGES[level - 1]), RANGES[level - 1])


def _leaves(records: DataFrame) -> DataFrame:
    """One node for each archive and offset.

    Where several rows name the same offset, the node hashes their number and the sums of the two halves of
    their digests, which needs no list of them.
    """
    half = lambda first: F.sum(F.conv(F.substring("digest", first, 15), 16, 10).cast("decimal(20,0)"))
    rows = records.select(F.col("archive").cast("string").alias("archive"), F.coalesce("offset", F.lit(-1)).cast("long").alias("start"),
                          F.coalesce("digest", F.lit("")).alias("digest"))
    rows = rows.groupBy("archive", "start").agg(F.count("*").alias("records"), F.min("digest").alias("digest"),
                                                half(1).alias("a"), half(16).alias("b"))
    several = F.sha2(F.concat_ws(" ", "records", "digest", "a", "b").cast("binary"), 256)
    return rows.select("archive", "start", "records", F.when(F.col("records") == 1, F.col("digest")).otherwise(several).alias("digest"))


def write_tree(records: DataFrame, folder: str) -> DataFrame:
    """Build the hash trees of all archives, write them to the new folder ``folder`` and return them.

    ``records`` has ``archive`` (name of the file), ``offset`` (where the record
    begins) and ``digest`` (see ``record_digest``); other columns are ignored.
    The result has one row per node: ``level`` (0: record), ``archive``,
    ``start``, ``records`` and ``digest``.

    Every row counts: a record listed twice differs from one listed once.
    Records without an offset share one leaf at -1, those without an archive
    one tree, and a null digest differs from that of an empty record.  No
    records give no trees.  A node hashes at most 256 nodes below it, or the
    records that begin within 64 KiB.
    """
    spark, nodes = records.sparkSession, _leaves(records)
    for level in range(ROOT + 1):
        nodes.write.parquet(f"{folder}/level={level}")
        nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/level={level}")
        parts = F.transform(F.array_sort(F.collect_list(F.struct("start", "digest"))), lambda n: F.concat_ws(" ", n.start, n.digest))
        nodes = nodes.groupBy("archive", _range_start(min(level + 1, ROOT)).alias("start")).agg(
            F.sum("records").alias("records"), F.sha2(F.array_join(parts, ",").cast("binary"), 256).alias("digest"))
    return spark.read.schema("archive string, start long, records long, digest string, level int").parquet(folder)


def damaged_records(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """The records at which two sets of trees from ``write_tree`` differ.

    One row per archive and offset: ``state`` is ``changed``, ``missing`` (only
    the trusted side has it) or ``added`` (only the replica has it), with both
    digests, null on the side that lacks it.  Levels are compared from the root
    down, each only within the nodes that differ above it.
    """
    checkpoint_dir(trusted.sparkSession)
    differ = None
    for level in range(ROOT, -1, -1):
        sides = []
        for name, tree in (("trusted", trusted), ("replica", replica)):
            side = tree.where(F.col("level") == level).select("archive", "start", F.col("digest").alias(f"{name}_digest"))
            if differ is not None:
                side = side.withColumn("above", _range_start(level + 1))
                above = differ.select(F.col("archive").alias("a"), F.col("start").alias("s"))
                side = side.join(above, F.col("archive").eqNullSafe(F.col("a")) & (F.col("above") == F.col("s")), "left_semi").drop("above")
            sides.append(side)
        left, right = sides[0], sides[1].withColumnsRenamed({"archive": "a", "start": "s"})
        both = left.join(right, F.col("archive").eqNullSafe(F.col("a")) & (F.col("start") == F.col("s")), "full_outer")
        differ = both.where(~F.col("trusted_digest").eqNullSafe(F.col("replica_digest"))).select(
            F.coalesce("archive", "a").alias("archive"), F.coalesce("start", "s").alias("start"), "trusted_digest", "replica_digest")
        if level:
            differ = differ.checkpoint()
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("trusted_digest").isNull(), "added").otherwise("changed")
    return differ.select("archive", F.col("start").alias("offset"), state.alias("state"), "trusted_digest", "replica_digest")
