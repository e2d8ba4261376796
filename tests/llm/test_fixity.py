"""The fixity audit against a plain comparison of all records, on archives made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from weekcast.llm import fixity

ROWS = "archive string, offset long, record string, level string, a string"


def trees(spark, folder, *sides):
    for k, rows in enumerate(sides):
        records = spark.createDataFrame([(*row, "x", "y") for row in rows], ROWS)
        yield fixity.write_tree(records.withColumn("digest", fixity.record_digest(F.col("record"))), f"{folder}/{k}")


def test_audit_finds_what_a_full_comparison_finds(spark, tmp_path):
    rng = random.Random(5)
    trusted = {(f"f{k % 3}", k * 9001 + (5 << 32) * (k % 2)): f"record {k}" for k in range(400)}
    trusted |= {("same", k * 50): "r" for k in range(100)} | {(None, 0): "no name", ("f0", None): "no offset", ("lost", 3): "x", ("f1", 7): None}
    replica = {key: rng.choice([said] * 30 + [f"{said}!", ""]) for key, said in trusted.items() if key[0] != "lost" and rng.random() > 0.03}
    replica |= {("f1", 7): "", ("new", 0): "added", (None, 0): "changed"}
    a, b = trees(spark, tmp_path, *[[(*key, said) for key, said in side.items()] for side in (trusted, replica)])
    found = {(r.archive, None if r.offset == -1 else r.offset): r.state for r in fixity.damaged_records(a, b).collect()}
    want = {key: "missing" if key not in replica else "added" if key not in trusted else "changed"
            for key in trusted.keys() | replica.keys() if key not in trusted or key not in replica or trusted[key] != replica[key]}
    assert found == want and {"missing", "added", "changed"} == set(want.values())
    roots = {r.archive: r.records for r in a.where(F.col("level") == fixity.ROOT).collect()}
    assert roots["same"] == 100 and sum(roots.values()) == len(trusted)


def test_repeated_rows_count_and_order_does_not(spark, tmp_path):
    rows = [("f", 0, "a"), ("f", 0, "b"), ("f", 0, "c"), ("f", 90, "d"), ("f", 90, "d")]
    same, back, fewer, other = trees(spark, tmp_path, rows, rows[::-1], rows[:-1], [("f", 0, "a"), ("f", 0, "x"), *rows[2:]])
    assert fixity.damaged_records(same, back).count() == 0
    assert [r.offset for r in fixity.damaged_records(same, fewer).collect()] == [90]
    assert [r.offset for r in fixity.damaged_records(same, other).collect()] == [0]


def test_empty_and_very_long_records(spark, tmp_path):
    none, long, longer = trees(spark, tmp_path, [], [("f", 0, "ä" * 3_000_000)], [("f", 0, "ä" * 3_000_000 + ".")])
    assert fixity.damaged_records(none, none).count() == 0
    assert [r.state for r in fixity.damaged_records(none, long).collect()] == ["added"]
    assert [r.state for r in fixity.damaged_records(long, longer).collect()] == ["changed"]
