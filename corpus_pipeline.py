"""The corpus pipeline: from raw documents to training text as piece ids, in five stages.

Each stage works on all that the stage before it kept, and is written as Parquet
and read again before the next, so a lost executor or a failed stage never
repeats the work of earlier ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import decontamination, pieces, quality, secrets, simhash
from weekcast.llm.text import beside, read_table, restored
from weekcast.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.is_held_out())
    model = quality.fit(read_table(spark, sf_dir, "documents"), labels)
    return restored(quality.with_quality(beside(docs), model).where("score >= 0.7"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, width=4, distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    return decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text; no document goes."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return pieces.with_pieces(docs, pieces.default_model()).withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", hide_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages; each stage's table stays in a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
