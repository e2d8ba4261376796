"""The weekly sales feed and its companion tables.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``.  The
feed is read with a declared schema: a missing column or a column of another
type fails the read instead of silently changing results downstream.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.dates import is_monday, monday_before

DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("begin_of_week", T.DateType()),
        T.StructField("category_level_1", T.StringType()),
        T.StructField("category_level_2", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("qty_capped", T.DoubleType()),
        T.StructField("num_sold_items", T.LongType()),
        T.StructField("num_instock_items", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("article_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category_level_1", T.StringType()),
        T.StructField("category_level_2", T.StringType()),
        T.StructField("variant_count", T.IntegerType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

CLUSTER_MAP_SCHEMA = T.StructType(
    [
        T.StructField("category_level", T.StringType()),
        T.StructField("cluster", T.StringType()),
    ]
)

# The date of the delivered feed snapshot, for the jobs that run on it; library functions take the date of their run.
SNAPSHOT_DATE = dt.date(2024, 12, 18)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    found = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        got = found.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(f"{field.name} is {got.dataType.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read a Parquet table and enforce ``schema`` (names and types)."""
    return _check_schema(spark.read.parquet(path), schema, what)


def read_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly sales feed ``demand_weeks`` with its declared schema, every row as loaded."""
    return read_table(spark, table_path(folder, "demand_weeks"), DEMAND_SCHEMA, "demand_weeks")


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article master ``articles``."""
    return read_table(spark, table_path(folder, "articles"), ARTICLES_SCHEMA, "articles")


def read_cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """The static cluster configuration ``cluster_map`` (category_level, cluster)."""
    return read_table(spark, table_path(folder, "cluster_map"), CLUSTER_MAP_SCHEMA, "cluster_map")


def cutoff_monday(as_of: str | dt.date) -> dt.date:
    """First Monday not yet completed on ``as_of``."""
    return monday_before(as_of)


def completed_weeks(df: DataFrame, as_of: str | dt.date, week_col: str = "begin_of_week") -> DataFrame:
    """Rows whose week starts before the Monday of ``as_of``.

    The open week and later weeks drop, and so do rows with a null week.  The
    comparison is a plain literal filter, so it reaches the Parquet scan as a
    pushed filter (and prunes partitions of a feed partitioned by week).
    """
    return df.where(F.col(week_col) < F.lit(cutoff_monday(as_of)))


def quarantine_reason(week_col: str = "begin_of_week") -> Column:
    """``'null_week'``, ``'not_monday'`` or null for a usable week."""
    w = F.col(week_col)
    return F.when(w.isNull(), F.lit("null_week")).when(~is_monday(w), F.lit("not_monday"))


def split_quarantine(df: DataFrame, week_col: str = "begin_of_week") -> tuple[DataFrame, DataFrame]:
    """(clean rows with a Monday week, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", quarantine_reason(week_col))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def read_demand_jdbc(spark: SparkSession, url: str, table: str, as_of: str | dt.date,
                     properties: dict | None = None, partitions: int | None = None,
                     lower_week: str | dt.date | None = None) -> DataFrame:
    """The feed from a warehouse table or view over JDBC, completed weeks only.

    The cut-off filter is pushed into the database query.  With ``partitions``
    and ``lower_week`` the read is split on ``begin_of_week`` into parallel
    range queries (one connection per task).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitions and lower_week is not None:
        reader = (reader.option("partitionColumn", "begin_of_week").option("lowerBound", str(lower_week))
                  .option("upperBound", str(cutoff_monday(as_of))).option("numPartitions", int(partitions)))
    df = reader.load()
    df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DEMAND_SCHEMA.fields])
    return completed_weeks(typed, as_of)
