"""Writing results as tables.

* ``conform_sink_types`` casts a result to the warehouse types: doubles to
  ``DECIMAL(36,15)`` (rounded half away from zero), whole numbers to
  ``DECIMAL(18,0)``, text to ``VARCHAR(600)``, dates kept.  A value the type
  cannot hold (null, NaN, infinite, too large) fails the job instead of being
  stored as null.
* ``overwrite_table`` creates the table when missing, keeps an existing
  definition, and replaces all rows.  The result is computed in full (written
  to the checkpoint folder) before any old row is removed, so a failing
  computation leaves the previous rows in place and a rerun on the same input
  leaves the same rows.
* ``save_table`` stores an intermediate result as a new version of a Parquet
  table under the session's warehouse folder (shared storage on a cluster), and
  ``saved_table`` reads the newest whole version, so a stop in mid-write leaves
  the version before it in place.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.session import checkpoint_dir

DOUBLE_SINK = T.DecimalType(36, 15)
LONG_SINK = T.DecimalType(18, 0)
TEXT_SINK = "VARCHAR(600)"


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of table ``name`` under ``root`` (default: the session's warehouse folder)."""
    base = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` completely into the checkpoint folder; the returned frame reads from there."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _fits(c: F.Column, limit: float) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(limit))


def conform_sink_types(df: DataFrame) -> DataFrame:
    """Cast every column to its sink type, failing on values the sink cannot hold."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            bad = F.raise_error(F.concat(F.lit(f"{field.name}: value does not fit DECIMAL(36,15): "),
                                         c.cast("string")))
            out.append(F.when(_fits(c, 1e21), c.cast(DOUBLE_SINK)).otherwise(bad.cast(DOUBLE_SINK)).alias(field.name))
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            out.append(c.cast(LONG_SINK).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def sink_ddl(df: DataFrame) -> str:
    """Column list for ``CREATE TABLE``: decimals as cast, strings as ``VARCHAR(600)``."""
    cols = []
    for field in df.schema.fields:
        t = field.dataType
        type_sql = TEXT_SINK if isinstance(t, T.StringType) else t.simpleString().upper()
        cols.append(f"`{field.name}` {type_sql}")
    return ", ".join(cols)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Create table ``name`` if missing (keeping an existing definition) and replace all its rows."""
    location = table_location(spark, name, root)
    ready = _materialize(spark, conform_sink_types(df))
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({sink_ddl(ready)}) USING parquet LOCATION '{location}'")
    columns = spark.table(name).columns
    ready.select(*columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` once, as the newest version of Parquet table ``name``, and return a scan of it.

    ``df`` may read the version before.  Older versions stay until the table's owner removes them.
    """
    version = f"{table_location(spark, name, root)}/{time.time_ns():020d}-{uuid4().hex[:8]}"
    df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def saved_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest version of a table from ``save_table`` that was written to its end, or None."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, name, root)}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = [file.getPath().getParent().toString() for file in found or []]
    return spark.read.parquet(max(versions)) if versions else None


def overwrite_jdbc_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                         properties: dict | None = None) -> None:
    """Replace a warehouse table's rows over JDBC, keeping an existing definition.

    The result is cast to the sink types and computed in full first; Spark then
    truncates the table (``truncate``) instead of dropping it, or creates it
    with the sink column types when it is missing.
    """
    ready = _materialize(spark, conform_sink_types(df))
    types = ", ".join(f"{c.split(' ', 1)[0].strip('`')} {c.split(' ', 1)[1]}" for c in sink_ddl(ready).split(", "))
    writer = (ready.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("truncate", "true").option("createTableColumnTypes", types))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
