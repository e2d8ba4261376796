"""The sales feed read as a stream.

Each job keeps its progress in a Structured Streaming checkpoint and writes its
sink per micro-batch so that a replayed batch (after a stop or a lost
executor) rewrites exactly what it wrote before:

* ``category_week_totals``: a streaming aggregation (state in the checkpoint);
  the complete result, one row per category and week, replaces the sink table
  after every batch.  Late rows and corrections simply update their group.
* ``total_curve``: a streaming aggregation per week; after every batch the
  total seasonal curve is recomputed from the weekly sums (a few hundred rows)
  and republished when the series satisfies the decomposition's conditions.
* ``quarantine``: every row goes to exactly one sink, the clean table or the
  quarantine with its reason; each batch writes into its own ``batch_id``
  partition with overwrite, so a replay writes no row twice.
* ``latest_versions``: each batch is merged into a table of one current row per
  (article, week).  It writes the weeks it touches anew, beside the older ones, and
  readers take each week from the last whole batch that has it, so a stop at any
  point loses no row.  The greatest version wins, so batch boundaries and replays
  don't matter.
* ``carried_forecast``: a table of one forecast model per cluster, with the sums of
  the weeks that it has yet to take in.  Each batch writes the table anew from the one
  before; a week enters its cluster's model once its time to arrive is over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules, category_key, relabel_category
from weekcast.functions.dates import is_monday
from weekcast.functions.measures import zero_aware_log_rate
from weekcast.operators.holt_winters import PARAMS, carry_forward, forecast_rows
from weekcast.operators.weekly import MEASURES, category_week_totals as sum_categories, cluster_week_totals, resum
from weekcast.plans.accuracy import RUN_DELAY
from weekcast.plans.forecast import SERIES_MEASURES, cluster_series, fit_valid, skipped_series
from weekcast.plans.quality import latest_versions
from weekcast.plans.total import compute_total_seasonality
from weekcast.session import checkpoint_dir
from weekcast.sinks.tables import save_table, saved_table, table_location
from weekcast.sources.demand import (
    DEMAND_SCHEMA,
    SNAPSHOT_DATE,
    completed_weeks,
    cutoff_monday,
    quarantine_reason,
    read_cluster_map,
    read_demand,
    table_path,
)


#: The forecast models that the stream carries on were fitted at this cut-off.
CARRIED_FROM = dt.date(2023, 12, 18)
#: Days from a week's Monday to the midnight when it enters the models; later rows don't count.
ENTRY_DELAY = 7 + RUN_DELAY

CURVE_SCHEMA = StructType().add("begin_of_week", "date").add("smooth_seasonality", "double")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of the feed table at ``path``, one file or a folder of part files.

    New files are picked up as they land; the limit keeps the first batch of a large table small.
    """
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a plain path for a folder, a pattern for a file too
    return (spark.readStream.schema(DEMAND_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .parquet(pattern))


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def category_week_totals(stream: DataFrame, sink: str, checkpoint: str, rules: Rules = DEFAULT_RELABEL_RULES,
                         available_now: bool = True):
    """Continuously maintained sums and row counts per (category, week), any weekday."""
    rows = stream.where(F.col("begin_of_week").isNotNull()).withColumn(
        "category_level", relabel_category(category_key(), rules))
    agg = rows.groupBy("category_level", "begin_of_week").agg(
        *[F.coalesce(F.sum(m), F.lit(0).cast("long") if m.startswith("num_") else F.lit(0.0)).alias(m)
          for m in MEASURES],
        F.count(F.lit(1)).alias("rows"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _run(writer, checkpoint, available_now)


def total_curve(stream: DataFrame, sink: str, checkpoint: str, as_of: str | dt.date,
                available_now: bool = True):
    """Republish the total seasonal curve after every batch from incrementally summed weeks."""
    weekly = completed_weeks(stream, as_of).groupBy("begin_of_week").agg(
        F.sum("qty_capped").alias("qty_capped"), F.sum("num_instock_items").alias("num_instock_items"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        curve = compute_total_seasonality(batch, as_of).checkpoint(eager=True)
        if curve.take(1):
            curve.write.mode("overwrite").parquet(sink)

    checkpoint_dir(stream.sparkSession)
    writer = weekly.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now)


def quarantine(stream: DataFrame, clean_sink: str, quarantine_sink: str, checkpoint: str,
               available_now: bool = True):
    """Route rows with a null or non-Monday week to quarantine, append the rest to the clean table."""
    def route(batch: DataFrame, batch_id: int) -> None:
        reason = quarantine_reason()
        batch.where(reason.isNull()).write.mode("overwrite").parquet(f"{clean_sink}/batch_id={batch_id}")
        batch.withColumn("reason", reason).where("reason is not null").write.mode("overwrite").parquet(
            f"{quarantine_sink}/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(route), checkpoint, available_now)


def latest_version_updates(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Merge each batch into the keyed table ``sink``, which ``current_versions`` reads: one current row per (article, week)."""
    columns = [f.name for f in DEMAND_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        week = F.col("begin_of_week")
        touched = batch.select(week.alias("_week")).distinct()
        held = current_versions(batch.sparkSession, sink, batch_id).join(touched, week.eqNullSafe(F.col("_week")), "left_semi")
        latest_versions(batch.select(*columns).unionByName(held)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    checkpoint_dir(stream.sparkSession)
    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def current_versions(spark: SparkSession, sink: str, before: int = sys.maxsize) -> DataFrame:
    """The table that ``latest_version_updates`` keeps, as it was before a batch: each week from the last batch that has it."""
    batches = [int(done.getPath().getParent().getName().split("=")[1]) for done in _files(spark, f"{sink}/batch_id=*/_SUCCESS")]
    paths = [f"{sink}/batch_id={batch}" for batch in batches if batch < before]
    if not paths:
        return spark.createDataFrame([], DEMAND_SCHEMA)
    rows = spark.read.schema(StructType([*DEMAND_SCHEMA.fields, StructField("batch_id", LongType())])).option("basePath", sink).parquet(*paths)
    last = rows.groupBy("begin_of_week").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["begin_of_week", "batch_id"], "left_semi").select(*[f.name for f in DEMAND_SCHEMA.fields])


def _model_table(spark: SparkSession, sink: str, before: int = sys.maxsize) -> DataFrame:
    """The models of ``carried_forecast`` as the last whole batch before a batch left them."""
    done = [int(file.getPath().getParent().getName().split("=")[1]) for file in _files(spark, f"{sink}/batch_id=*/_SUCCESS")]
    return spark.read.parquet(f"{sink}/batch_id={max(batch for batch in done if batch < before)}")


def _enter_weeks(models: DataFrame, until: dt.date, as_of: str | dt.date) -> DataFrame:
    """Take each model through the weeks whose rows had until ``until`` to arrive; a week without rows counts as 0."""
    last = min(until - dt.timedelta(days=ENTRY_DELAY), cutoff_monday(as_of) - dt.timedelta(days=7))
    first = F.date_add("last_week", 7)
    weeks = F.when(first <= F.lit(last), F.sequence(first, F.lit(last), F.expr("INTERVAL 7 DAYS"))).otherwise(F.array().cast("array<date>"))
    rates = F.map_from_entries(F.transform("waiting", lambda week: F.struct(
        week["begin_of_week"], zero_aware_log_rate(*[week[measure] for measure in SERIES_MEASURES]))))
    values = F.transform(weeks, lambda week: F.when(F.map_contains_key("_rates", week), F.try_element_at("_rates", week)).otherwise(0.0))
    moved = carry_forward(models.withColumn("_rates", rates).withColumn("_values", values), F.col("_values"))
    return moved.withColumn("waiting", F.filter("waiting", lambda week: week["begin_of_week"] > F.col("last_week"))).drop("_rates", "_values")


def start_models(models: DataFrame, sink: str) -> None:
    """Make fitted models, one per ``cluster``, the ones that ``carried_forecast`` starts from."""
    waiting = F.array().cast("array<struct<begin_of_week:date,qty_capped:double,num_instock_items:bigint>>")
    models.select("cluster", *PARAMS, "last_week", "level", "slope", "season", waiting.alias("waiting")).write.mode(
        "overwrite").parquet(f"{sink}/batch_id=-1")


def carried_forecast(stream: DataFrame, mapping: DataFrame, sink: str, checkpoint: str, as_of: str | dt.date,
                     rules: Rules = DEFAULT_RELABEL_RULES, available_now: bool = True):
    """Carry each cluster's model forward as its weeks become complete, and republish the forecasts after every batch.

    The feed comes in the order of ``loaded_at``.  A week enters in its turn, with the rows loaded up to
    ``ENTRY_DELAY`` days after its Monday, when a later row shows that this time is over.  So batches of any size
    and restarts give the same models.  Weeks from the cut-off of ``as_of`` on stay out.  The newest forecasts are
    table ``forecast`` in ``sink``.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.agg(F.to_date(F.max("loaded_at"))).first()[0]
        held = _model_table(spark, sink, batch_id)
        in_time = F.to_date("loaded_at") < F.date_add("begin_of_week", ENTRY_DELAY)
        rows = batch.where(is_monday("begin_of_week") & (F.col("begin_of_week") < F.lit(cutoff_monday(as_of))) & in_time)
        new = cluster_week_totals(sum_categories(rows, rules, measures=SERIES_MEASURES), mapping, measures=SERIES_MEASURES)
        waiting = resum(held.select("cluster", F.inline("waiting")).unionByName(new.drop("rows")), ["cluster"],
                        measures=SERIES_MEASURES, count_rows=False)
        weeks = waiting.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("begin_of_week", *SERIES_MEASURES))).alias("new"))
        models = held.join(weeks, "cluster", "left").withColumn("waiting", F.coalesce("new", "waiting")).drop("new")
        _enter_weeks(models, seen or CARRIED_FROM, as_of).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        save_table(spark, _carried_rows(_model_table(spark, sink)), "forecast", sink)

    return _run(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def close_weeks(spark: SparkSession, sink: str, as_of: str | dt.date) -> DataFrame:
    """Publish the forecasts with all weeks that are complete by the date ``as_of``, though no later row has shown it.

    The models themselves wait for such a row, so rows that are still under way count in the next batch.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return save_table(spark, _carried_rows(_enter_weeks(_model_table(spark, sink), day, as_of)), "forecast", sink)


def _carried_rows(models: DataFrame) -> DataFrame:
    return forecast_rows(models, ["cluster"]).select("cluster", "begin_of_week", F.expm1("forecast").alias("seasonality"))


def _files(spark: SparkSession, pattern: str) -> list:
    """The status of each file that matches a pattern, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows of a sink in the columns of ``schema``; none if no batch has been written yet."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---- jobs over a folder of tables -------------------------------------------------------------


def _locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """Sink and progress folder of a job on one feed.

    They are the same on every call, so a stopped job goes on where it was, until a
    file that it may have read is replaced or gone: then it starts afresh.
    """
    job, path = f"{name}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}", table_path(folder, "demand_weeks")
    files = {f"{file.getPath()} {file.getLen()} {file.getModificationTime()}"
             for file in [*_files(spark, path), *_files(spark, f"{path}/*.parquet")] if file.isFile()}
    known = saved_table(spark, f"{job}/files")
    seen = known.collect() if known is not None else []
    start = seen[0].start if seen and {row.file for row in seen} <= files else uuid4().hex
    save_table(spark, spark.createDataFrame([(start, file) for file in sorted(files)], "start string, file string"), f"{job}/files")
    place = table_location(spark, f"{job}/{start}")
    return f"{place}/rows", f"{place}/progress"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_stream(spark, table_path(folder, "demand_weeks"))


def stream_category_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into category-week sums; return the sink table after the stream has drained."""
    sink, progress = _locations(spark, "stream_category_week_totals", folder)
    category_week_totals(_feed(spark, folder), sink, progress)
    return spark.read.parquet(sink)


def stream_total_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and keep the total seasonal curve current; return the published curve, if any was valid."""
    sink, progress = _locations(spark, "stream_total_seasonality", folder)
    total_curve(_feed(spark, folder), sink, progress, SNAPSHOT_DATE)
    return read_sink(spark, sink, CURVE_SCHEMA)


def stream_demand_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed through validation; return the clean table."""
    sink, progress = _locations(spark, "stream_demand_quarantine", folder)
    quarantine(_feed(spark, folder), f"{sink}/clean", f"{sink}/quarantine", progress)
    return read_sink(spark, f"{sink}/clean", DEMAND_SCHEMA)


def stream_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the current-version table keyed by article and week."""
    sink, progress = _locations(spark, "stream_latest_versions", folder)
    latest_version_updates(_feed(spark, folder), sink, progress)
    return current_versions(spark, sink)


def stream_cluster_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed through last year's cluster models; return their forecasts from the current cut-off on.

    Clusters without a model go to table ``stream_cluster_forecast_skipped``, with the reason.
    """
    sink, progress = _locations(spark, "stream_cluster_forecast", folder)
    mapping = read_cluster_map(spark, folder)
    if not exists(spark, f"{sink}/batch_id=-1/_SUCCESS"):
        known = F.col("loaded_at") < F.lit(CARRIED_FROM + dt.timedelta(days=RUN_DELAY)).cast("timestamp_ntz")
        series = cluster_series(read_demand(spark, folder).where(known), mapping, CARRIED_FROM)
        save_table(spark, skipped_series(series, ["cluster"]), "stream_cluster_forecast_skipped")
        start_models(fit_valid(series, ["cluster"]), sink)
    carried_forecast(_feed(spark, folder), mapping, sink, progress, SNAPSHOT_DATE)
    return close_weeks(spark, sink, SNAPSHOT_DATE)
