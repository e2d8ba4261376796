"""The weekly refresh: both output tables from one read of the completed weeks.

1. One scan of the feed, cut at the completed weeks, summed at the raw
   (level 1, level 2, week) grain.  This aggregate (categories x weeks rows,
   independent of the number of articles) is written to the checkpoint
   folder and feeds both outputs; sums of sums equal the sums of the rows.
2. Rows with a null or non-Monday week are written to ``demand_quarantine``.
3. The total seasonal curve replaces table ``seasonality_total``, the cluster
   forecast replaces ``seasonality_cluster``, and clusters the forecast skips
   go to ``seasonality_cluster_skipped``.  Each result is complete before its
   table is replaced, so a rerun or a restart leaves the same rows.  A result
   that can't be computed keeps its table's previous rows and is reported.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.weekly import pair_week_totals
from weekcast.plans.clustering import learn_clusters
from weekcast.plans.forecast import compute_cluster_forecast
from weekcast.plans.total import compute_total_seasonality, series_fault, total_weekly_series
from weekcast.session import checkpoint_dir
from weekcast.sinks.tables import conform_sink_types, overwrite_table, save_table, saved_table
from weekcast.sinks.versions import Versions
from weekcast.sources.demand import (
    SNAPSHOT_DATE,
    completed_weeks,
    read_cluster_map,
    read_demand,
    split_quarantine,
)

TOTAL_TABLE = "seasonality_total"
CLUSTER_TABLE = "seasonality_cluster"
SKIPPED_TABLE = "seasonality_cluster_skipped"
QUARANTINE_TABLE = "demand_quarantine"
FAILURES_TABLE = "refresh_failures"
SUMS_TABLE = "weekly_sums_by_run"

#: Dates of the runs from stored sums.
LOAD_RUNS = (dt.date(2024, 10, 2), dt.date(2024, 11, 6), dt.date(2024, 12, 18))


def shared_weekly_input(spark: SparkSession, demand: DataFrame, as_of) -> DataFrame:
    """Completed-week sums at the raw level grain, materialised once for both outputs."""
    checkpoint_dir(spark)
    agg = pair_week_totals(completed_weeks(demand, as_of), measures=("qty_capped", "num_instock_items"))
    return agg.checkpoint(eager=True)


def refresh_results(spark: SparkSession, demand: DataFrame, cluster_map: DataFrame | None, as_of: str | dt.date,
                    root: str | None = None) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """(new rows by table, reason by table that can't be computed); no table is touched.

    Without a ``cluster_map`` the clusters are learned from the sales.
    """
    weekly = shared_weekly_input(spark, demand, as_of)
    results, failures = {}, {}
    if fault := series_fault(total_weekly_series(weekly, as_of)):
        failures[TOTAL_TABLE] = fault
    else:
        results[TOTAL_TABLE] = compute_total_seasonality(weekly, as_of)
    mapping = learn_clusters(spark, weekly, as_of) if cluster_map is None else cluster_map
    forecast, skipped = compute_cluster_forecast(weekly, mapping, as_of)
    save_table(spark, skipped, SKIPPED_TABLE, root)
    forecast = forecast.select("begin_of_week", "seasonality", "cluster").checkpoint()
    if forecast.isEmpty():
        failures[CLUSTER_TABLE] = f"every cluster was skipped, see {SKIPPED_TABLE}"
    else:
        results[CLUSTER_TABLE] = forecast
    save_table(spark, spark.createDataFrame(list(failures.items()), "table string, reason string"), FAILURES_TABLE, root)
    for table, reason in failures.items():
        logging.getLogger(__name__).error("%s keeps its previous rows: %s", table, reason)
    return results, failures


def run_weekly_refresh(spark: SparkSession, demand: DataFrame, cluster_map: DataFrame | None,
                       as_of: str | dt.date, root: str | None = None) -> DataFrame:
    """Replace both output tables and return them read back as (table, cluster, begin_of_week, value).

    A result that can't be computed leaves its table as it was, doesn't keep the
    other from being replaced, and is reported with its reason in
    ``refresh_failures`` and the log.
    """
    _clean, bad = split_quarantine(demand)
    save_table(spark, bad, QUARANTINE_TABLE, root)
    results, _failures = refresh_results(spark, demand, cluster_map, as_of, root)
    for table, rows in results.items():
        overwrite_table(spark, rows, table, root)
    return published_tables(spark)


def in_one_table(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both output tables in one, as (table, cluster, begin_of_week, value); a table not yet made has no rows."""
    parts = [spark.createDataFrame([], "table string, cluster string, begin_of_week date, value decimal(36,15)")]
    for name, cluster, value in ((TOTAL_TABLE, F.lit(None), "smooth_seasonality"), (CLUSTER_TABLE, F.col("cluster"), "seasonality")):
        if name in tables:
            parts.append(tables[name].select(F.lit(name).alias("table"), cluster.cast("string").alias("cluster"),
                                             "begin_of_week", F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def published_tables(spark: SparkSession) -> DataFrame:
    """What both output tables hold now, in one."""
    return in_one_table(spark, {name: spark.table(name) for name in (TOTAL_TABLE, CLUSTER_TABLE) if spark.catalog.tableExists(name)})


# ---- runs published as versions ---------------------------------------------------------------


def known_on(demand: DataFrame, run_date: dt.date) -> DataFrame:
    """The rows that had been loaded when ``run_date`` began."""
    return demand.where(F.col("loaded_at") < F.lit(run_date).cast("timestamp_ntz"))


def publish_refresh(spark: SparkSession, versions: Versions, demand: DataFrame, cluster_map: DataFrame | None, as_of: str | dt.date) -> int:
    """Run the weekly job and publish both tables as one version, whose number it returns.

    A table that can't be computed is taken over from the version that readers see,
    and the reason is in ``refresh_failures`` beside the versions.
    """
    results, failures = refresh_results(spark, demand, cluster_map, as_of, versions.root)
    kept = {table: rows for table, rows in versions.read().items() if table in failures}
    return versions.publish({table: conform_sink_types(rows) for table, rows in results.items()} | kept)


def refresh_on_dates(spark: SparkSession, versions: Versions, runs: Iterable[tuple[dt.date, DataFrame, DataFrame | None]]) -> DataFrame:
    """Make the weekly runs of some dates in turn; (run_date, table, cluster, begin_of_week, value) as published after each.

    A run has its date, the feed, of which it sees what had been loaded by then, and
    the cluster map, or None to learn the clusters.
    """
    after = []
    for run_date, demand, cluster_map in runs:
        publish_refresh(spark, versions, known_on(demand, run_date), cluster_map, run_date)
        after.append(in_one_table(spark, versions.read()).select(F.lit(run_date).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, after)


# ---- runs from stored sums --------------------------------------------------------------------


def store_new_loads(spark: SparkSession, demand: DataFrame, run_date: dt.date, root: str) -> DataFrame:
    """Sums per load, category levels and week of all rows loaded before ``run_date``.

    Only rows that no earlier run could see are read; the filter on ``loaded_at``
    reaches the scan.  They are stored under the date of the run, so one that is
    repeated, or restarted after a stop, replaces its own sums.  ``rows`` counts what
    each run read, rows without a week included.
    """
    stored = saved_table(spark, SUMS_TABLE, root)
    since = None if stored is None else stored.where(F.col("run_date") < F.lit(run_date)).agg(F.max("run_date")).first()[0]
    new = known_on(demand, run_date)
    if since is not None:
        new = new.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
    sums = pair_week_totals(new, measures=("qty_capped", "num_instock_items")).withColumn("run_date", F.lit(run_date))
    if stored is not None:
        sums = stored.where(F.col("run_date") != F.lit(run_date)).unionByName(sums)
    return save_table(spark, sums, SUMS_TABLE, root).where(F.col("run_date") <= F.lit(run_date))


def refresh_from_loads(spark: SparkSession, versions: Versions, demand: DataFrame, cluster_map: DataFrame | None, run_date: dt.date) -> int:
    """Run the weekly job from stored sums and the rows loaded since the run before; the version published."""
    return publish_refresh(spark, versions, store_new_loads(spark, demand, run_date, versions.root), cluster_map, run_date)


# ---- jobs over a folder of tables -------------------------------------------------------------


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly job and return both replaced tables."""
    return run_weekly_refresh(spark, read_demand(spark, folder), read_cluster_map(spark, folder), SNAPSHOT_DATE)


def refresh_from_new_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Three weekly runs that each read only the rows loaded since the one before; both tables after each run."""
    versions, after = Versions(spark, f"{checkpoint_dir(spark)}/refresh-{uuid4().hex}"), []
    for run_date in LOAD_RUNS:
        refresh_from_loads(spark, versions, read_demand(spark, folder), read_cluster_map(spark, folder), run_date)
        after.append(in_one_table(spark, versions.read()).select(F.lit(run_date).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, after).withColumn("value", F.col("value").cast("double"))


def sink_typed_total(spark: SparkSession, folder: str) -> DataFrame:
    """The total seasonal curve cast to the warehouse sink types."""
    return conform_sink_types(compute_total_seasonality(read_demand(spark, folder), as_of=SNAPSHOT_DATE))


def overwrite_forecast_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cluster forecast twice into table ``seasonality_cluster``; the table holds one copy."""
    for _ in range(2):
        result, _skipped = compute_cluster_forecast(read_demand(spark, folder), read_cluster_map(spark, folder), as_of=SNAPSHOT_DATE)
        table = overwrite_table(spark, result.select("begin_of_week", "seasonality", "cluster"), CLUSTER_TABLE)
    return table.select("begin_of_week", "seasonality", F.col("cluster").cast("string"))
