"""How good past cluster forecasts were, the ranges that follow for the current one, and why forecasts changed.

Past runs are made again from the rows that had arrived by then.  A run is one more
key of the series, so all runs share one scan of the feed, one gap fill and one fit:
the feed is summed by the first run that sees a row, and a run's weekly sums are the
sums of all rows first seen by it or an earlier one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules
from weekcast.operators.holt_winters import PARAMS, forecast_rows
from weekcast.operators.weekly import resum, sum_or_zero, with_category
from weekcast.plans.categories import FORECAST_HISTORY_FROM
from weekcast.plans.forecast import (
    HORIZON,
    PERIOD,
    SERIES_MEASURES,
    cluster_series,
    compute_cluster_forecast,
    fit_valid,
    flag_series,
    gap_filled_series,
    skipped_series,
)
from weekcast.session import checkpoint_dir
from weekcast.sinks.tables import save_table
from weekcast.sources.demand import SNAPSHOT_DATE, cutoff_monday, read_cluster_map, read_demand

#: Cut-off Mondays of the runs that are scored: one a quarter, the first with two and a half years of history.
PAST_CUTOFFS = [dt.date(2018, 7, 2) + dt.timedelta(days=91 * k) for k in range(25)]
#: Cut-off Mondays of the weekly runs whose changes are explained.
WEEKLY_CUTOFFS = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * k) for k in range(51)]
#: A weekly run starts this many days after its cut-off Monday, at midnight.
RUN_DELAY = 2
#: Weeks ahead that are scored together, by the last of them.
HORIZONS = {13: "1-13", 26: "14-26", 52: "27-52", 104: "53-104"}


def run_series(demand: DataFrame, mapping: DataFrame, cutoffs: Sequence[dt.date], delay: int = RUN_DELAY,
               since: dt.date = FORECAST_HISTORY_FROM, rules: Rules = DEFAULT_RELABEL_RULES) -> DataFrame:
    """Gap-filled weekly series per ``cutoff`` and cluster, as ``cluster_series`` gives them for each run alone.

    A run sees the weeks before its cut-off, in rows loaded before the midnight ``delay`` days after it.
    """
    runs = sorted(cutoffs)
    loaded = F.to_date("loaded_at").alias("loaded_on")
    daily = demand.where((F.col("begin_of_week") >= F.lit(since)) & (F.col("begin_of_week") < F.lit(runs[-1]))).groupBy(
        "category_level_1", "category_level_2", "begin_of_week", loaded).agg(*map(sum_or_zero, SERIES_MEASURES))
    unseen = F.filter(F.array(*map(F.lit, runs)), lambda c: (c <= F.col("begin_of_week")) | (F.date_add(c, delay) <= F.col("loaded_on")))
    seen = daily.withColumn("first_run", F.size(unseen)).where(F.col("first_run") < len(runs))
    seen = resum(with_category(seen, rules), ["category_level", "first_run"], measures=SERIES_MEASURES, count_rows=False)
    seen = resum(seen.join(mapping.select("category_level", "cluster"), "category_level"), ["cluster", "first_run"],
                 measures=SERIES_MEASURES, count_rows=False)
    by_run = seen.withColumn("run", F.explode(F.sequence("first_run", F.lit(len(runs) - 1)))).withColumn(
        "cutoff", F.element_at(F.array(*map(F.lit, runs)), F.col("run") + 1))
    keys = ["cutoff", "cluster"]
    return flag_series(gap_filled_series(resum(by_run, keys, measures=SERIES_MEASURES, count_rows=False), keys), keys)


def _rate() -> Column:
    """Sales per item in stock: 0 without both, null where only the stock is 0."""
    sales, stock = F.col("qty_capped"), F.col("num_instock_items")
    return F.when((sales == 0) & (stock == 0), F.lit(0.0)).otherwise(F.try_divide(sales, stock.cast("double")))


def _horizon(ahead: Column) -> Column:
    name = F.lit(None).cast("string")
    for last, label in sorted(HORIZONS.items(), reverse=True):
        name = F.when(ahead <= last, F.lit(label)).otherwise(name)
    return name


def past_forecasts(demand: DataFrame, mapping: DataFrame, cutoffs: Sequence[dt.date], as_of) -> DataFrame:
    """Every forecast of past runs for a week completed by ``as_of``: ``seasonality``, ``actual`` and ``naive``.

    ``actual`` is what all rows say now; weeks with sales but no stock are left out.
    ``naive`` is the run's own value one cycle before, or two where one isn't past yet.
    """
    checkpoint_dir(demand.sparkSession)
    series = run_series(demand, mapping, cutoffs).checkpoint()  # small, and read twice
    ahead = (F.datediff("begin_of_week", "cutoff") / 7 + 1).cast("int")
    made = forecast_rows(fit_valid(series, ["cutoff", "cluster"]), ["cutoff", "cluster"], HORIZON, PERIOD).withColumn("ahead", ahead).where(
        (F.col("ahead") >= 1) & (F.col("begin_of_week") < F.lit(cutoff_monday(as_of))))
    now = cluster_series(demand, mapping, as_of).select("cluster", "begin_of_week", _rate().alias("actual"), F.lit(True).alias("known"))
    before = series.select("cutoff", "cluster", F.col("begin_of_week").alias("week_before"), _rate().alias("naive"))
    back = F.when(F.col("ahead") > PERIOD, 2 * PERIOD).otherwise(PERIOD) * 7
    made = made.withColumn("week_before", F.date_sub("begin_of_week", back))
    scored = made.join(now, ["cluster", "begin_of_week"], "left").join(before, ["cutoff", "cluster", "week_before"], "left")
    return scored.where("known is null or actual is not null").select(
        "cutoff", "cluster", "begin_of_week", _horizon(F.col("ahead")).alias("horizon"), F.expm1("forecast").alias("seasonality"),
        F.coalesce("actual", F.lit(0.0)).alias("actual"), F.coalesce("naive", F.lit(0.0)).alias("naive"))


def score_forecasts(past: DataFrame) -> DataFrame:
    """Mean absolute error and bias per cluster and horizon, beside the seasonal naive forecast's error."""
    error = F.col("seasonality") - F.col("actual")
    return past.groupBy("cluster", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))


def forecast_ranges(forecast: DataFrame, past: DataFrame, as_of, share: int = 80) -> DataFrame:
    """The forecast from ``as_of`` on with the range that ``share`` percent of the past misses kept to.

    A miss is ``ln(1 + actual) - ln(1 + forecast)``.  A group of misses is bounded by
    the number of runs and weeks.
    """
    cutoff = cutoff_monday(as_of)
    miss = F.log1p("actual") - F.log1p("seasonality")
    misses = past.where("actual > -1").groupBy("cluster", "horizon").agg(F.array_sort(F.collect_list(miss)).alias("misses"))
    edge = (100 - share) // 2
    at = lambda percent: F.element_at("misses", F.ceil(F.size("misses") * percent / F.lit(100)).cast("int"))
    ahead = F.datediff("begin_of_week", F.lit(cutoff)) / 7 + 1
    rows = forecast.where(F.col("begin_of_week") >= F.lit(cutoff)).withColumn("horizon", _horizon(ahead)).join(misses, ["cluster", "horizon"], "left")
    limit = lambda percent: (1 + F.col("seasonality")) * F.exp(at(percent)) - 1
    return rows.select("cluster", "begin_of_week", "horizon", "seasonality", limit(edge).alias("low"), limit(100 - edge).alias("high"),
                       F.coalesce(F.size("misses"), F.lit(0)).cast("long").alias("misses"))


# ---- jobs over a folder of tables -------------------------------------------------------------


def change_reasons(demand: DataFrame, mapping: DataFrame, cutoffs: Sequence[dt.date]) -> tuple[DataFrame, DataFrame]:
    """(forecasts of each weekly run in the steps that lead to them from the run before, series that a run skips).

    ``previous`` is the run before.  ``with_late_rows`` adds the rows that have arrived since for its weeks,
    ``with_new_week`` the newest week as well, both with its parameters; ``refitted`` is the run's own forecast.
    ``cutoffs`` are a week apart.  A cluster that any of the four skips has no rows for that run.
    """
    checkpoint_dir(demand.sparkSession)
    keys, week = ["cutoff", "cluster"], 7
    series = run_series(demand, mapping, cutoffs).checkpoint()  # small, and read three times
    models = fit_valid(series, keys).select(*keys, *PARAMS, "last_week", "level", "slope", "season").checkpoint()
    later = run_series(demand, mapping, cutoffs[:-1], delay=RUN_DELAY + week)
    next_run = F.date_add("cutoff", week).alias("cutoff")
    before = models.select(next_run, *[c for c in models.columns if c != "cutoff"])

    def forecasts(of: DataFrame, name: str) -> DataFrame:
        return forecast_rows(of, keys, HORIZON, PERIOD).select(*keys, "begin_of_week", F.expm1("forecast").alias(name))

    late = fit_valid(later, keys, params=models).select(next_run, "cluster", "last_week", "level", "slope", "season")
    steps = [forecasts(before, "previous"), forecasts(late, "with_late_rows"),
             forecasts(fit_valid(series, keys, params=before), "with_new_week"), forecasts(models, "refitted")]
    joined = steps[0]
    for step in steps[1:]:
        joined = joined.join(step, [*keys, "begin_of_week"])
    skipped = skipped_series(series, keys).withColumn("step", F.lit("run")).unionByName(
        skipped_series(later, keys).select(next_run, "cluster", "n_weeks", "bad_weeks", "reason", F.lit("with_late_rows").alias("step")))
    return joined.where("begin_of_week >= cutoff"), skipped


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the cluster forecasts that 25 past runs would have published, by weeks ahead."""
    return score_forecasts(past_forecasts(read_demand(spark, folder), read_cluster_map(spark, folder), PAST_CUTOFFS, SNAPSHOT_DATE))


def cluster_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster forecast with the range that four in five past forecasts kept to."""
    demand, mapping = read_demand(spark, folder), read_cluster_map(spark, folder)
    forecast, _skipped = compute_cluster_forecast(demand, mapping, SNAPSHOT_DATE)
    return forecast_ranges(forecast, past_forecasts(demand, mapping, PAST_CUTOFFS, SNAPSHOT_DATE), SNAPSHOT_DATE)


def forecast_change_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each weekly run's cluster forecast differs from the one before: late rows, the new week or new parameters.

    Clusters that a run skips go to table ``forecast_change_reasons_skipped``, with the reason.
    """
    reasons, skipped = change_reasons(read_demand(spark, folder), read_cluster_map(spark, folder), WEEKLY_CUTOFFS)
    save_table(spark, skipped, "forecast_change_reasons_skipped")
    return reasons
