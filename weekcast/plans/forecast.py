"""Per-cluster forecast (and its category and article variants).

Plan: scan -> weekly sums at the raw level grain -> relabel -> join to the
cluster mapping -> weekly sums per cluster -> gap fill (window + generator) ->
per-series arrays -> grid fit of Holt-Winters in ``mapInPandas`` ->
fitted and forecast rows by ``posexplode`` / ``sequence``.  Only the scan and
the first aggregation touch fact-sized data; everything after runs on one row
per series and week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules
from weekcast.functions.dates import is_monday
from weekcast.functions.measures import zero_aware_log_rate
from weekcast.operators.decompose import seasonal_decompose, unusual_rows
from weekcast.operators.holt_winters import fit_holt_winters, fitted_rows, forecast_rows, history_and_forecast
from weekcast.operators.series import fill_week_gaps, future_weeks, series_flags
from weekcast.operators.weekly import cluster_week_totals, sum_or_zero
from weekcast.plans.categories import (
    FORECAST_HISTORY_FROM,
    completed_category_weeks,
    validation_report,
)
from weekcast.session import checkpoint_dir
from weekcast.sinks.tables import save_table
from weekcast.sources.demand import SNAPSHOT_DATE, completed_weeks, read_cluster_map, read_demand

PERIOD = 52
HORIZON = 104
SERIES_MEASURES = ("qty_capped", "num_instock_items")
#: Tasks that share the article series of one split of the feed.
TASKS_PER_SPLIT = 16


def gap_filled_series(weekly: DataFrame, keys: Sequence[str], measures: Sequence[str] = SERIES_MEASURES) -> DataFrame:
    """Every Monday of each series' span with its sums (0 in gaps) and ``y = ln(1 + S/N)``.

    ``y`` counts 0/0 as 0 and is null where only the stock is 0.
    """
    filled = fill_week_gaps(weekly, keys, measures)
    return filled.withColumn("y", zero_aware_log_rate("qty_capped", "num_instock_items"))


def flag_series(filled: DataFrame, keys: Sequence[str], period: int = PERIOD) -> DataFrame:
    """Add ``valid``: at least two cycles and no week whose ``y`` is undefined."""
    return series_flags(filled, keys, bad_week=F.col("y").isNull(), min_weeks=2 * period)


def skipped_series(flagged: DataFrame, keys: Sequence[str], period: int = PERIOD) -> DataFrame:
    """One row per series the forecast skips, with ``n_weeks``, ``bad_weeks`` and the ``reason``."""
    per = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_weeks"),
                                     F.count(F.when(F.col("y").isNull(), 1)).alias("bad_weeks"))
    reason = F.concat_ws(
        "; ",
        F.when(F.col("n_weeks") < 2 * period, F.format_string("only %d weeks, need %d", "n_weeks", F.lit(2 * period))),
        F.when(F.col("bad_weeks") > 0, F.format_string("%d weeks with sales but no stock", "bad_weeks")),
    )
    return per.where((F.col("n_weeks") < 2 * period) | (F.col("bad_weeks") > 0)).withColumn("reason", reason)


def cluster_series(
    demand: DataFrame,
    mapping: DataFrame,
    as_of,
    since: dt.date = FORECAST_HISTORY_FROM,
    rules: Rules = DEFAULT_RELABEL_RULES,
) -> DataFrame:
    """Gap-filled weekly series per cluster with ``y`` and a ``valid`` flag."""
    cw = completed_category_weeks(demand, as_of, since, rules, measures=SERIES_MEASURES)
    ct = cluster_week_totals(cw, mapping, measures=SERIES_MEASURES)
    return flag_series(gap_filled_series(ct, ["cluster"]), ["cluster"])


def fit_valid(flagged: DataFrame, keys: Sequence[str], period: int = PERIOD, **kw) -> DataFrame:
    return fit_holt_winters(flagged.where("valid"), keys, "y", period=period, **kw)


def forecast_table(models: DataFrame, keys: Sequence[str], horizon: int = HORIZON, period: int = PERIOD) -> DataFrame:
    """Fitted history then ``horizon`` forecast weeks: keys, week, ``value`` (log scale), ``is_forecast``."""
    return history_and_forecast(models, keys, horizon, period)


def back_transform(table: DataFrame, key: str, out_key: str) -> DataFrame:
    """Output B shape: ``begin_of_week``, ``seasonality = exp(value) - 1``, and the series label."""
    return table.select("begin_of_week", F.expm1("value").alias("seasonality"), F.col(key).alias(out_key))


def compute_cluster_forecast(demand: DataFrame, mapping: DataFrame, as_of,
                             since: dt.date = FORECAST_HISTORY_FROM, rules: Rules = DEFAULT_RELABEL_RULES,
                             horizon: int = HORIZON, period: int = PERIOD, **fit) -> tuple[DataFrame, DataFrame]:
    """(Output B rows, skipped clusters) for a category -> cluster mapping."""
    flagged = cluster_series(demand, mapping, as_of, since, rules)
    models = fit_valid(flagged, ["cluster"], period, **fit)
    result = back_transform(forecast_table(models, ["cluster"], horizon, period), "cluster", "cluster")
    return result, skipped_series(flagged, ["cluster"], period)


# ---- jobs over a folder of tables -------------------------------------------------------------


def _cluster_flagged(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_series(read_demand(spark, folder), read_cluster_map(spark, folder), as_of=SNAPSHOT_DATE)


def cluster_gap_filled_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every Monday of each static cluster's span since 2016 with sums, zero in gaps."""
    f = _cluster_flagged(spark, folder)
    return f.select("cluster", "begin_of_week", F.col("qty_capped").alias("sales"), "num_instock_items",
                    F.col("y").alias("log_sales_norm"))


def cluster_future_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The 104 forecast Mondays of each cluster after its own last week."""
    f = _cluster_flagged(spark, folder)
    bounds = f.groupBy("cluster").agg(F.max("begin_of_week").alias("last_week"))
    return future_weeks(bounds, ["cluster"], horizon=HORIZON)


def cluster_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Additive decomposition of each forecastable cluster's log sales per in-stock item."""
    f = _cluster_flagged(spark, folder).where("valid")
    return seasonal_decompose(f, ["cluster"], "y", period=PERIOD).select(
        "cluster", "begin_of_week", "y", "trend", "seasonal", "resid")


def _cluster_models(spark: SparkSession, folder: str) -> DataFrame:
    return fit_valid(_cluster_flagged(spark, folder), ["cluster"])


def holt_winters_params(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen grid parameters, error and final state per cluster."""
    return _cluster_models(spark, folder).select("cluster", "alpha", "beta", "gamma", "sse", "n_weeks",
                                                 "last_week", "level", "slope")


def holt_winters_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """One-step fitted values of every cluster history week (log scale)."""
    return fitted_rows(_cluster_models(spark, folder), ["cluster"])


def holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """104-week forecasts per cluster from the final state (log scale)."""
    return forecast_rows(_cluster_models(spark, folder), ["cluster"], HORIZON, PERIOD)


def cluster_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Output B: fitted history plus two-year forecast per static cluster, back on the sales scale.

    Clusters that can't be forecast go to table ``cluster_forecast_skipped``, with the reason.
    """
    result, skipped = compute_cluster_forecast(read_demand(spark, folder), read_cluster_map(spark, folder), SNAPSHOT_DATE)
    save_table(spark, skipped, "cluster_forecast_skipped")
    return result


def cluster_forecast_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters the forecast leaves out, and why."""
    _result, skipped = compute_cluster_forecast(read_demand(spark, folder), read_cluster_map(spark, folder), as_of=SNAPSHOT_DATE)
    return skipped


def backtest(flagged: DataFrame, keys: Sequence[str], fit, period: int = PERIOD) -> DataFrame:
    """Fit on all but the last ``period`` weeks, forecast them, and score against the seasonal naive forecast.

    ``fit`` maps a long training table to model rows (grid or estimated start).
    Series whose training part is shorter than two cycles give no row.
    """
    keys = list(keys)
    ranked = flagged.where("valid").withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).withColumn(
        "_t", F.row_number().over(Window.partitionBy(*keys).orderBy("begin_of_week")) - 1)
    holdout = ranked.where(F.col("_t") >= F.col("_n") - period)
    train = ranked.where((F.col("_t") < F.col("_n") - period) & (F.col("_n") - period >= 2 * period))
    models = fit(train)
    fc = forecast_rows(models, keys, period, period, extra=["n_weeks", "alpha", "beta", "gamma"])
    actual = holdout.select(*keys, "begin_of_week", F.col("y").alias("actual"))
    lagged = ranked.select(*keys, F.date_add("begin_of_week", 7 * period).alias("begin_of_week"),
                           F.col("y").alias("naive"))
    scored = fc.join(actual, [*keys, "begin_of_week"]).join(lagged, [*keys, "begin_of_week"])
    err = scored.groupBy(*keys, "n_weeks", "alpha", "beta", "gamma").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.sqrt(F.avg((F.col("forecast") - F.col("actual")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
    )
    return err.select(*keys, F.col("n_weeks").alias("n_train"), "alpha", "beta", "gamma", "mae", "rmse",
                      "naive_mae")


def holt_winters_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out each cluster's last 52 weeks, forecast them, score against the seasonal naive forecast."""
    return backtest(_cluster_flagged(spark, folder), ["cluster"],
                    lambda train: fit_holt_winters(train, ["cluster"], "y", period=PERIOD))


# ---- category and article series --------------------------------------------------------------


def category_monday_series(demand: DataFrame, as_of, since: dt.date | None = None,
                           rules: Rules = DEFAULT_RELABEL_RULES) -> DataFrame:
    """Per valid category (whole completed history), its Monday weeks with S, N and ``y = S/N`` (0/0 as 0)."""
    checkpoint_dir(demand.sparkSession)
    cw = completed_category_weeks(demand, as_of, None, rules).checkpoint()  # small, and read twice
    valid = validation_report(cw).where("valid").select("category_level")
    rows = cw.where(is_monday("begin_of_week"))
    if since is not None:
        rows = rows.where(F.col("begin_of_week") >= F.lit(since))
    return rows.join(valid, "category_level", "left_semi")


def category_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Additive decomposition of every valid category's sales per in-stock item."""
    rows = category_monday_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    s, n = F.col("qty_capped"), F.col("num_instock_items")
    ser = rows.withColumn("y", F.when((s == 0) & (n == 0), F.lit(0.0)).otherwise(F.try_divide(s, n.cast("double"))))
    return seasonal_decompose(ser, ["category_level"], "y", period=PERIOD).select(
        "category_level", "begin_of_week", "y", "trend", "seasonal", "resid")


def unusual_category_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a category's sales per in-stock item broke from its trend and season."""
    return unusual_rows(category_decomposition(spark, folder), ["category_level"]).select(
        "category_level", "begin_of_week", "y", "expected", "score")


def _category_flagged(spark: SparkSession, folder: str) -> DataFrame:
    rows = category_monday_series(read_demand(spark, folder), since=FORECAST_HISTORY_FROM, as_of=SNAPSHOT_DATE)
    ser = rows.withColumn("y", zero_aware_log_rate("qty_capped", "num_instock_items"))
    return series_flags(ser, ["category_level"], bad_week=F.col("y").isNull(), min_weeks=2 * PERIOD)


def category_forecast_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Categories valid over their whole history that still cannot be forecast from 2016 on, and why."""
    flagged = _category_flagged(spark, folder)
    per = flagged.groupBy("category_level").agg(
        F.first("n_weeks").alias("n_weeks"), F.first("span_weeks").alias("span_weeks"),
        F.first("bad_weeks").alias("bad_weeks"), F.first("valid").alias("valid"))
    reason = F.concat_ws(
        "; ",
        F.when(F.col("n_weeks") < 2 * PERIOD, F.format_string("only %d weeks, need %d", "n_weeks", F.lit(2 * PERIOD))),
        F.when(F.col("span_weeks") != F.col("n_weeks"),
               F.format_string("%d missing Mondays", F.col("span_weeks") - F.col("n_weeks"))),
        F.when(F.col("bad_weeks") > 0, F.format_string("%d weeks with an undefined log rate", "bad_weeks")),
    )
    return per.where(~F.col("valid")).select("category_level", "n_weeks", "span_weeks", "bad_weeks",
                                             reason.alias("reason"))


def category_holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters fitted history and 104-week forecast for every valid category on its own."""
    flagged = _category_flagged(spark, folder)
    models = fit_valid(flagged, ["category_level"])
    table = forecast_table(models, ["category_level"])
    return table.select("category_level", "begin_of_week", "value", F.expm1("value").alias("seasonality"),
                        "is_forecast")


def article_weeks(demand: DataFrame, as_of) -> DataFrame:
    """Gap-filled Monday series per article: sums of capped sales and stock, 0 in gaps.

    Nearly every row is its own article and week, so the sums are as large as the
    feed.  They are spread over ``TASKS_PER_SPLIT`` tasks per split of the feed, so
    what one task holds doesn't grow with it.  Rows of an article are first summed
    in ``TASKS_PER_SPLIT`` shares, so that many copies of a row don't meet in one
    task.  The gap fill and later windows by article need no other shuffle.
    """
    rows = completed_weeks(demand, as_of).where(is_monday("begin_of_week"))
    tasks = TASKS_PER_SPLIT * max(1, rows.rdd.getNumPartitions())
    share = (F.monotonically_increasing_id() % TASKS_PER_SPLIT).alias("_share")
    shares = (
        rows.select("article_id", "begin_of_week", *SERIES_MEASURES, share)
        .repartition(tasks, "article_id", "_share")
        .groupBy("article_id", "_share", "begin_of_week")
        .agg(*map(sum_or_zero, SERIES_MEASURES))
    )
    weekly = shares.repartition(tasks, "article_id").groupBy("article_id", "begin_of_week").agg(*map(sum_or_zero, SERIES_MEASURES))
    return fill_week_gaps(weekly, ["article_id"], SERIES_MEASURES)


def article_gap_filled_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every Monday of each article's completed span with its sums, zero in gaps."""
    return article_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)


def _long_articles(spark: SparkSession, folder: str) -> DataFrame:
    filled = article_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    return series_flags(filled, ["article_id"], min_weeks=2 * PERIOD).where("valid")


def article_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal decomposition of every article's weekly capped sales (two years or more)."""
    ser = _long_articles(spark, folder).withColumn("y", F.col("qty_capped"))
    return seasonal_decompose(ser, ["article_id"], "y", period=PERIOD).select(
        "article_id", "begin_of_week", "trend", "seasonal", "resid")


def article_holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """104-week Holt-Winters forecasts of ``ln(1 + capped sales)`` for every article with two years."""
    ser = _long_articles(spark, folder).withColumn("y", F.log1p(F.greatest(F.col("qty_capped"), F.lit(0.0))))
    models = fit_holt_winters(ser, ["article_id"], "y", period=PERIOD)
    fc = forecast_rows(models, ["article_id"], HORIZON, PERIOD, extra=["alpha", "beta", "gamma"])
    return fc.select("article_id", "h", "begin_of_week", F.expm1("forecast").alias("forecast"), "alpha", "beta",
                     "gamma")


# ---- estimated start state --------------------------------------------------------------------


def _estimated_models(spark: SparkSession, folder: str) -> DataFrame:
    from weekcast.operators.holt_winters import fit_holt_winters_estimated

    return fit_holt_winters_estimated(_cluster_flagged(spark, folder).where("valid"), ["cluster"], "y",
                                      period=PERIOD)


def holt_winters_estimated_params(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: parameters and start state fitted jointly by least squared one-step error."""
    return _estimated_models(spark, folder).select(
        "cluster", "alpha", "beta", "gamma", "sse", "n_weeks", "last_week", "level", "slope",
        "initial_level", "initial_slope", "initial_season")


def cluster_forecast_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Output B with the estimated-start model: fitted history plus 104 forecast weeks per cluster."""
    table = forecast_table(_estimated_models(spark, folder), ["cluster"])
    return back_transform(table, "cluster", "cluster")


def holt_winters_estimated_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The hold-out test of the estimated-start fit, with the grid fit's errors beside it."""
    from weekcast.operators.holt_winters import fit_holt_winters_estimated

    flagged = _cluster_flagged(spark, folder)
    est = backtest(flagged, ["cluster"],
                   lambda train: fit_holt_winters_estimated(train, ["cluster"], "y", period=PERIOD))
    grid = backtest(flagged, ["cluster"], lambda train: fit_holt_winters(train, ["cluster"], "y", period=PERIOD))
    return est.join(grid.select("cluster", F.col("mae").alias("grid_mae"), F.col("rmse").alias("grid_rmse")),
                    "cluster")
