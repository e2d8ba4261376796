"""The total seasonal curve.

Weekly sales per in-stock item over all categories are decomposed into trend
and a 52-week additive season; the last seasonal cycle is continued two years
ahead and the curve is smoothed by a centred 5-week mean outside December.

Plan: scan (pruned to three columns, cut-off pushed into the scan) -> partial
and final weekly sums (one shuffle) -> windows over the single weekly series
(a few hundred rows) -> generator for the future weeks -> one more window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.dates import is_monday
from weekcast.functions.measures import log1p_positive, safe_ratio
from weekcast.operators.decompose import seasonal_decompose
from weekcast.operators.series import (
    centered_moving_average,
    extend_seasonal,
    holiday_smoothing,
    last_cycle,
    series_flags,
)
from weekcast.operators.weekly import sum_or_zero
from weekcast.sinks.tables import save_table
from weekcast.sources.demand import SNAPSHOT_DATE, completed_weeks, read_demand, split_quarantine

PERIOD = 52
HORIZON = 104
WINDOW = 5

TARGETS = ("sales_norm", "sales", "log_sales", "log_sales_norm", "num_instock_items")


def total_weekly_series(
    demand: DataFrame,
    as_of: str | dt.date,
    keys: Sequence[str] = (),
    target: str = "sales_norm",
) -> DataFrame:
    """Weekly series ``y`` over completed Monday weeks, with ``sales`` and ``num_instock_items`` sums.

    Rows whose week is null or not a Monday are left out (see
    ``sources.split_quarantine`` for keeping them).  ``target`` picks the value:
    ``sales_norm`` (sales per in-stock item), ``sales``, ``log_sales``,
    ``log_sales_norm`` or ``num_instock_items``.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")
    rows = completed_weeks(demand, as_of).where(is_monday("begin_of_week"))
    weekly = rows.groupBy(*keys, "begin_of_week").agg(sum_or_zero("qty_capped"), sum_or_zero("num_instock_items"))
    weekly = weekly.withColumnRenamed("qty_capped", "sales")
    values = {
        "sales": F.col("sales"),
        "sales_norm": safe_ratio("sales", "num_instock_items"),
        "log_sales": log1p_positive("sales"),
        "log_sales_norm": log1p_positive(safe_ratio("sales", "num_instock_items")),
        "num_instock_items": F.col("num_instock_items").cast("double"),
    }
    return weekly.withColumn("y", values[target])


def series_fault(weekly: DataFrame, period: int = PERIOD) -> str | None:
    """Why the one weekly series can't be decomposed; None if it can."""
    found = series_flags(weekly, [], bad_week=F.col("y").isNull() | F.isnan("y"), min_weeks=2 * period).select(
        "n_weeks", "span_weeks", "bad_weeks", "valid").first()
    if found is None:
        return "no completed weeks"
    return None if found.valid else (
        f"{found.n_weeks} weeks in a span of {found.span_weeks}, {found.bad_weeks} without a value; {2 * period} consecutive weeks are needed")


def valid_series(weekly: DataFrame, keys: Sequence[str] = (), period: int = PERIOD, strict: bool = False) -> DataFrame:
    """Keep only series the decomposition accepts: consecutive weeks, two full cycles, finite ``y``.

    An undefined value (zero stock for a ratio, a log of a non-positive
    number) marks the whole series bad, so a failing series returns no rows.
    With ``strict`` a bad series fails the job instead, naming what is wrong.
    """
    flagged = series_flags(weekly, keys, bad_week=F.col("y").isNull() | F.isnan("y"), min_weeks=2 * period)
    if strict:
        message = F.format_string("series is not decomposable: %d weeks, span %d weeks, %d undefined values",
                                  "n_weeks", "span_weeks", "bad_weeks")
        flagged = flagged.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(message).cast("boolean")))
    return flagged.where("valid").drop("n_weeks", "span_weeks", "bad_weeks", "valid")


def decompose_total(weekly: DataFrame, keys: Sequence[str] = (), period: int = PERIOD,
                    strict: bool = False) -> DataFrame:
    """Decomposition of each valid weekly series: y, trend, seasonal, resid per week."""
    return seasonal_decompose(valid_series(weekly, keys, period, strict), keys, "y", period=period)


def smooth_seasonal_curve(
    decomposed: DataFrame,
    keys: Sequence[str] = (),
    period: int = PERIOD,
    horizon: int = HORIZON,
    window: int = WINDOW,
    raw_january_days: int = 0,
) -> DataFrame:
    """Extend the seasonal component ``horizon`` weeks and smooth it outside the holiday window."""
    extended = extend_seasonal(decomposed, keys, period, horizon)
    averaged = centered_moving_average(extended, keys, "seasonal", window, out="ma5")
    return holiday_smoothing(averaged, "seasonal", "ma5", raw_january_days=raw_january_days)


def compute_total_seasonality(
    demand: DataFrame,
    as_of: str | dt.date,
    target: str = "sales_norm",
    period: int = PERIOD,
    horizon: int = HORIZON,
    window: int = WINDOW,
    raw_january_days: int = 0,
    keys: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """The smoothed total seasonal curve: ``begin_of_week``, ``smooth_seasonality`` (plus ``keys``).

    A series with a week gap, fewer than two cycles or a zero stock sum gives
    no rows, or fails the job with ``strict``.
    """
    weekly = total_weekly_series(demand, as_of, keys, target)
    curve = smooth_seasonal_curve(decompose_total(weekly, keys, period, strict), keys, period, horizon, window,
                                  raw_january_days)
    return curve.select(*keys, "begin_of_week", "smooth_seasonality")


# ---- jobs over a folder of tables -------------------------------------------------------------


def total_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Total seasonal curve of sales per in-stock item, history plus 104 weeks.

    Rows whose week is null or not a Monday go to table ``total_seasonality_quarantine``.
    """
    save_table(spark, split_quarantine(read_demand(spark, folder))[1], "total_seasonality_quarantine")
    return compute_total_seasonality(read_demand(spark, folder), as_of=SNAPSHOT_DATE)


def total_seasonality_log_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total seasonal curve of ``ln(1 + total sales)``; stock plays no part."""
    return compute_total_seasonality(read_demand(spark, folder), target="log_sales", as_of=SNAPSHOT_DATE)


def holiday_smoothing_january(spark: SparkSession, folder: str) -> DataFrame:
    """Total seasonal curve with 1-21 January also kept raw, besides December."""
    return compute_total_seasonality(read_demand(spark, folder), raw_january_days=21, as_of=SNAPSHOT_DATE)


def total_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, seasonal and residual of total weekly sales per in-stock item."""
    weekly = total_weekly_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    return decompose_total(weekly).select("begin_of_week", "y", "trend", "seasonal", "resid")


def total_last_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The last 52 weeks of the total seasonal component with their phase."""
    dec = decompose_total(total_weekly_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE))
    return last_cycle(dec, [], PERIOD).select("begin_of_week", "phase", "seasonal")


def total_seasonal_extension(spark: SparkSession, folder: str) -> DataFrame:
    """History plus 104 future weeks of the total seasonal component."""
    dec = decompose_total(total_weekly_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE))
    return extend_seasonal(dec, [], PERIOD, HORIZON).select("begin_of_week", "seasonal", "is_future")


def total_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 5-week mean of the extended total seasonal component."""
    dec = decompose_total(total_weekly_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE))
    ext = extend_seasonal(dec, [], PERIOD, HORIZON)
    return centered_moving_average(ext, [], "seasonal", WINDOW, out="ma5").select("begin_of_week", "seasonal", "ma5")


def ordered_total_series(spark: SparkSession, folder: str) -> DataFrame:
    """The total seasonal curve with its 1-based position and a future flag."""
    dec = decompose_total(total_weekly_series(read_demand(spark, folder), as_of=SNAPSHOT_DATE))
    curve = smooth_seasonal_curve(dec)
    return curve.select(
        (F.col("t") + 1).cast("int").alias("position"), "begin_of_week", "smooth_seasonality", "is_future"
    )
