"""Classical additive seasonal decomposition with window functions.

For each series (rows ordered by week, positions ``t = 0..n-1``, period ``m``):

1. trend: centred moving average; for an even period the 2 x m average
   ``(sum y[t-h..t+h-1] + sum y[t-h+1..t+h]) / 2m`` with ``h = m // 2``, for an
   odd one the plain centred mean.  It is defined for ``h <= t <= n-1-h``.
2. ends: below ``h`` the least-squares line through the trend at
   ``h <= t < min(h + m, n-1-h)``; above ``n-1-h`` the line through the trend
   at ``max(h, n-1-h-m) <= t < n-1-h``.
3. seasonal: mean of ``y - trend`` per phase ``t mod m``, minus the mean of the
   ``m`` phase means; ``seasonal[t]`` is the phase mean of ``t mod m`` (row
   position, not calendar week).
4. resid = y - trend - seasonal.

Everything is a window over the series key, so the plan has a single shuffle
by key (windows over (key, phase) reuse that partitioning) and stays in the
JVM.  A series is at most a few hundred weekly rows, so a partition of the
window never grows with the data.  Series must be regular (consecutive weeks)
and have at least two full periods; check them with ``series_validity`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, keys: Sequence[str], week_col: str = "begin_of_week") -> DataFrame:
    """Add ``t`` (0-based position by week) and ``n`` (series length)."""
    ordered = Window.partitionBy(*keys).orderBy(week_col)
    whole = Window.partitionBy(*keys)
    return df.withColumn("t", (F.row_number().over(ordered) - 1).cast("int")).withColumn("n", F.count(F.lit(1)).over(whole).cast("int"))


def seasonal_decompose(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "y",
    week_col: str = "begin_of_week",
    period: int = 52,
) -> DataFrame:
    """Add ``t``, ``n``, ``trend``, ``seasonal`` and ``resid`` to every row of every series."""
    m = int(period)
    h = m // 2
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(week_col)
    whole = Window.partitionBy(*keys)
    by_phase = Window.partitionBy(*keys, "phase")
    y = F.col(value_col).cast("double")

    pos = with_position(df, keys, week_col)
    centred = F.sum(y).over(ordered.rowsBetween(-h, h))
    if m % 2 == 0:
        ma = (2.0 * centred - F.lag(y, h).over(ordered) - F.lead(y, h).over(ordered)) / (2.0 * m)
    else:
        ma = centred / float(m)
    t, n = F.col("t"), F.col("n")
    last = n - 1 - h
    pos = pos.withColumn("_ma", F.when((t >= h) & (t <= last), ma))

    in_front = (t >= h) & (t < F.least(F.lit(h + m), last))
    in_back = (t >= F.greatest(F.lit(h), last - m)) & (t < last)
    front_y, front_x = F.when(in_front, F.col("_ma")), F.when(in_front, t.cast("double"))
    back_y, back_x = F.when(in_back, F.col("_ma")), F.when(in_back, t.cast("double"))
    pos = (
        pos.withColumn("_fs", F.regr_slope(front_y, front_x).over(whole))
        .withColumn("_fi", F.regr_intercept(front_y, front_x).over(whole))
        .withColumn("_bs", F.regr_slope(back_y, back_x).over(whole))
        .withColumn("_bi", F.regr_intercept(back_y, back_x).over(whole))
    )
    trend = (
        F.when(t < h, F.col("_fi") + F.col("_fs") * t)
        .when(t > last, F.col("_bi") + F.col("_bs") * t)
        .otherwise(F.col("_ma"))
    )
    pos = pos.withColumn("trend", trend).withColumn("phase", (t % m).cast("int"))
    pos = pos.withColumn("_p", F.avg(y - F.col("trend")).over(by_phase)).withColumn(
        "_pc", F.count(F.lit(1)).over(by_phase)
    )
    # mean of the m phase means: each phase's mean weighted by 1 / (rows in that phase)
    pos = pos.withColumn("_pm", F.sum(F.col("_p") / F.col("_pc")).over(whole) / float(m))
    pos = pos.withColumn("seasonal", F.col("_p") - F.col("_pm"))
    pos = pos.withColumn("resid", y - F.col("trend") - F.col("seasonal"))
    return pos.drop("_ma", "_fs", "_fi", "_bs", "_bi", "_p", "_pc", "_pm")


#: Times the median of absolute values that equals the standard deviation of normal ones.
MEDIAN_TO_DEVIATION = 1.4826


def unusual_rows(decomposed: DataFrame, keys: Sequence[str], limit: float = 3.0, least_spread: float = 1e-9) -> DataFrame:
    """Rows whose residual is over ``limit`` spreads of its series, with ``expected`` and ``score``.

    A series' spread comes from the median of its absolute residuals, which a few
    unusual weeks don't move, as they would a standard deviation.  Series that
    follow their trend and season exactly have no spread and give no rows.
    """
    spread = MEDIAN_TO_DEVIATION * F.median(F.abs("resid")).over(Window.partitionBy(*keys))
    scored = decomposed.withColumn("_spread", spread).where((F.col("_spread") >= least_spread) & (F.abs("resid") > limit * F.col("_spread")))
    return scored.withColumn("expected", F.col("trend") + F.col("seasonal")).withColumn("score", F.col("resid") / F.col("_spread")).drop("_spread")
