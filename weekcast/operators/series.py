"""Regular weekly series: validity, gap filling, horizons, cycles and smoothing.

All operators are windows or generators over the series key, so a table of
many series is handled in one plan; after the weekly aggregate a series holds
at most one row per week, which bounds every window partition by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import is_monday


def series_flags(
    df: DataFrame,
    keys: Sequence[str],
    week_col: str = "begin_of_week",
    bad_week: Column | None = None,
    min_weeks: int = 104,
) -> DataFrame:
    """Add ``n_weeks``, ``span_weeks``, ``bad_weeks`` and ``valid`` to every row of a series.

    A series is valid when its weeks are consecutive (``span_weeks == n_weeks``),
    it has at least ``min_weeks`` weeks and no row satisfies ``bad_week``.  Rows
    must be one per series and Monday.
    """
    whole = Window.partitionBy(*keys)
    wk = F.col(week_col)
    bad = F.lit(False) if bad_week is None else F.coalesce(bad_week, F.lit(False))
    out = (
        df.withColumn("n_weeks", F.count(F.lit(1)).over(whole))
        .withColumn("span_weeks", (F.datediff(F.max(wk).over(whole), F.min(wk).over(whole)) / 7 + 1).cast("long"))
        .withColumn("bad_weeks", F.sum(F.when(bad, 1).otherwise(0)).over(whole).cast("long"))
    )
    return out.withColumn(
        "valid",
        (F.col("n_weeks") >= min_weeks) & (F.col("span_weeks") == F.col("n_weeks")) & (F.col("bad_weeks") == 0),
    )


def fill_week_gaps(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    week_col: str = "begin_of_week",
) -> DataFrame:
    """Every Monday between each series' first and last row; missing Mondays get 0 measures.

    Input rows are one per key and date (any weekday).  Each row emits itself
    when it is a Monday plus the Mondays strictly between its date and the next
    row's date, so the fill is a single window and generator with no join.  A
    series starting on another weekday starts at the next Monday.  Measures of
    filled weeks are 0; other columns are dropped.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(week_col)
    wk = F.col(week_col)
    df = df.withColumn("_next", F.lead(wk).over(ordered))
    nxt = F.col("_next")
    first_gap = F.next_day(wk, "Mon")
    last_gap = F.date_sub(nxt, 1)
    gaps = F.when(nxt.isNotNull() & (first_gap <= last_gap),
                  F.sequence(first_gap, last_gap, F.expr("INTERVAL 7 DAYS")))
    zero = {m: F.lit(0).cast(df.schema[m].dataType) for m in measures}
    own = F.struct(wk.alias(week_col), *[F.col(m).alias(m) for m in measures])
    filler = F.transform(F.coalesce(gaps, F.array().cast(f"array<date>")),
                         lambda d: F.struct(d.alias(week_col), *[zero[m].alias(m) for m in measures]))
    rows = F.when(is_monday(wk), F.concat(F.array(own), filler)).otherwise(filler)
    out = df.select(*keys, F.explode(rows).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [week_col, *measures]])


def future_weeks(bounds: DataFrame, keys: Sequence[str], last_col: str = "last_week",
                 horizon: int = 104, week_col: str = "begin_of_week") -> DataFrame:
    """``h = 1..horizon`` Mondays after each series' last week: ``last + 7h`` days."""
    return bounds.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), F.col(last_col)
    ).select(*keys, F.col("h").cast("int").alias("h"),
             F.date_add(F.col(last_col), (F.col("h") * 7).cast("int")).alias(week_col))


def last_cycle(decomposed: DataFrame, keys: Sequence[str], period: int = 52) -> DataFrame:
    """The last ``period`` rows of each decomposed series with ``phase = t - (n - period)``."""
    return decomposed.where(F.col("t") >= F.col("n") - period).withColumn(
        "phase", (F.col("t") - (F.col("n") - period)).cast("int")
    )


def extend_seasonal(
    decomposed: DataFrame,
    keys: Sequence[str],
    period: int = 52,
    horizon: int = 104,
    week_col: str = "begin_of_week",
    value_col: str = "seasonal",
) -> DataFrame:
    """History plus ``horizon`` future weeks continuing the last cycle in order.

    Future week ``h`` (``L + 7h``) takes the value of the last cycle at phase
    ``(h - 1) mod period``.  Each last-cycle row emits its own future copies
    (``h = phase + 1, phase + 1 + period, ...``), so the extension is one
    generator after the decomposition windows, with no join and no shuffle.
    Output: keys, week, value, ``t`` (position across history and future) and
    ``is_future``.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    t, n = F.col("t"), F.col("n")
    last = F.max(week_col).over(whole)
    phase = t - (n - period)
    own = F.struct(F.col(week_col).alias("w"), t.alias("pos"), F.lit(False).alias("f"))
    hs = F.when(t >= n - period, F.sequence(phase + 1, F.greatest(F.lit(horizon), phase + 1), F.lit(period)))
    copies = F.filter(
        F.transform(F.coalesce(hs, F.array().cast("array<int>")),
                    lambda hh: F.struct(F.date_add(F.col("_last"), (hh * 7).cast("int")).alias("w"),
                                        (n - 1 + hh).alias("pos"), F.lit(True).alias("f"))),
        lambda s: s["pos"] <= n - 1 + horizon,
    )
    out = decomposed.withColumn("_last", last).select(
        *keys, F.col(value_col), F.explode(F.concat(F.array(own), copies)).alias("_r")
    )
    return out.select(
        *keys,
        F.col("_r.w").alias(week_col),
        F.col(value_col),
        F.col("_r.pos").cast("int").alias("t"),
        F.col("_r.f").alias("is_future"),
    )


def centered_moving_average(
    df: DataFrame, keys: Sequence[str], value_col: str, size: int = 5,
    order_col: str = "begin_of_week", out: str = "ma",
) -> DataFrame:
    """Centred mean of ``size`` rows; null where the frame leaves the series.

    An even size leans backwards: the frame is ``t - size//2 .. t + (size-1)//2``.
    """
    frame = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(size // 2), (size - 1) // 2)
    return df.withColumn(out, F.when(F.count(F.col(value_col)).over(frame) == size,
                                     F.avg(value_col).over(frame)))


def holiday_smoothing(
    df: DataFrame,
    value_col: str = "seasonal",
    ma_col: str = "ma",
    week_col: str = "begin_of_week",
    raw_january_days: int = 0,
    out: str = "smooth_seasonality",
) -> DataFrame:
    """Raw value in December (and 1..``raw_january_days`` January), else the moving average.

    Where the moving average is null (incomplete frame) the raw value is kept.
    """
    wk = F.col(week_col)
    raw = F.month(wk) == 12
    if raw_january_days > 0:
        raw = raw | ((F.month(wk) == 1) & (F.dayofmonth(wk) <= raw_january_days))
    return df.withColumn(out, F.when(raw, F.col(value_col)).otherwise(F.coalesce(F.col(ma_col), F.col(value_col))))
