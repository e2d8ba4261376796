"""Additive Holt-Winters (additive trend, additive season) fitted per series.

Model, with period ``m`` and one-step fitted value ``f[t]``::

    f[t] = l + b + s[t-m]
    l'   = alpha (y[t] - s[t-m]) + (1 - alpha) (l + b)
    b'   = beta (l' - l) + (1 - beta) b
    s[t] = gamma (y[t] - l - b) + (1 - gamma) s[t-m]
    forecast[T+h] = l + h b + s[T - m + 1 + (h - 1) mod m]

Start (``first_cycle``): ``l`` is the mean of the first cycle, ``b`` the
difference of the second and first cycle means divided by ``m``, and the
season the first cycle minus ``l``.  Parameters are chosen from a grid by the
least sum of squared one-step errors (rounded to 9 decimals), ties going to
the smaller ``(alpha, beta, gamma)``.

Distribution: a series is collected to one array row per key (bounded by its
number of weeks, never by sales volume), and ``mapInPandas`` fits a whole
Arrow batch of series at once: the recursion runs over time while numpy
vectorises over (series x grid point).  Fitted values, forecasts and errors are
then produced by Spark built-ins from the per-series result arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parameter_grid(steps: int = 5) -> np.ndarray:
    """``alpha = i/steps``, ``beta = j/steps``, ``gamma = k/steps`` with ``j <= i`` and ``k <= steps - i``.

    Rows are in ascending (alpha, beta, gamma) order, so the first minimum is
    the tie winner.  ``steps = 5`` gives 56 points.
    """
    pts = [(i / steps, j / steps, k / steps) for i in range(steps + 1) for j in range(i + 1)
           for k in range(steps - i + 1)]
    return np.array(pts, dtype=float)


def _start_state(y: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    level = y[:, :m].mean(axis=1)
    slope = (y[:, m:2 * m].mean(axis=1) - level) / m
    season = y[:, :m] - level[:, None]
    return level, slope, season


def _run(y: np.ndarray, lengths: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
         keep_fitted: bool):
    """Run the recursion for S series (rows of ``y``, right-padded) and P parameter sets each.

    ``alpha``, ``beta``, ``gamma`` have shape (S, P).  Returns sse (S, P) and,
    if asked, fitted (S, P, T), final level, slope (S, P) and the circular
    season buffer (S, P, m).
    """
    s_count, t_max = y.shape
    l0, b0, s0 = _start_state(y, m)
    p = alpha.shape[1]
    level = np.repeat(l0[:, None], p, axis=1)
    slope = np.repeat(b0[:, None], p, axis=1)
    season = np.repeat(s0[:, None, :], p, axis=1).copy()
    sse = np.zeros((s_count, p))
    fitted = np.empty((s_count, p, t_max)) if keep_fitted else None
    one_a, one_b, one_g = 1.0 - alpha, 1.0 - beta, 1.0 - gamma
    for t in range(t_max):
        active = (t < lengths)[:, None]
        j = t % m
        yt = y[:, t][:, None]
        st = season[:, :, j]
        lb = level + slope
        f = lb + st
        if keep_fitted:
            fitted[:, :, t] = f
        err = np.where(active, yt - f, 0.0)
        sse += err * err
        new_level = alpha * (yt - st) + one_a * lb
        new_slope = beta * (new_level - level) + one_b * slope
        new_season = gamma * (yt - lb) + one_g * st
        level = np.where(active, new_level, level)
        slope = np.where(active, new_slope, slope)
        season[:, :, j] = np.where(active, new_season, st)
    return sse, fitted, level, slope, season


def fit_grid(y: np.ndarray, lengths: np.ndarray, m: int, grid: np.ndarray, chunk: int = 256):
    """Choose grid parameters per series and return the chosen model's fit.

    Returns (params (S, 3), sse (S,), fitted list, level (S,), slope (S,),
    last cycle (S, m) ordered so that element ``p`` is ``s[n - m + p]``).
    """
    s_count = y.shape[0]
    params = np.empty((s_count, 3))
    for lo in range(0, s_count, chunk):
        hi = min(lo + chunk, s_count)
        size = hi - lo
        a = np.broadcast_to(grid[:, 0], (size, len(grid)))
        b = np.broadcast_to(grid[:, 1], (size, len(grid)))
        g = np.broadcast_to(grid[:, 2], (size, len(grid)))
        sse, _, _, _, _ = _run(y[lo:hi], lengths[lo:hi], m, a, b, g, keep_fitted=False)
        best = np.argmin(np.round(sse, 9), axis=1)
        params[lo:hi] = grid[best]
    return params, *evaluate(y, lengths, m, params)


def evaluate(y: np.ndarray, lengths: np.ndarray, m: int, params: np.ndarray):
    """Fit of fixed parameters per series: sse, fitted values, final level, slope and last cycle."""
    sse, fitted, level, slope, season = _run(
        y, lengths, m, params[:, :1], params[:, 1:2], params[:, 2:3], keep_fitted=True
    )
    fitted_list = [fitted[i, 0, : lengths[i]] for i in range(y.shape[0])]
    order = (lengths[:, None] + np.arange(m)[None, :]) % m
    last = np.take_along_axis(season[:, 0, :], order, axis=1)
    return sse[:, 0], fitted_list, level[:, 0], slope[:, 0], last


PARAMS = ["alpha", "beta", "gamma"]
FIT_FIELDS = [
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("n_weeks", T.IntegerType()),
    T.StructField("first_week", T.DateType()),
    T.StructField("last_week", T.DateType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("season", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.ArrayType(T.DoubleType())),
    T.StructField("y", T.ArrayType(T.DoubleType())),
]


def series_arrays(series: DataFrame, keys: Sequence[str], value_col: str = "y",
                  week_col: str = "begin_of_week") -> DataFrame:
    """One row per series: keys, first and last week, ``n_weeks`` and ``y`` ordered by week.

    The collected array is one element per week of a regular series, so its
    size is bounded by the calendar span, not by the amount of sales.
    """
    packed = series.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(week_col).alias("w"), F.col(value_col).cast("double")
                                             .alias("v")))).alias("_s")
    )
    return packed.select(
        *keys,
        F.col("_s")[0]["w"].alias("first_week"),
        F.element_at("_s", -1)["w"].alias("last_week"),
        F.size("_s").cast("int").alias("n_weeks"),
        F.transform("_s", lambda e: e["v"]).alias("y"),
    )


def _fit_batches(keys: Sequence[str], period: int, grid: np.ndarray | None, fixed: tuple | None):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.sort_values("n_weeks", kind="stable").reset_index(drop=True)
            lengths = pdf["n_weeks"].to_numpy(dtype=np.int64)
            t_max = int(lengths.max())
            y = np.zeros((len(pdf), t_max))
            for i, arr in enumerate(pdf["y"]):
                y[i, : len(arr)] = np.asarray(arr, dtype=float)
            if fixed is not None or "alpha" in pdf:
                params = pdf[PARAMS].to_numpy(dtype=float) if fixed is None else np.tile(np.array(fixed, dtype=float), (len(pdf), 1))
                sse, fitted, level, slope, last = evaluate(y, lengths, period, params)
            else:
                params, sse, fitted, level, slope, last = fit_grid(y, lengths, period, grid)
            out = pdf[list(keys)].copy()
            out["alpha"], out["beta"], out["gamma"] = params[:, 0], params[:, 1], params[:, 2]
            out["sse"] = sse
            out["n_weeks"] = lengths.astype(np.int32)
            out["first_week"] = pdf["first_week"]
            out["last_week"] = pdf["last_week"]
            out["level"], out["slope"] = level, slope
            out["season"] = list(last)
            out["fitted"] = fitted
            out["y"] = pdf["y"]
            yield out

    return fit


def fit_holt_winters(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str = "y",
    week_col: str = "begin_of_week",
    period: int = 52,
    grid_steps: int = 5,
    params: tuple[float, float, float] | DataFrame | None = None,
) -> DataFrame:
    """Fit every series of a long table (keys, week, value); one result row per series.

    Series must be regular weekly series; series shorter than ``2 * period``
    weeks (too short for the start state) give no row.
    With ``params`` the given (alpha, beta, gamma) are used instead of the grid; a table
    has them by ``keys``, and series that it lacks give no row.
    Output: keys, alpha, beta, gamma, sse, n_weeks, first_week, last_week,
    level, slope, season (the last cycle, ``s[n - m + p]`` at index ``p``),
    fitted (one-step predictions in week order) and y.
    """
    keys = list(keys)
    arrays = series_arrays(series, keys, value_col, week_col).where(F.col("n_weeks") >= 2 * period)
    schema = T.StructType([arrays.schema[k] for k in keys] + FIT_FIELDS)
    grid = parameter_grid(grid_steps)
    if isinstance(params, DataFrame):
        arrays, params = arrays.join(params.select(*keys, *PARAMS), keys), None
    return arrays.mapInPandas(_fit_batches(keys, period, grid, params), schema)


def carry_forward(models: DataFrame, values: Column) -> DataFrame:
    """The models after more weeks, their parameters kept: one step of the recursion per element of ``values``.

    A null value counts as the step's own prediction.  ``level``, ``slope``, ``season``
    and ``last_week`` move on; other columns stay as they are.
    """
    alpha, beta, gamma = map(F.col, PARAMS)

    def step(state: Column, value: Column) -> Column:
        before, season = state["season"][0], state["season"]
        trend = state["level"] + state["slope"]
        value = F.coalesce(value, trend + before)
        level = alpha * (value - before) + (1 - alpha) * trend
        return F.struct(
            level.alias("level"), (beta * (level - state["level"]) + (1 - beta) * state["slope"]).alias("slope"),
            F.concat(F.slice(season, F.lit(2), F.size(season)), F.array(gamma * (value - trend) + (1 - gamma) * before)).alias("season"))

    moved = F.aggregate(values, F.struct("level", "slope", "season"), step)
    return models.withColumns({"_moved": moved, "last_week": F.date_add("last_week", F.size(values) * 7)}).withColumns(
        {name: F.col("_moved")[name] for name in ("level", "slope", "season")}).drop("_moved")


def fitted_rows(models: DataFrame, keys: Sequence[str], week_col: str = "begin_of_week") -> DataFrame:
    """One row per history week: keys, week, ``y`` and one-step ``fitted``."""
    exploded = models.select(*keys, "first_week", F.posexplode(F.arrays_zip("y", "fitted")).alias("t", "_v"))
    return exploded.select(
        *keys, F.date_add("first_week", (F.col("t") * 7).cast("int")).alias(week_col),
        F.col("_v.y").alias("y"), F.col("_v.fitted").alias("fitted"),
    )


def _forecast_value(h, period: int):
    return (F.col("level") + h * F.col("slope")
            + F.element_at("season", ((h - 1) % period + 1).cast("int")))


def forecast_rows(models: DataFrame, keys: Sequence[str], horizon: int = 104, period: int = 52,
                  week_col: str = "begin_of_week", extra: Sequence[str] = ()) -> DataFrame:
    """``h = 1..horizon`` forecasts from each model's final state: ``l + h b + s[n - m + (h-1) mod m]``.

    ``extra`` model columns (for example the chosen parameters) are carried
    along, so a model row is read once.
    """
    exploded = models.select(*keys, *extra, "last_week", "level", "slope", "season",
                             F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return exploded.select(
        *keys,
        F.col("h").cast("int").alias("h"),
        F.date_add("last_week", (F.col("h") * 7).cast("int")).alias(week_col),
        _forecast_value(F.col("h"), period).alias("forecast"),
        *extra,
    )


def history_and_forecast(models: DataFrame, keys: Sequence[str], horizon: int = 104, period: int = 52,
                         week_col: str = "begin_of_week") -> DataFrame:
    """Fitted history weeks then ``horizon`` forecast weeks per model, from one pass over the models.

    Output: keys, week, ``value`` (fitted or forecast) and ``is_forecast``.
    """
    hist = F.transform(
        "fitted",
        lambda v, i: F.struct(F.date_add("first_week", (i * 7).cast("int")).alias("w"), v.alias("v"),
                              F.lit(False).alias("f")),
    )
    fut = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.struct(F.date_add("last_week", (h * 7).cast("int")).alias("w"),
                           _forecast_value(h, period).alias("v"), F.lit(True).alias("f")),
    )
    rows = models.select(*keys, F.explode(F.concat(hist, fut)).alias("_r"))
    return rows.select(*keys, F.col("_r.w").alias(week_col), F.col("_r.v").alias("value"),
                       F.col("_r.f").alias("is_forecast"))


# ---- estimated start state -------------------------------------------------------------------
#
# For fixed (alpha, beta, gamma) every state value is affine in the m + 2 start
# values (level, slope, m seasonal values): the recursion is run on coefficient
# vectors over [start values, 1], giving fitted = A x0 + c.  The start values
# minimising the squared error are a least-squares solution (minimum norm: the
# system has rank m + 1, since a constant can move between level and season).
# The parameters are then chosen by the grid and refined by a pattern search
# with shrinking steps inside 0 <= beta <= alpha <= 1, 0 <= gamma <= 1 - alpha.


def _affine_run(y: np.ndarray, m: int, params: np.ndarray):
    """Coefficient recursion for P parameter sets on one series ``y`` (length n)."""
    n = len(y)
    p = len(params)
    width = m + 3
    const = m + 2
    a, b, g = params[:, 0:1], params[:, 1:2], params[:, 2:3]
    level = np.zeros((p, width))
    level[:, 0] = 1.0
    slope = np.zeros((p, width))
    slope[:, 1] = 1.0
    season = np.zeros((p, m, width))
    for j in range(m):
        season[:, j, 2 + j] = 1.0
    fitted = np.empty((p, n, width))
    unit = np.zeros(width)
    unit[const] = 1.0
    for t in range(n):
        j = t % m
        s_old = season[:, j, :]
        lb = level + slope
        fitted[:, t, :] = lb + s_old
        yv = y[t] * unit
        new_level = a * (yv - s_old) + (1 - a) * lb
        slope = b * (new_level - level) + (1 - b) * slope
        season[:, j, :] = g * (yv - lb) + (1 - g) * s_old
        level = new_level
    return fitted, level, slope, season


def _affine_score(y: np.ndarray, m: int, params: np.ndarray):
    fitted, level, slope, season = _affine_run(y, m, params)
    design, offset = fitted[:, :, : m + 2], fitted[:, :, m + 2]
    target = y[None, :] - offset
    x0 = np.einsum("pkn,pn->pk", np.linalg.pinv(design), target)
    resid = target - np.einsum("pnk,pk->pn", design, x0)
    sse = (resid ** 2).sum(axis=1)
    return sse, x0, fitted, level, slope, season


def _feasible(params: np.ndarray) -> np.ndarray:
    a = np.clip(params[:, 0], 0.0, 1.0)
    b = np.clip(params[:, 1], 0.0, a)
    g = np.clip(params[:, 2], 0.0, 1.0 - a)
    return np.stack([a, b, g], axis=1)


def fit_estimated(y: np.ndarray, m: int, grid: np.ndarray, steps=(0.1, 0.05, 0.025, 0.0125, 0.00625, 0.003125),
                  max_moves: int = 25):
    """Parameters and start state of one series by least squared one-step error."""
    sse, *_ = _affine_score(y, m, grid)
    best_i = int(np.argmin(np.round(sse, 9)))
    best, best_sse = grid[best_i].copy(), float(sse[best_i])
    moves = np.array([[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1, 0], [0, 0, 1], [0, 0, -1],
                      [1, 1, 0], [-1, -1, 0], [1, 0, -1], [-1, 0, 1]], dtype=float)
    for step in steps:
        for _ in range(max_moves):
            cand = _feasible(best[None, :] + step * moves)
            cand_sse, *_ = _affine_score(y, m, cand)
            i = int(np.argmin(cand_sse))
            if cand_sse[i] < best_sse - 1e-12:
                best, best_sse = cand[i], float(cand_sse[i])
            else:
                break
    sse, x0, fitted, level, slope, season = _affine_score(y, m, best[None, :])
    vec = np.append(x0[0], 1.0)
    fit_values = fitted[0] @ vec
    n = len(y)
    last = np.array([season[0, (n + k) % m, :] @ vec for k in range(m)])
    return best, float(sse[0]), x0[0], fit_values, float(level[0] @ vec), float(slope[0] @ vec), last


ESTIMATED_FIELDS = FIT_FIELDS + [
    T.StructField("initial_level", T.DoubleType()),
    T.StructField("initial_slope", T.DoubleType()),
    T.StructField("initial_season", T.ArrayType(T.DoubleType())),
]


def _estimated_batches(keys: Sequence[str], period: int, grid: np.ndarray):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for _, rec in pdf.iterrows():
                y = np.asarray(rec["y"], dtype=float)
                params, sse, x0, fitted, level, slope, last = fit_estimated(y, period, grid)
                rows.append({
                    **{k: rec[k] for k in keys},
                    "alpha": params[0], "beta": params[1], "gamma": params[2], "sse": sse,
                    "n_weeks": np.int32(len(y)), "first_week": rec["first_week"], "last_week": rec["last_week"],
                    "level": level, "slope": slope, "season": list(last), "fitted": list(fitted), "y": list(y),
                    "initial_level": float(x0[0]), "initial_slope": float(x0[1]),
                    "initial_season": [float(v) for v in x0[2:]],
                })
            yield pd.DataFrame(rows)

    return fit


def fit_holt_winters_estimated(series: DataFrame, keys: Sequence[str], value_col: str = "y",
                               week_col: str = "begin_of_week", period: int = 52, grid_steps: int = 5) -> DataFrame:
    """Like ``fit_holt_winters`` but the start state is estimated jointly with continuous parameters.

    One series per task row; the work per series is a few hundred small
    least-squares solves, independent of the other series.  The rows are spread
    over a set number of tasks: they are too small for Spark to do so by size.
    """
    keys = list(keys)
    arrays = series_arrays(series, keys, value_col, week_col).where(F.col("n_weeks") >= 2 * period)
    schema = T.StructType([arrays.schema[k] for k in keys] + ESTIMATED_FIELDS)
    tasks = int(arrays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return arrays.repartition(tasks, *keys).mapInPandas(_estimated_batches(keys, period, parameter_grid(grid_steps)), schema)
