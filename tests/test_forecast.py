"""Forecast family: series jobs against SQL, Holt-Winters against a plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weekcast.operators.holt_winters import fit_holt_winters, forecast_rows, parameter_grid
from weekcast.plans import forecast as FC
from weekcast.plans import forecast_oracle as O
from weekcast.sources.demand import SNAPSHOT_DATE

CASES = [
    ("cluster_gap_filled_weeks", FC.cluster_gap_filled_weeks, O.CLUSTER_GAP_FILLED_WEEKS_SQL),
    ("cluster_future_weeks", FC.cluster_future_weeks, O.CLUSTER_FUTURE_WEEKS_SQL),
    ("cluster_decomposition", FC.cluster_decomposition, O.CLUSTER_DECOMPOSITION_SQL),
    ("category_decomposition", FC.category_decomposition, O.CATEGORY_DECOMPOSITION_SQL),
    ("unusual_category_weeks", FC.unusual_category_weeks, O.UNUSUAL_CATEGORY_WEEKS_SQL),
    ("article_gap_filled_weeks", FC.article_gap_filled_weeks, O.ARTICLE_GAP_FILLED_WEEKS_SQL),
    ("article_decomposition", FC.article_decomposition, O.ARTICLE_DECOMPOSITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_series_jobs_match_sql(spark, data_root, name, job, sql):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        assert_same(job(spark, folder), sql, folder, rel=1e-6, abs_=1e-7)


def brute_force(y, m, alpha, beta, gamma):
    """Plain-Python recursion, one parameter set, first-cycle start."""
    level = sum(y[:m]) / m
    slope = (sum(y[m:2 * m]) / m - level) / m
    season = [y[j] - level for j in range(m)]
    fitted, sse = [], 0.0
    for t, v in enumerate(y):
        s_old = season[t]
        f = level + slope + s_old
        fitted.append(f)
        sse += (v - f) ** 2
        new_level = alpha * (v - s_old) + (1 - alpha) * (level + slope)
        new_slope = beta * (new_level - level) + (1 - beta) * slope
        season.append(gamma * (v - level - slope) + (1 - gamma) * s_old)
        level, slope = new_level, new_slope
    return sse, fitted, level, slope, season[-m:]


def _long(spark, series):
    start = dt.date(2019, 1, 7)
    rows = [(k, start + dt.timedelta(days=7 * i), float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "k string, begin_of_week date, y double")


def test_period_four_golden(spark):
    y = [5, 9, 4, 2, 8, 13, 6, 5, 12, 15, 11, 7]
    models = fit_holt_winters(_long(spark, {"a": y}), ["k"], period=4, params=(0.5, 0.25, 0.25))
    m = models.first()
    assert m.sse == pytest.approx(31.9862, abs=1e-4)
    assert list(m.fitted) == pytest.approx([5.75, 10.03125, 5.042969, 2.918457, 5.553894, 11.294563, 7.94546,
                                            5.561784, 9.422236, 15.265561, 9.993855, 9.776471], abs=1e-6)
    fc = [r.forecast for r in forecast_rows(models, ["k"], 5, 4).orderBy("h").collect()]
    assert fc == pytest.approx([13.382201, 16.971327, 11.929037, 9.915868, 15.603951], abs=1e-6)


def test_grid_choice_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    series = {
        "seasonal": [2 + np.sin(2 * np.pi * t / 52) + 0.01 * t + rng.normal(0, 0.2) for t in range(160)],
        "short": [1 + 0.5 * np.cos(2 * np.pi * t / 52) + rng.normal(0, 0.3) for t in range(104)],
        "flat": [0.0] * 120,
    }
    got = {r.k: r for r in fit_holt_winters(_long(spark, series), ["k"], period=52).collect()}
    grid = parameter_grid()
    for k, y in series.items():
        scores = [(round(brute_force(y, 52, *p)[0], 9), *p) for p in grid]
        best = min(scores)
        r = got[k]
        assert (r.alpha, r.beta, r.gamma) == best[1:], k
        sse, fitted, level, slope, last = brute_force(y, 52, r.alpha, r.beta, r.gamma)
        assert r.sse == pytest.approx(sse, rel=1e-9, abs=1e-9)
        assert list(r.fitted) == pytest.approx(fitted, abs=1e-9)
        assert (r.level, r.slope) == pytest.approx((level, slope), abs=1e-9)
        assert list(r.season) == pytest.approx(last, abs=1e-9)


def test_cluster_params_match_brute_force(spark, sf_mid):
    series = FC.cluster_gap_filled_weeks(spark, sf_mid).orderBy("cluster", "begin_of_week").toPandas()
    params = {r.cluster: r for r in FC.holt_winters_params(spark, sf_mid).collect()}
    grid = parameter_grid()
    for cluster, g in series.groupby("cluster"):
        y = list(g["log_sales_norm"])
        best = min((round(brute_force(y, 52, *p)[0], 9), *p) for p in grid)
        r = params[cluster]
        assert (r.alpha, r.beta, r.gamma) == best[1:]
        assert r.sse == pytest.approx(best[0], abs=1e-8)
        assert r.n_weeks == len(y)


def _expm1(values):
    return [math.expm1(v) for v in values]


def test_cluster_fits_and_forecasts_match_brute_force(spark, sf_mid):
    series = FC.cluster_gap_filled_weeks(spark, sf_mid).orderBy("cluster", "begin_of_week").toPandas()
    params = {r.cluster: (r.alpha, r.beta, r.gamma) for r in FC.holt_winters_params(spark, sf_mid).collect()}
    tables = [job(spark, sf_mid).orderBy("cluster", "begin_of_week").toPandas()
              for job in (FC.holt_winters_fitted, FC.holt_winters_forecast, FC.cluster_forecast)]
    assert all(set(table["cluster"]) == set(params) for table in tables)
    for cluster, own in series[series["cluster"].isin(list(params))].groupby("cluster"):
        fitted, forecast, both = (table[table["cluster"] == cluster] for table in tables)
        y, weeks = list(own["log_sales_norm"]), list(own["begin_of_week"])
        _sse, want, level, slope, season = brute_force(y, 52, *params[cluster])
        ahead = [level + h * slope + season[(h - 1) % 52] for h in range(1, 105)]
        future = [weeks[-1] + dt.timedelta(weeks=h) for h in range(1, 105)]
        assert list(fitted["begin_of_week"]) == weeks and list(fitted["y"]) == pytest.approx(y)
        assert list(fitted["fitted"]) == pytest.approx(want, abs=1e-9)
        assert list(forecast["begin_of_week"]) == future and list(forecast["h"]) == list(range(1, 105))
        assert list(forecast["forecast"]) == pytest.approx(ahead, abs=1e-9)
        assert list(both["begin_of_week"]) == weeks + future
        assert list(both["seasonality"]) == pytest.approx(_expm1(want + ahead), abs=1e-8)


def test_article_forecasts_match_brute_force(spark, sf_small):
    series = FC.article_gap_filled_weeks(spark, sf_small).orderBy("article_id", "begin_of_week").toPandas()
    found = dict(list(FC.article_holt_winters_forecast(spark, sf_small).orderBy("article_id", "h").toPandas().groupby("article_id")))
    long = {article: own for article, own in series.groupby("article_id") if len(own) >= 104}
    assert found.keys() == long.keys() and len(long) > 5
    for article, own in long.items():
        y = [math.log1p(max(q, 0.0)) for q in own["qty_capped"]]
        best = min((round(brute_force(y, 52, *p)[0], 9), *p) for p in parameter_grid())
        _sse, _fitted, level, slope, season = brute_force(y, 52, *best[1:])
        rows = found[article]
        assert tuple(rows[["alpha", "beta", "gamma"]].iloc[0]) == best[1:]
        assert list(rows["begin_of_week"]) == [own["begin_of_week"].iloc[-1] + dt.timedelta(weeks=h) for h in range(1, 105)]
        assert list(rows["forecast"]) == pytest.approx(_expm1(level + h * slope + season[(h - 1) % 52] for h in range(1, 105)), rel=1e-7, abs=1e-8)


def test_cluster_forecast_shape(spark, sf_mid):
    out = FC.cluster_forecast(spark, sf_mid)
    per = {r.cluster: r["count"] for r in out.groupBy("cluster").count().collect()}
    weeks = {r.cluster: r["count"] for r in FC.cluster_gap_filled_weeks(spark, sf_mid).groupBy("cluster").count()
             .collect()}
    assert per == {c: n + 104 for c, n in weeks.items()}
    assert out.where(F.col("seasonality").isNull()).count() == 0


def test_estimated_fit_never_worse_than_first_cycle(spark, sf_mid):
    grid = {r.cluster: r.sse for r in FC.holt_winters_params(spark, sf_mid).collect()}
    est = FC.holt_winters_estimated_params(spark, sf_mid).collect()
    assert {r.cluster for r in est} == set(grid)
    for r in est:
        assert r.sse <= grid[r.cluster] + 1e-9
        assert 0 <= r.beta <= r.alpha <= 1 and 0 <= r.gamma <= 1 - r.alpha + 1e-12
        assert len(r.initial_season) == 52


def test_estimated_fit_recovers_exact_model(spark):
    # a noise-free series made by the model itself from a known start state
    a, b, g, m = 0.4, 0.2, 0.3, 4
    level, slope, season = 3.0, 0.5, [1.0, -2.0, 0.5, 0.5]
    y = []
    for t in range(24):
        st = season[t]
        v = level + slope + st + (0.3 if t % 5 == 0 else -0.1)
        y.append(v)
        new_level = a * (v - st) + (1 - a) * (level + slope)
        new_slope = b * (new_level - level) + (1 - b) * slope
        season.append(g * (v - level - slope) + (1 - g) * st)
        level, slope = new_level, new_slope
    from weekcast.operators.holt_winters import fit_holt_winters_estimated

    r = fit_holt_winters_estimated(_long(spark, {"a": y}), ["k"], period=4).first()
    first = fit_holt_winters(_long(spark, {"a": y}), ["k"], period=4).first()
    assert r.sse <= first.sse
    assert len(r.fitted) == len(y)
    assert r.sse == pytest.approx(sum((u - f) ** 2 for u, f in zip(y, r.fitted)), rel=1e-9, abs=1e-12)


def test_estimated_forecast_shape(spark, sf_small):
    out = FC.cluster_forecast_estimated(spark, sf_small)
    base = FC.cluster_forecast(spark, sf_small)
    assert out.count() == base.count()


def _demand(spark, rows):
    from weekcast.sources.demand import DEMAND_SCHEMA

    return spark.createDataFrame(rows, DEMAND_SCHEMA)


def test_cluster_series_edges_and_skips(spark):
    # made-up feed: cluster A is regular apart from a 0/0 week, a missing Monday and a Tuesday row;
    # cluster B has one week with sales but no stock, cluster C is too short
    start = dt.date(2017, 1, 2)
    t = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(120):
        w = start + dt.timedelta(days=7 * i)
        if i == 30:
            continue  # a missing Monday: filled with zero sales and stock
        qty, stock = (0.0, 0) if i == 20 else (6.0, 3)
        rows.append((1, w, "Duft", "Damenduft", qty, qty, 1, stock, t))
        rows.append((2, w, "Haar", "Shampoo", 4.0, 4.0, 1, 0 if i == 50 else 2, t))
        if i < 60:
            rows.append((3, w, "Make-up", "Augen", 1.0, 1.0, 1, 1, t))
    rows.append((1, start + dt.timedelta(days=7 * 40 + 1), "Duft", "Damenduft", 99.0, 99.0, 1, 1, t))
    demand = _demand(spark, rows)
    mapping = spark.createDataFrame([("Duft_Damenduft", "A"), ("Haar_Shampoo", "B"), ("Make-up_Augen", "C")],
                                    "category_level string, cluster string")
    flagged = FC.cluster_series(demand, mapping, since=dt.date(2016, 1, 1), as_of=SNAPSHOT_DATE)
    a = {r.begin_of_week: r for r in flagged.where("cluster = 'A'").collect()}
    assert len(a) == 120
    assert a[start + dt.timedelta(days=7 * 20)].y == 0.0
    assert a[start + dt.timedelta(days=7 * 30)].y == 0.0
    assert a[start].y == pytest.approx(np.log(3.0))
    assert all(w.weekday() == 0 for w in a)
    result, skipped = FC.compute_cluster_forecast(demand, mapping, since=dt.date(2016, 1, 1), as_of=SNAPSHOT_DATE)
    counts = {r.cluster: r["count"] for r in result.groupBy("cluster").count().collect()}
    assert counts == {"A": 120 + 104}
    reasons = {r.cluster: r.reason for r in skipped.collect()}
    assert set(reasons) == {"B", "C"}
    assert "no stock" in reasons["B"] and "only 60 weeks" in reasons["C"]


def test_backtests(spark, sf_mid):
    grid = {r.cluster: r for r in FC.holt_winters_backtest(spark, sf_mid).collect()}
    est = {r.cluster: r for r in FC.holt_winters_estimated_backtest(spark, sf_mid).collect()}
    weeks = {r.cluster: r["count"] for r in FC.cluster_gap_filled_weeks(spark, sf_mid).groupBy("cluster").count()
             .collect()}
    assert set(grid) == {c for c, n in weeks.items() if n - 52 >= 104}
    assert set(est) == set(grid)
    for c, r in grid.items():
        assert r.n_train == weeks[c] - 52
        assert r.rmse >= r.mae >= 0 and r.naive_mae >= 0
        assert est[c].grid_mae == pytest.approx(r.mae)


def test_short_series_give_no_model(spark):
    models = fit_holt_winters(_long(spark, {"short": [1.0] * 103, "ok": [1.0, 2.0] * 52}), ["k"], period=52)
    assert [r.k for r in models.collect()] == ["ok"]


def test_demand_measures_operator(spark):
    from weekcast.operators.weekly import demand_measures

    df = spark.createDataFrame([(6.0, 3), (0.0, 0), (-2.0, 1)], "qty_capped double, num_instock_items bigint")
    rows = demand_measures(df).collect()
    assert rows[0].sales_norm == 2.0 and rows[0].log_sales_norm == pytest.approx(np.log(3.0))
    assert rows[1].sales_norm is None and rows[1].log_sales == 0.0
    assert rows[2].log_sales is None and rows[2].log_sales_norm is None


def test_category_skips_complement_forecasts(spark, data_root):
    import os

    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        fc = {r.category_level for r in FC.category_holt_winters_forecast(spark, folder)
              .select("category_level").distinct().collect()}
        skips = {r.category_level: r.reason for r in FC.category_forecast_skips(spark, folder).collect()}
        assert not fc & set(skips)
        assert all(reason for reason in skips.values())


def test_article_series_are_spread_by_the_size_of_the_feed(spark):
    weeks, copies = 110, 400
    # made-up feed of four splits: 50 articles with one row a week, and one article that holds many copies of a row
    rows = spark.range(0, 50 * weeks + copies, 1, 4).select(
        F.when(F.col("id") < 50 * weeks, F.col("id") % 50).otherwise(99).alias("article_id"),
        F.expr(f"date_add(date'2020-01-06', int(if(id < {50 * weeks}, id div 50, 0)) * 7)").alias("begin_of_week"),
        F.lit(2.0).alias("qty_capped"), F.lit(3).cast("long").alias("num_instock_items"))
    series = FC.article_weeks(rows, "2024-01-01")
    held = series.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("article_id").alias("articles")).collect()
    assert len(held) > 20 and max(r.articles for r in held) <= 8
    found = {r.article_id: (r.n, r.qty, r.stock) for r in series.groupBy("article_id").agg(
        F.count("*").alias("n"), F.sum("qty_capped").alias("qty"), F.sum("num_instock_items").alias("stock")).collect()}
    assert found == {**{k: (weeks, 2.0 * weeks, 3 * weeks) for k in range(50)}, 99: (1, 2.0 * copies, 3 * copies)}
