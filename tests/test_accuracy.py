"""Past runs, their scores and ranges against single runs scored in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weekcast.operators.holt_winters import fit_holt_winters
from weekcast.plans import accuracy
from weekcast.plans.forecast import cluster_series, compute_cluster_forecast
from weekcast.sources.demand import read_cluster_map, read_demand

AS_OF = dt.date(2024, 12, 18)
CUTOFFS = [dt.date(2018, 7, 2), dt.date(2022, 10, 3), dt.date(2024, 10, 28)]


def rates(series):
    """Sales per item in stock by cluster and week; None with sales but no stock."""
    return {(r.cluster, r.begin_of_week): r.qty_capped / r.num_instock_items if r.num_instock_items else None if r.qty_capped else 0.0
            for r in series.collect()}


@pytest.fixture(scope="module")
def runs(spark, sf_small):
    """Every scored forecast, each run made and scored on its own."""
    demand, mapping = read_demand(spark, sf_small), read_cluster_map(spark, sf_small)
    now, out = rates(cluster_series(demand, mapping, AS_OF)), []
    for cutoff in CUTOFFS:
        seen = demand.where(F.col("loaded_at") < F.lit(cutoff + dt.timedelta(days=2)).cast("timestamp_ntz")).checkpoint()
        own = rates(cluster_series(seen, mapping, cutoff))
        for r in compute_cluster_forecast(seen, mapping, cutoff)[0].where(F.col("begin_of_week") >= F.lit(cutoff)).collect():
            ahead = (r.begin_of_week - cutoff).days // 7 + 1
            actual = now.get((r.cluster, r.begin_of_week), 0.0)
            if r.begin_of_week < dt.date(2024, 12, 16) and actual is not None:
                before = r.begin_of_week - dt.timedelta(weeks=52 if ahead <= 52 else 104)
                label = next(name for last, name in accuracy.HORIZONS.items() if ahead <= last)
                out.append((r.cluster, label, r.seasonality, actual, own.get((r.cluster, before), 0.0)))
    return out


def test_scores_and_ranges_equal_single_runs(spark, sf_small, runs):
    demand, mapping = read_demand(spark, sf_small), read_cluster_map(spark, sf_small)
    past = accuracy.past_forecasts(demand, mapping, CUTOFFS, AS_OF).checkpoint()
    groups = defaultdict(list)
    for cluster, label, *rest in runs:
        groups[cluster, label].append(rest)
    found = {(r.cluster, r.horizon): r for r in accuracy.score_forecasts(past).collect()}
    assert found.keys() == groups.keys() and len(found) >= 20
    for key, rows in groups.items():
        mean = lambda f: sum(f(*row) for row in rows) / len(rows)
        want = (len(rows), mean(lambda f, a, n: abs(f - a)), mean(lambda f, a, n: f - a), mean(lambda f, a, n: abs(n - a)))
        r = found[key]
        assert (r.forecasts, r.mae, r.bias, r.naive_mae) == pytest.approx(want, rel=1e-9)

    forecast = spark.createDataFrame([(dt.date(2024, 12, 9), 1.0, "c"), (dt.date(2024, 12, 16), 1.0, "SEAS_CLUSTER1"),
                                      (dt.date(2026, 12, 7), 2.0, "SEAS_CLUSTER1"), (dt.date(2024, 12, 16), 1.0, "new")],
                                     "begin_of_week date, seasonality double, cluster string")
    ranges = {(r.cluster, r.begin_of_week): r for r in accuracy.forecast_ranges(forecast, past, AS_OF).collect()}
    assert len(ranges) == 3 and tuple(ranges["new", dt.date(2024, 12, 16)])[4:] == (None, None, 0)
    for week, label, value in ((dt.date(2024, 12, 16), "1-13", 1.0), (dt.date(2026, 12, 7), "53-104", 2.0)):
        misses = sorted(math.log1p(a) - math.log1p(f) for f, a, _ in groups["SEAS_CLUSTER1", label] if a > -1)
        least = lambda share: next(m for k, m in enumerate(misses) if (k + 1) * 100 >= share * len(misses))
        r = ranges["SEAS_CLUSTER1", week]
        assert (r.horizon, r.misses) == (label, len(misses))
        assert (r.low, r.high) == pytest.approx(((1 + value) * math.exp(least(10)) - 1, (1 + value) * math.exp(least(90)) - 1))


def test_change_reasons_equal_single_runs(spark, sf_small):
    demand, mapping = read_demand(spark, sf_small), read_cluster_map(spark, sf_small)
    before, cutoff = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    found, _skipped = accuracy.change_reasons(demand, mapping, [before, cutoff])
    found = {(r.cluster, r.begin_of_week): r for r in found.collect()}

    def run(as_of, loaded, params=None):
        """One run on its own: the forecasts, and the parameters of each cluster."""
        seen = demand.where(F.col("loaded_at") < F.lit(loaded + dt.timedelta(days=2)).cast("timestamp_ntz"))
        series = cluster_series(seen, mapping, as_of).checkpoint()
        models = {}
        for cluster in {r.cluster for r in series.where("valid").select("cluster").distinct().collect()}:
            fit = fit_holt_winters(series.where(F.col("cluster") == cluster), ["cluster"], params=params and params.get(cluster))
            models[cluster] = fit.first()
        curve = {(c, m.last_week + dt.timedelta(weeks=h)): math.expm1(m.level + h * m.slope + m.season[(h - 1) % 52])
                 for c, m in models.items() for h in range(1, 105)}
        return curve, {c: (m.alpha, m.beta, m.gamma) for c, m in models.items()}

    previous, params = run(before, before)
    steps = {"previous": previous, "with_late_rows": run(before, cutoff, params)[0], "with_new_week": run(cutoff, cutoff, params)[0],
             "refitted": run(cutoff, cutoff)[0]}
    shared = {key for key in previous if key[1] >= cutoff and all(key in step for step in steps.values())}
    assert found.keys() == shared and len(shared) >= 103
    for name, step in steps.items():
        for key in shared:
            assert found[key].cutoff == cutoff and found[key][name] == pytest.approx(step[key], rel=1e-9, abs=1e-12)
