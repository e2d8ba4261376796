"""Properties: results do not depend on row order or partitioning; seasonal cycles sum to zero."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from weekcast.operators.decompose import seasonal_decompose
from weekcast.operators.holt_winters import fit_holt_winters


def _frame(spark, ys, partitions, seed):
    start = dt.date(2018, 1, 1)
    rows = [(k, start + dt.timedelta(days=7 * i), float(v)) for k, y in ys.items() for i, v in enumerate(y)]
    rng = np.random.default_rng(seed)
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k string, begin_of_week date, y double").repartition(partitions)


series = st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=104, max_size=140)


@settings(max_examples=4, deadline=None)
@given(a=series, b=series, partitions=st.integers(1, 6), seed=st.integers(0, 1000))
def test_decomposition_is_order_free_and_cycles_sum_to_zero(spark, a, b, partitions, seed):
    ys = {"a": a, "b": b}
    one = {(r.k, r.t): r.seasonal for r in seasonal_decompose(_frame(spark, ys, 1, 0), ["k"]).collect()}
    other = {(r.k, r.t): r.seasonal for r in seasonal_decompose(_frame(spark, ys, partitions, seed), ["k"]).collect()}
    assert one.keys() == other.keys()
    for key, v in one.items():
        assert other[key] == pytest.approx(v, abs=1e-9)
    for k in ys:
        assert sum(one[(k, t)] for t in range(52)) == pytest.approx(0.0, abs=1e-9)


@settings(max_examples=3, deadline=None)
@given(a=series, partitions=st.integers(1, 6), seed=st.integers(0, 1000))
def test_holt_winters_is_order_free(spark, a, partitions, seed):
    ys = {"a": a, "b": list(reversed(a))}
    cols = ["k", "alpha", "beta", "gamma", "sse", "level", "slope"]
    one = sorted(tuple(r) for r in fit_holt_winters(_frame(spark, ys, 1, 0), ["k"]).select(*cols).collect())
    other = sorted(tuple(r) for r in fit_holt_winters(_frame(spark, ys, partitions, seed), ["k"])
                   .select(*cols).collect())
    for x, y in zip(one, other):
        assert x[:4] == y[:4]
        assert x[4:] == pytest.approx(y[4:], abs=1e-9)
