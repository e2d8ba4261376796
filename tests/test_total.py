"""The total seasonal curve against independent SQL, plus decomposition laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weekcast.operators.decompose import seasonal_decompose
from weekcast.plans import total, total_oracle

CASES = [
    ("total_seasonality", total.total_seasonality, total_oracle.TOTAL_SEASONALITY_SQL),
    ("total_decomposition", total.total_decomposition, total_oracle.TOTAL_DECOMPOSITION_SQL),
    ("total_last_cycle", total.total_last_cycle, total_oracle.TOTAL_LAST_CYCLE_SQL),
    ("total_seasonal_extension", total.total_seasonal_extension, total_oracle.TOTAL_SEASONAL_EXTENSION_SQL),
    ("total_moving_average", total.total_moving_average, total_oracle.TOTAL_MOVING_AVERAGE_SQL),
    ("holiday_smoothing_january", total.holiday_smoothing_january, total_oracle.HOLIDAY_SMOOTHING_JANUARY_SQL),
    ("ordered_total_series", total.ordered_total_series, total_oracle.ORDERED_TOTAL_SERIES_SQL),
    ("total_seasonality_log_sales", total.total_seasonality_log_sales,
     total_oracle.TOTAL_SEASONALITY_LOG_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_total_family_matches_sql(spark, data_root, name, job, sql):
    import os

    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        assert_same(job(spark, folder), sql, folder)


def test_total_curve_row_count(spark, sf_small):
    rows = total.total_seasonality(spark, sf_small).collect()
    assert len(rows) == 519 + 104


def _series(spark, values, key="a"):
    start = dt.date(2020, 1, 6)
    return spark.createDataFrame(
        [(key, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)],
        "k string, begin_of_week date, y double",
    )


def test_period_four_decomposition_golden(spark):
    y = [5, 9, 4, 2, 8, 13, 6, 5, 12, 15, 11, 7]
    out = seasonal_decompose(_series(spark, y), ["k"], period=4).orderBy("t").collect()
    trend = [3.9375, 4.6875, 5.375, 6.25, 7.0, 7.625, 8.5, 9.25, 10.125, 11.0, 11.7625, 12.5875]
    seasonal = [1.404167, 4.654167, -1.454167, -4.604167] * 3
    assert [round(r.trend, 6) for r in out] == pytest.approx(trend, abs=1e-6)
    assert [r.seasonal for r in out] == pytest.approx(seasonal, abs=1e-6)


def test_line_plus_cycle_comes_back_exactly(spark):
    cycle = [2, -1, -3, 2]
    y = [10 + t + cycle[t % 4] for t in range(12)]
    out = seasonal_decompose(_series(spark, y), ["k"], period=4).orderBy("t").collect()
    assert [r.trend for r in out] == pytest.approx([10 + t for t in range(12)], abs=1e-9)
    assert [r.seasonal for r in out] == pytest.approx([cycle[t % 4] for t in range(12)], abs=1e-9)


def test_many_series_match_one_at_a_time(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    a = list(rng.normal(size=120))
    b = list(rng.normal(size=110) * 3 + 1)
    both = _series(spark, a, "a").unionByName(_series(spark, b, "b"))
    together = {(r.k, r.t): r.seasonal for r in seasonal_decompose(both, ["k"]).collect()}
    alone_a = {(r.k, r.t): r.seasonal for r in seasonal_decompose(_series(spark, a, "a"), ["k"]).collect()}
    for key, v in alone_a.items():
        assert together[key] == pytest.approx(v, abs=1e-12)
    seas = seasonal_decompose(_series(spark, b, "b"), ["k"]).where(F.col("t") < 52).agg(F.sum("seasonal")).first()[0]
    assert seas == pytest.approx(0.0, abs=1e-9)


def _feed(spark, weeks, stock=5):
    # made-up feed rows: one article, sales 1 + week index mod 7
    from weekcast.sources.demand import DEMAND_SCHEMA

    rows = [(1, w, "Duft", "Damenduft", 1.0, float(1 + i % 7), 1, stock, dt.datetime(2020, 1, 1))
            for i, w in enumerate(weeks)]
    return spark.createDataFrame(rows, DEMAND_SCHEMA)


def test_curve_fails_with_no_rows_on_gap_short_or_zero_stock(spark):
    start = dt.date(2019, 1, 7)
    full = [start + dt.timedelta(days=7 * i) for i in range(110)]
    assert total.compute_total_seasonality(_feed(spark, full), as_of="2024-12-18").count() == 110 + 104
    gap = full[:50] + full[51:]
    assert total.compute_total_seasonality(_feed(spark, gap), as_of="2024-12-18").count() == 0
    assert total.compute_total_seasonality(_feed(spark, full[:103]), as_of="2024-12-18").count() == 0
    assert total.compute_total_seasonality(_feed(spark, full[:104]), as_of="2024-12-18").count() == 208
    assert total.compute_total_seasonality(_feed(spark, full, stock=0), as_of="2024-12-18").count() == 0
    with pytest.raises(Exception):
        total.compute_total_seasonality(_feed(spark, gap), as_of="2024-12-18", strict=True).collect()
    # a Tuesday row is quarantined, not part of the series
    tuesday = full + [full[10] + dt.timedelta(days=1)]
    assert total.compute_total_seasonality(_feed(spark, tuesday), as_of="2024-12-18").count() == 110 + 104


def test_smoothing_golden(spark):
    from weekcast.operators.series import centered_moving_average, holiday_smoothing

    weeks = [dt.date(2019, 11, 11) + dt.timedelta(days=7 * i) for i in range(12)]
    seasonal = [0, 0, 5, 10, 20, 40, 10, 5, -10, -5, 0, 0]
    df = spark.createDataFrame([(w, float(s)) for w, s in zip(weeks, seasonal)], "begin_of_week date, seasonal double")
    ma = centered_moving_average(df, [], "seasonal", 5)
    default = [r.smooth_seasonality for r in holiday_smoothing(ma).orderBy("begin_of_week").collect()]
    january = [r.smooth_seasonality for r in holiday_smoothing(ma, raw_january_days=21).orderBy("begin_of_week")
               .collect()]
    assert default == pytest.approx([0, 0, 7, 10, 20, 40, 10, 5, 0, -2, 0, 0])
    assert january == pytest.approx([0, 0, 7, 10, 20, 40, 10, 5, -10, -5, 0, 0])
    even = spark.createDataFrame([(weeks[i], float(2 ** i)) for i in range(7)], "begin_of_week date, seasonal double")
    got = [r.ma for r in centered_moving_average(even, [], "seasonal", 4).orderBy("begin_of_week").collect()]
    assert got == [None, None, 3.75, 7.5, 15.0, 30.0, None]
