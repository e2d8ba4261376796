"""Streaming jobs: final state equals the batch result for any batch boundaries and across restarts."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weekcast.operators.weekly import with_category
from weekcast.plans import total as T
from weekcast.plans.forecast import cluster_series, fit_valid
from weekcast.sources.demand import DEMAND_SCHEMA, SNAPSHOT_DATE, read_cluster_map, read_demand
from weekcast.streaming import feed as S
from weekcast.streaming import feed_oracle as O

CASES = [
    ("stream_category_week_totals", S.stream_category_week_totals, O.STREAM_CATEGORY_WEEK_TOTALS_SQL),
    ("stream_total_seasonality", S.stream_total_seasonality, O.STREAM_TOTAL_SEASONALITY_SQL),
    ("stream_demand_quarantine", S.stream_demand_quarantine, O.STREAM_DEMAND_QUARANTINE_SQL),
    ("stream_latest_versions", S.stream_latest_versions, O.STREAM_LATEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_streams_match_sql(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.fixture(scope="module")
def load_files(spark, sf_small, tmp_path_factory):
    """The small feed split into four files by load time, as successive loads would land."""
    root = tmp_path_factory.mktemp("loads")
    demand = read_demand(spark, sf_small)
    ts = demand.select(F.unix_timestamp(F.col("loaded_at").cast("timestamp")).alias("s"))
    bounds = ts.approxQuantile("s", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(4):
        cond = F.lit(True)
        s = F.unix_timestamp(F.col("loaded_at").cast("timestamp"))
        if edges[i] is not None:
            cond = cond & (s > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (s <= F.lit(edges[i + 1]))
        part = root / f"part{i}"
        demand.where(cond).coalesce(1).write.parquet(str(part))
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        paths.append(str(part / src))
    return paths


def _feed_dir(tmp_path, files):
    d = tmp_path / "feed"
    d.mkdir(exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, d / f"demand_weeks_{i:03d}.parquet")
    return str(d)


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_totals_survive_restart_and_small_batches(spark, sf_small, load_files, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    feed = _feed_dir(tmp_path, load_files[:2])
    S.category_week_totals(S.read_feed_stream(spark, feed, max_files_per_trigger=1), sink, ckpt)
    _feed_dir(tmp_path, load_files)  # two more loads land; the stream restarts from its checkpoint
    S.category_week_totals(S.read_feed_stream(spark, feed, max_files_per_trigger=1), sink, ckpt)
    got = spark.read.parquet(sink)
    cols = ["category_level", "begin_of_week", "qty_capped", "num_instock_items", "rows"]
    demand = read_demand(spark, sf_small).where(F.col("begin_of_week").isNotNull())
    from weekcast.operators.weekly import category_week_totals

    want = category_week_totals(demand)
    a, b = _sorted(got, cols), _sorted(want, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[3:] == y[3:] and x[2] == pytest.approx(y[2])


def test_quarantine_exactly_once_across_restart(spark, sf_small, load_files, tmp_path):
    clean, bad, ckpt = str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    feed = _feed_dir(tmp_path, load_files[:3])
    S.quarantine(S.read_feed_stream(spark, feed, max_files_per_trigger=2), clean, bad, ckpt)
    _feed_dir(tmp_path, load_files)
    S.quarantine(S.read_feed_stream(spark, feed, max_files_per_trigger=2), clean, bad, ckpt)
    demand = read_demand(spark, sf_small)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_clean + n_bad == demand.count()
    assert n_clean == demand.where(F.weekday("begin_of_week") == 0).count()


def test_total_curve_republished_to_batch_result(spark, sf_small, load_files, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    feed = _feed_dir(tmp_path, load_files)
    S.total_curve(S.read_feed_stream(spark, feed, max_files_per_trigger=1), sink, ckpt, as_of=SNAPSHOT_DATE)
    got = {r.begin_of_week: r.smooth_seasonality for r in spark.read.parquet(sink).collect()}
    want = {r.begin_of_week: r.smooth_seasonality for r in T.total_seasonality(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_a_folder_of_part_files_streams_like_one_file_and_resumes(spark, sf_small, tmp_path):
    read_demand(spark, sf_small).repartition(3).write.parquet(str(tmp_path / "demand_weeks.parquet"))
    (tmp_path / "demand_weeks_backup.parquet").mkdir()
    one, parts = S.stream_demand_quarantine(spark, sf_small).count(), S.stream_demand_quarantine(spark, str(tmp_path)).count()
    assert one == parts == read_demand(spark, sf_small).where(F.weekday("begin_of_week") == 0).count()
    assert S.stream_demand_quarantine(spark, str(tmp_path)).count() == parts


def test_carried_forecast_equals_the_recursion_in_python(spark, sf_small, load_files, tmp_path):
    mapping, as_of = read_cluster_map(spark, sf_small), dt.date(2024, 12, 18)
    demand = read_demand(spark, sf_small)
    known = demand.where(F.col("loaded_at") < F.lit(dt.date(2023, 12, 20)).cast("timestamp_ntz"))
    models = fit_valid(cluster_series(known, mapping, dt.date(2023, 12, 18)), ["cluster"]).collect()

    sums = {}
    rows = with_category(demand).join(mapping, "category_level").where("begin_of_week >= '2023-01-01'")
    for r in rows.select("cluster", "begin_of_week", "qty_capped", "num_instock_items", F.to_date("loaded_at").alias("day")).collect():
        if r.day < r.begin_of_week + dt.timedelta(days=9):
            sales, stock = sums.get((r.cluster, r.begin_of_week), (0, 0))
            sums[r.cluster, r.begin_of_week] = sales + (r.qty_capped or 0), stock + (r.num_instock_items or 0)
    want = {}
    for m in models:
        level, slope, season, week = m.level, m.slope, list(m.season), m.last_week + dt.timedelta(days=7)
        while week <= dt.date(2024, 12, 9):
            sales, stock = sums.get((m.cluster, week), (0, 0))
            y = math.log1p(sales / stock) if stock and sales > -stock else level + slope + season[0] if sales or stock else 0.0
            old, trend, before = level, level + slope, season.pop(0)
            level = m.alpha * (y - before) + (1 - m.alpha) * trend
            slope = m.beta * (level - old) + (1 - m.beta) * slope
            season.append(m.gamma * (y - trend) + (1 - m.gamma) * before)
            week += dt.timedelta(days=7)
        want |= {(m.cluster, week + dt.timedelta(weeks=h)): math.expm1(level + (h + 1) * slope + season[h % 52]) for h in range(104)}

    found = {(r.cluster, r.begin_of_week): r.seasonality for r in S.stream_cluster_forecast(spark, sf_small).collect()}
    assert found.keys() == want.keys() and len(found) >= 104
    assert found == pytest.approx(want, rel=1e-9, abs=1e-12)

    # the same feed in four loads, with a restart after the second
    sink, progress = str(tmp_path / "sink"), str(tmp_path / "progress")
    S.start_models(spark.createDataFrame(models), sink)
    for loads in (load_files[:2], load_files):
        feed = S.read_feed_stream(spark, _feed_dir(tmp_path, loads), max_files_per_trigger=1)
        S.carried_forecast(feed, mapping, sink, progress, as_of)
    ended = S.close_weeks(spark, sink, as_of)
    assert {(r.cluster, r.begin_of_week): r.seasonality for r in ended.collect()} == pytest.approx(found, rel=1e-9, abs=1e-12)
