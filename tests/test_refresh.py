"""Sinks and the weekly refresh: types, failures, definitions kept, reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weekcast.plans import refresh as R
from weekcast.plans import refresh_oracle as O
from weekcast.plans.forecast import cluster_forecast
from weekcast.sinks.tables import conform_sink_types, overwrite_table, save_table, saved_table
from weekcast.sinks.versions import Versions
from weekcast.sources.demand import read_cluster_map, read_demand


def test_sink_typed_total_matches_sql(spark, sf_mid):
    out = R.sink_typed_total(spark, sf_mid)
    assert dict(out.dtypes)["smooth_seasonality"] == "decimal(36,15)"
    assert_same(out, O.SINK_TYPED_TOTAL_SQL, sf_mid, rel=1e-9, abs_=2e-15)


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf"), 1e22])
def test_unstorable_values_fail(spark, bad):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 8), bad)], "w date, v double")
    with pytest.raises(Exception):
        conform_sink_types(df).collect()


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.0000000000000005,), (-0.0000000000000005,), (2.5,)], "v double")
    got = [r.v for r in conform_sink_types(df).collect()]
    import decimal

    assert got == [decimal.Decimal("0.000000000000001"), decimal.Decimal("-0.000000000000001"),
                   decimal.Decimal("2.500000000000000")]


def test_overwrite_keeps_definition_and_rows_on_failure(spark, tmp_path):
    name = "weekcast_test_sink"
    location = str(tmp_path / name)
    spark.sql(f"CREATE TABLE {name} (w DATE, v DECIMAL(36,15), label VARCHAR(600)) USING parquet "
              f"LOCATION '{location}' COMMENT 'kept'")
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1.5, "a")], "w date, v double, label string")
    overwrite_table(spark, first, name, root=str(tmp_path))
    overwrite_table(spark, first, name, root=str(tmp_path))
    assert spark.table(name).count() == 1
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Comment"]
    assert comment and comment[0].data_type == "kept"
    failing = first.withColumn("v", F.when(F.lit(True), F.lit(float("nan"))))
    with pytest.raises(Exception):
        overwrite_table(spark, failing, name, root=str(tmp_path))
    rows = spark.table(name).collect()
    assert len(rows) == 1 and float(rows[0].v) == 1.5


def test_a_save_that_stops_leaves_the_version_before(spark, tmp_path):
    root = str(tmp_path)
    assert saved_table(spark, "t", root) is None
    save_table(spark, spark.range(3), "t", root)
    with pytest.raises(Exception):
        save_table(spark, spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")), "t", root)
    assert saved_table(spark, "t", root).count() == 3
    save_table(spark, saved_table(spark, "t", root).where("id > 0"), "t", root)
    assert sorted(r.id for r in saved_table(spark, "t", root).collect()) == [1, 2]


def test_weekly_refresh_twice_gives_same_tables(spark, sf_small):
    a = sorted(map(tuple, R.weekly_refresh(spark, sf_small).collect()), key=str)
    b = sorted(map(tuple, R.weekly_refresh(spark, sf_small).collect()), key=str)
    assert a == b
    tables = {r[0] for r in a}
    assert tables == {"seasonality_total", "seasonality_cluster"}
    assert sum(1 for r in a if r[0] == "seasonality_total") == 519 + 104


def test_a_gap_keeps_the_published_curve(spark, sf_small, tmp_path):
    demand, mapping, root = read_demand(spark, sf_small), read_cluster_map(spark, sf_small), str(tmp_path)
    for table in ("seasonality_total", "seasonality_cluster"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    value = lambda df, table: {(r.cluster, r.begin_of_week): r.value for r in df.where(F.col("table") == table).collect()}
    first = R.run_weekly_refresh(spark, demand, mapping, "2023-07-05", root).checkpoint()
    missing = demand.where("begin_of_week <> date'2023-05-01'")
    second = R.run_weekly_refresh(spark, missing, mapping, "2024-07-03", root)
    assert value(second, "seasonality_total") == value(first, "seasonality_total") != {}
    assert max(w for _, w in value(second, "seasonality_cluster")) == max(w for _, w in value(first, "seasonality_cluster")) + dt.timedelta(weeks=52)
    failures = saved_table(spark, "refresh_failures", root).collect()
    assert [r.table for r in failures] == ["seasonality_total"] and "consecutive" in failures[0].reason
    for table in ("seasonality_total", "seasonality_cluster"):
        spark.sql(f"DROP TABLE {table}")


def rows_by_key(df):
    return {(r.table, r.cluster, r.begin_of_week): float(r.value) for r in df.collect()}


def test_runs_from_stored_sums_equal_full_runs(spark, sf_small, tmp_path):
    demand, mapping = read_demand(spark, sf_small), read_cluster_map(spark, sf_small)
    versions, full = Versions(spark, str(tmp_path / "sums")), Versions(spark, str(tmp_path / "full"))
    dates = [dt.date(2023, 7, 5), dt.date(2024, 7, 3)]
    for date in [*dates, dates[1]]:  # the last run is repeated
        R.refresh_from_loads(spark, versions, demand, mapping, date)
    wanted = R.refresh_on_dates(spark, full, [(date, demand, mapping) for date in dates])
    for number, date in enumerate(dates, 1):
        found = rows_by_key(R.in_one_table(spark, versions.read(number)))
        assert found == pytest.approx(rows_by_key(wanted.where(F.col("run_date") == F.lit(date)))) and len(found) > 700
    read = {r.run_date: r.rows for r in saved_table(spark, "weekly_sums_by_run", versions.root).groupBy("run_date").agg(F.sum("rows").alias("rows")).collect()}
    assert list(read) == dates and sum(read.values()) == R.known_on(demand, dates[1]).count() > read[dates[1]] > 0


def test_readers_see_whole_versions(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    assert versions.current() is None and versions.read() == {}
    assert versions.publish({"a": spark.range(1), "b": spark.range(2)}) == 1
    fails = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        versions.publish({"a": spark.range(5), "b": fails})
    assert versions.current() == 1 and {t: df.count() for t, df in versions.read().items()} == {"a": 1, "b": 2}
    assert versions.publish({"a": spark.range(5)}) == 2 and list(versions.read()) == ["a"]
    versions.withdraw(2)
    assert versions.current() == 1 and versions.read(2)["a"].count() == 5
    assert versions.publish({"b": spark.range(7)}) == 3 and versions.current() == 3
    with pytest.raises(ValueError, match="no version 9"):
        versions.withdraw(9)


def test_forecast_table_holds_one_copy_of_the_forecast(spark, sf_small):
    found = {(r.cluster, r.begin_of_week): float(r.seasonality) for r in R.overwrite_forecast_table(spark, sf_small).collect()}
    want = {(r.cluster, r.begin_of_week): r.seasonality for r in cluster_forecast(spark, sf_small).collect()}
    assert found == pytest.approx(want, abs=1e-12)
    assert spark.table(R.CLUSTER_TABLE).count() == len(want) > 0
