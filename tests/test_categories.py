"""Category jobs against independent SQL, and the relabel rules on hand-made keys."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from weekcast.functions.categories import category_key, relabel_category, relabel_rule
from weekcast.plans import categories as C
from weekcast.plans import categories_oracle as O
from weekcast.plans import clustering, forecast

CASES = [
    ("normalized_categories", C.normalized_categories, O.NORMALIZED_CATEGORIES_SQL),
    ("category_keys", C.category_keys, O.CATEGORY_KEYS_SQL),
    ("category_week_totals", C.category_week_totals, O.CATEGORY_WEEK_TOTALS_SQL),
    ("advent_categories", C.advent_categories, O.ADVENT_CATEGORIES_SQL),
    ("static_cluster_map", C.static_cluster_map, O.STATIC_CLUSTER_MAP_SQL),
    ("unmapped_categories", C.unmapped_categories, O.UNMAPPED_CATEGORIES_SQL),
    ("category_bounds", C.category_bounds, O.CATEGORY_BOUNDS_SQL),
    ("observed_weeks", C.observed_weeks, O.OBSERVED_WEEKS_SQL),
    ("cluster_week_totals", C.cluster_week_totals, O.CLUSTER_WEEK_TOTALS_SQL),
    ("series_validation_report", C.series_validation_report, O.SERIES_VALIDATION_REPORT_SQL),
    ("weekly_demand_measures", C.weekly_demand_measures, O.WEEKLY_DEMAND_MEASURES_SQL),
    ("category_log_rates", C.category_log_rates, O.CATEGORY_LOG_RATES_SQL),
    ("restated_category_week_totals", C.restated_category_week_totals, O.RESTATED_CATEGORY_WEEK_TOTALS_SQL),
    ("completed_weeks", C.completed_weeks_job, O.COMPLETED_WEEKS_SQL),
    ("advent_week_grid", C.advent_week_grid, O.ADVENT_WEEK_GRID_SQL),
    ("densified_category_weeks", C.densified_category_weeks, O.DENSIFIED_CATEGORY_WEEKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_category_jobs_match_sql(spark, data_root, name, job, sql):
    import os

    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        assert_same(job(spark, folder), sql, folder)


def test_relabel_rules_on_hand_made_keys(spark):
    rows = [
        ("Parfum", "Damenparfum", "Parfum_Damenparfum", 0),
        ("Haare", "ZUBEHÖR", "Accessoire", 1),
        ("Make-up", "Wimpern Zubehör", "Pflege_Augenpflege", 2),
        ("Pflege", "Anti-Aging", "Pflege_Gesichtspflege", 3),
        ("Accessoires", "Sonnenbrillen", "Sonnenpflege", 4),
        ("Sonstige", "Adventskalender", "Sonstige_Adventskalender", 0),
        ("Parfum", None, "Parfum_", 0),
        (None, None, "_", 0),
        ("Haar", "Haarzubehör", "Haar_Haarzubehör", 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in rows], "category_level_1 string, category_level_2 string")
    key = category_key()
    got = df.select(relabel_category(key).alias("c"), relabel_rule(key).alias("r")).collect()
    assert [(g.c, g.r) for g in got] == [(c, r) for _, _, c, r in rows]


def test_schema_is_enforced(spark, tmp_path):
    import datetime as dt

    from weekcast.sources.demand import read_demand

    bad = spark.createDataFrame([(1, dt.date(2024, 1, 1), "Duft")], "article_id int, begin_of_week date, x string")
    bad.write.parquet(str(tmp_path / "demand_weeks.parquet"))
    with pytest.raises(ValueError):
        read_demand(spark, str(tmp_path))


def test_category_jobs_scan_the_feed_once(spark, sf_small):
    """After the category weeks are written, no plan goes back to the feed."""
    for job in (C.advent_week_grid, C.densified_category_weeks, clustering.category_panel, forecast.category_decomposition,
                forecast.category_holt_winters_forecast, forecast.category_forecast_skips):
        assert not [f for f in job(spark, sf_small).inputFiles() if "demand_weeks" in f]
