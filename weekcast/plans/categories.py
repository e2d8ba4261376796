"""Category jobs: keys, relabelling, bounds, weekly totals, cluster mapping and validation.

Every job reads the feed once and sums it at the raw (level 1, level 2, week)
grain first; category expressions then run on the aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules, category_key, relabel_category, relabel_rule
from weekcast.functions.dates import is_monday
from weekcast.functions.measures import finite_log_rate, log1p_positive, safe_ratio
from weekcast.operators.weekly import (
    MEASURES,
    category_week_totals as _category_week_totals,
    cluster_week_totals as _cluster_week_totals,
    with_category,
)
from weekcast.session import checkpoint_dir
from weekcast.sources.demand import (
    SNAPSHOT_DATE,
    completed_weeks,
    read_articles,
    read_cluster_map,
    read_demand,
)

FORECAST_HISTORY_FROM = dt.date(2016, 1, 1)
CLUSTERING_HISTORY_FROM = dt.date(2018, 1, 1)
ADVENT_PATTERN = "Advent"


def category_pairs(demand: DataFrame, rules: Rules = DEFAULT_RELABEL_RULES) -> DataFrame:
    """One row per distinct (level 1, level 2) pair, null a value: raw key, rule, category, rows."""
    pairs = demand.groupBy("category_level_1", "category_level_2").agg(F.count(F.lit(1)).alias("rows"))
    key = category_key()
    return pairs.select(
        "category_level_1",
        "category_level_2",
        key.alias("raw_key"),
        relabel_rule(key, rules).alias("rule"),
        relabel_category(key, rules).alias("category_level"),
        "rows",
    )


def completed_category_weeks(demand: DataFrame, as_of, since: dt.date | None = None,
                             rules: Rules = DEFAULT_RELABEL_RULES, measures=MEASURES) -> DataFrame:
    """Category-week sums and ``rows`` of completed weeks (any weekday), optionally from ``since``."""
    rows = completed_weeks(demand, as_of)
    if since is not None:
        rows = rows.where(F.col("begin_of_week") >= F.lit(since))
    return _category_week_totals(rows, rules, measures=measures)


def match_categories(category_weeks: DataFrame, pattern: str = ADVENT_PATTERN) -> DataFrame:
    """Distinct categories whose key contains ``pattern`` (case-sensitive literal)."""
    return category_weeks.where(F.col("category_level").contains(pattern)).select("category_level").distinct()


def static_mapping(category_weeks: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Observed categories listed in ``cluster_map`` (exact match) with their cluster."""
    observed = category_weeks.select("category_level").distinct()
    return observed.join(cluster_map.select("category_level", "cluster"), "category_level", "inner")


def validation_report(category_weeks: DataFrame, keys=("category_level",), min_weeks: int = 104) -> DataFrame:
    """Per series: Monday weeks, span, gaps, rows on other weekdays, zero-stock and empty weeks, validity.

    ``category_weeks`` holds sums per key and week with ``rows``; rows dated on
    other weekdays are counted but stay out of the series.
    """
    keys = list(keys)
    mon = is_monday("begin_of_week")
    s, n = F.col("qty_capped"), F.col("num_instock_items")
    rep = category_weeks.groupBy(*keys).agg(
        F.count(F.when(mon, 1)).alias("mondays"),
        F.min(F.when(mon, F.col("begin_of_week"))).alias("_lo"),
        F.max(F.when(mon, F.col("begin_of_week"))).alias("_hi"),
        F.coalesce(F.sum(F.when(~mon, F.col("rows"))), F.lit(0)).cast("long").alias("non_monday_rows"),
        F.count(F.when(mon & (n == 0) & (s != 0), 1)).alias("zero_stock_weeks"),
        F.count(F.when(mon & (n == 0) & (s == 0), 1)).alias("empty_weeks"),
    )
    span = F.coalesce((F.datediff("_hi", "_lo") / 7 + 1).cast("long"), F.lit(0).cast("long"))
    rep = rep.withColumn("span_weeks", span).withColumn("gaps", F.col("span_weeks") - F.col("mondays"))
    rep = rep.withColumn(
        "valid", (F.col("span_weeks") >= min_weeks) & (F.col("gaps") == 0) & (F.col("zero_stock_weeks") == 0)
    )
    return rep.select(*keys, "mondays", "span_weeks", "gaps", "non_monday_rows", "zero_stock_weeks",
                      "empty_weeks", "valid")


# ---- jobs over a folder of tables -------------------------------------------------------------


def normalized_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category key and relabel rule of every level pair in the feed."""
    return category_pairs(read_demand(spark, folder))


def category_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category keys with how many level pairs and rows produce each."""
    pairs = category_pairs(read_demand(spark, folder))
    return pairs.groupBy("raw_key").agg(F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("rows"))


def category_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of the four measures per category and week over completed weeks."""
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    return cw.select("category_level", "begin_of_week", *MEASURES)


def advent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose key contains ``Advent``."""
    return match_categories(completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE))


def static_cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """Observed categories mapped to their cluster by the ``cluster_map`` table."""
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    return static_mapping(cw, read_cluster_map(spark, folder))


def unmapped_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Observed categories absent from ``cluster_map``, with rows, sales and first/last week."""
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    per_cat = cw.groupBy("category_level").agg(
        F.sum("rows").alias("rows"),
        F.sum("qty_capped").alias("qty_capped"),
        F.min("begin_of_week").alias("first_week"),
        F.max("begin_of_week").alias("last_week"),
    )
    return per_cat.join(read_cluster_map(spark, folder), "category_level", "left_anti")


def category_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last week, distinct weeks, non-Monday weeks and missing Mondays per category."""
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    mon = is_monday("begin_of_week")
    out = cw.groupBy("category_level").agg(
        F.min("begin_of_week").alias("first_week"),
        F.max("begin_of_week").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.count(F.when(~mon, 1)).alias("non_monday_weeks"),
        F.count(F.when(mon, 1)).alias("_mondays"),
        F.min(F.when(mon, F.col("begin_of_week"))).alias("_lo"),
        F.max(F.when(mon, F.col("begin_of_week"))).alias("_hi"),
    )
    missing = F.coalesce((F.datediff("_hi", "_lo") / 7 + 1).cast("long") - F.col("_mondays"), F.lit(0).cast("long"))
    return out.select("category_level", "first_week", "last_week", "weeks", "non_monday_weeks",
                      missing.alias("missing_mondays"))


def observed_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct completed weeks with their number of categories and rows."""
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    out = cw.groupBy("begin_of_week").agg(F.count(F.lit(1)).alias("categories"), F.sum("rows").alias("rows"))
    return out.withColumn("is_monday", is_monday("begin_of_week"))


def cluster_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales and sales per in-stock item of each static cluster since 2016."""
    cw = completed_category_weeks(read_demand(spark, folder), since=FORECAST_HISTORY_FROM, as_of=SNAPSHOT_DATE)
    ct = _cluster_week_totals(cw, read_cluster_map(spark, folder), measures=("qty_capped", "num_instock_items"))
    norm = safe_ratio("qty_capped", "num_instock_items")
    return ct.select(
        "cluster", "begin_of_week", F.col("qty_capped").alias("sales"), "num_instock_items",
        norm.alias("sales_norm"), log1p_positive(norm).alias("log_sales_norm"),
    )


def series_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: what the decomposition and forecast need, reported instead of failing."""
    return validation_report(completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE))


def weekly_demand_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Total weekly sales, sales per in-stock item and their logs over all categories."""
    rows = completed_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)
    wk = rows.groupBy("begin_of_week").agg(
        F.coalesce(F.sum("qty_capped"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("num_instock_items"), F.lit(0).cast("long")).alias("num_instock_items"),
    )
    norm = safe_ratio("sales", "num_instock_items")
    return wk.select("begin_of_week", "sales", "num_instock_items", norm.alias("sales_norm"),
                     log1p_positive("sales").alias("log_sales"), log1p_positive(norm).alias("log_sales_norm"))


def category_log_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Finite ``ln(1 + S/N)`` per category and week since 2018 (0 where undefined)."""
    cw = completed_category_weeks(read_demand(spark, folder), since=CLUSTERING_HISTORY_FROM, as_of=SNAPSHOT_DATE)
    return cw.select("category_level", "begin_of_week",
                     finite_log_rate("qty_capped", "num_instock_items").alias("log_rate"))


def restated_category_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category-week sums with every row moved to its article's current category.

    The feed is summed per article, level pair and week before it is joined to
    the article master, so a best-seller brings one row per week to the join.
    """
    pair = ["category_level_1", "category_level_2"]
    total = lambda m: F.coalesce(F.sum(m), F.lit(0).cast("long") if m.startswith("num_") else F.lit(0.0)).alias(m)
    rows = completed_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE).groupBy("article_id", *pair, "begin_of_week").agg(
        *map(total, MEASURES), F.count(F.lit(1)).alias("rows"))
    master = read_articles(spark, folder).select(
        "article_id", F.col("category_level_1").alias("m1"), F.col("category_level_2").alias("m2"),
        F.lit(True).alias("_known"),
    )
    joined = rows.join(master, "article_id", "left")
    moved = F.col("_known") & ~(F.col("category_level_1").eqNullSafe(F.col("m1"))
                                & F.col("category_level_2").eqNullSafe(F.col("m2")))
    restated = joined.select(
        "begin_of_week", *MEASURES,
        F.when(F.col("_known"), F.col("m1")).otherwise(F.col("category_level_1")).alias("category_level_1"),
        F.when(F.col("_known"), F.col("m2")).otherwise(F.col("category_level_2")).alias("category_level_2"),
        F.when(moved, F.col("rows")).otherwise(F.lit(0)).alias("moved_rows"),
    )
    agg = restated.groupBy(*pair, "begin_of_week").agg(*map(total, MEASURES), F.sum("moved_rows").alias("moved_rows"))
    cat = with_category(agg)
    return cat.groupBy("category_level", "begin_of_week").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.sum("moved_rows").alias("moved_rows")
    )


def advent_grid(category_weeks: DataFrame, pattern: str = ADVENT_PATTERN) -> DataFrame:
    """Every observed week for every category matching ``pattern``, zero measures where it has no row."""
    from weekcast.operators.clustering import week_key_grid

    grid = week_key_grid(category_weeks, match_categories(category_weeks, pattern))
    zero = {m: F.lit(0).cast("long") if m.startswith("num_") else F.lit(0.0) for m in MEASURES}
    joined = grid.join(category_weeks, ["begin_of_week", "category_level"], "left")
    return joined.select("category_level", "begin_of_week",
                         *[F.coalesce(F.col(m), zero[m]).alias(m) for m in MEASURES])


def completed_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with its declared schema, rows of completed weeks only, every row as loaded."""
    return completed_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE)


def advent_week_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Advent categories with a row in every observed week, zero where they sold nothing."""
    checkpoint_dir(spark)
    return advent_grid(completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE).checkpoint())


def densified_category_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Category-week totals with Advent categories densified to every observed week."""
    checkpoint_dir(spark)
    cw = completed_category_weeks(read_demand(spark, folder), as_of=SNAPSHOT_DATE).checkpoint()
    advent = match_categories(cw)
    others = cw.join(advent, "category_level", "left_anti").select("category_level", "begin_of_week", *MEASURES)
    return others.unionByName(advent_grid(cw))
