"""Weekly aggregation of the sales feed.

Everything downstream starts from sums per week.  The feed is first summed at
its raw grain (level 1, level 2, week): partial aggregation runs map-side, so
the shuffle carries at most one row per group and map task, and a hot category
costs no more than any other.  Category keys and relabel rules are then applied
to the few aggregated rows instead of to every fact row, and a second, tiny
aggregation sums pairs that share a category key.  Sums are exact to rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules, category_key, relabel_category
from weekcast.functions.measures import log1p_positive, safe_ratio

MEASURES: tuple[str, ...] = ("qty", "qty_capped", "num_sold_items", "num_instock_items")


def sum_or_zero(c: str):
    """``sum(c)`` skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("long") if c.startswith("num_") else F.lit(0.0)).alias(c)


def weekly_totals(
    df: DataFrame,
    keys: Sequence[str],
    week_col: str = "begin_of_week",
    measures: Sequence[str] = MEASURES,
    count_rows: bool = True,
) -> DataFrame:
    """Sum ``measures`` per ``keys`` and week; ``rows`` counts the input rows (repeats included)."""
    aggs = [sum_or_zero(m) for m in measures]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*keys, week_col).agg(*aggs)


def resum(df: DataFrame, keys: Sequence[str], week_col: str = "begin_of_week",
          measures: Sequence[str] = MEASURES, count_rows: bool = True) -> DataFrame:
    """Re-aggregate partial sums (and row counts) to coarser ``keys``."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_rows:
        aggs.append(F.sum("rows").alias("rows"))
    return df.groupBy(*keys, week_col).agg(*aggs)


def with_category(df: DataFrame, rules: Rules = DEFAULT_RELABEL_RULES, out: str = "category_level") -> DataFrame:
    """Add the relabelled category key derived from the two category levels."""
    return df.withColumn(out, relabel_category(category_key(), rules))


def pair_week_totals(df: DataFrame, week_col: str = "begin_of_week", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sums and row counts per raw (level 1, level 2, week)."""
    return weekly_totals(df, ["category_level_1", "category_level_2"], week_col, measures)


def category_week_totals(
    df: DataFrame,
    rules: Rules = DEFAULT_RELABEL_RULES,
    week_col: str = "begin_of_week",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sums and ``rows`` per (category_level, week), category keys relabelled by ``rules``."""
    pairs = with_category(pair_week_totals(df, week_col, measures), rules)
    return resum(pairs, ["category_level"], week_col, measures)


def cluster_week_totals(category_weeks: DataFrame, mapping: DataFrame, week_col: str = "begin_of_week",
                        measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sums per (cluster, week) of categories mapped exactly by ``mapping`` (category_level, cluster).

    Both sides are small after aggregation; the planner broadcasts the mapping
    when its measured size is under the broadcast threshold.  Unmapped
    categories drop.
    """
    joined = category_weeks.join(mapping.select("category_level", "cluster"), "category_level", "inner")
    return resum(joined, ["cluster"], week_col, measures)


def demand_measures(df: DataFrame, sales: str = "qty_capped", stock: str = "num_instock_items") -> DataFrame:
    """Sales, sales per in-stock item and ``ln(1 + x)`` of each, from weekly sums.

    ``sales_norm`` is null where the stock sum is 0; a log is null where its
    argument ``1 + x`` is not positive.
    """
    return (
        df.withColumn("sales", F.col(sales))
        .withColumn("sales_norm", safe_ratio(sales, stock))
        .withColumn("log_sales", log1p_positive("sales"))
        .withColumn("log_sales_norm", log1p_positive("sales_norm"))
    )
