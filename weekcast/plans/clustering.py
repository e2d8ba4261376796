"""Learned category clusters: panel of log rates since 2018, correlation distances, Ward tree.

The jobs share one chain: completed category-week sums since 2018 -> finite
log rates -> dense panel -> standardised panel of non-constant categories ->
correlation -> distance -> profile distance -> Ward tree -> cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.categories import DEFAULT_RELABEL_RULES, Rules, plain_text, relabel_category, relabel_rule
from weekcast.functions.measures import finite_log_rate
from weekcast.operators import clustering as CL
from weekcast.plans.categories import CLUSTERING_HISTORY_FROM, completed_category_weeks, static_mapping
from weekcast.session import checkpoint_dir
from weekcast.sinks.tables import save_table
from weekcast.sources.demand import SNAPSHOT_DATE, read_cluster_map, read_demand

CLUSTERS = 8
CUT_RANGE = list(range(2, 13))


def log_rates(demand: DataFrame, as_of, since: dt.date = CLUSTERING_HISTORY_FROM,
              rules: Rules = DEFAULT_RELABEL_RULES) -> DataFrame:
    """Finite ``ln(1 + S/N)`` per category and completed week since ``since`` (any weekday)."""
    cw = completed_category_weeks(demand, as_of, since, rules, measures=("qty_capped", "num_instock_items"))
    return cw.select("category_level", "begin_of_week",
                     finite_log_rate("qty_capped", "num_instock_items").alias("log_rate"))


def kept_panel(panel: DataFrame) -> DataFrame:
    """Standardised panel rows of the categories whose column is not constant."""
    flat = CL.flat_series(panel).select("category_level")
    return CL.standardize(panel.join(flat, "category_level", "left_anti"))


def materialized_rates(demand: DataFrame, as_of, **kw) -> DataFrame:
    """The category-week log rates (categories x weeks rows), computed once and checkpointed.

    Every later step reads this small table instead of rescanning the feed.
    """
    checkpoint_dir(demand.sparkSession)
    return log_rates(demand, as_of, **kw).checkpoint(eager=True)


def distances(demand: DataFrame, as_of, **kw) -> DataFrame:
    """Correlation distance ``d`` of every ordered pair of kept categories."""
    panel = CL.dense_panel(materialized_rates(demand, as_of, **kw))
    return CL.correlation_distance(CL.correlation_pairs(kept_panel(panel)))


def _checkpointed_distances(spark: SparkSession, demand: DataFrame, as_of, **kw) -> DataFrame:
    checkpoint_dir(spark)
    return distances(demand, as_of, **kw).checkpoint(eager=True)


def tree_and_points(spark: SparkSession, demand: DataFrame, as_of, **kw) -> tuple[DataFrame, DataFrame]:
    """(Ward merge tree, kept categories) from one computation of the distances."""
    d = _checkpointed_distances(spark, demand, as_of, **kw)
    points = d.select(F.col("category_a").alias("category_level")).distinct()
    return CL.ward_linkage(spark, d), points


def learn_clusters(spark: SparkSession, demand: DataFrame, as_of, k: int = CLUSTERS, **kw) -> DataFrame:
    """Category -> ``SEAS_CLUSTERi`` mapping from Ward clustering of correlation-distance profiles.

    With fewer than ``k`` kept categories every category is its own cluster.
    """
    tree, points = tree_and_points(spark, demand, as_of, **kw)
    total = points.count()
    cut = CL.cut_tree(tree, points, [min(k, total)])
    return cut.select("category_level", "cluster")


def suggest_clusters(category_weeks: DataFrame, cluster_map: DataFrame, since: dt.date = CLUSTERING_HISTORY_FROM,
                     rules: Rules = DEFAULT_RELABEL_RULES) -> DataFrame:
    """A cluster for every category of ``category_weeks`` that ``cluster_map`` misses, and its ``basis``.

    ``text``: a map entry equals the category, or the label of the rule it meets, but
    for case, white space and Unicode form.  ``pattern``: the cluster whose mapped
    categories move most like it, by mean correlation since ``since``, given as
    ``similarity``.  A category that has neither keeps a null cluster.
    """
    checkpoint_dir(category_weeks.sparkSession)
    weeks = category_weeks.checkpoint()  # categories x weeks, and read three times
    entries = cluster_map.select("category_level", "cluster")
    missed = weeks.select("category_level").distinct().join(entries, "category_level", "left_anti").withColumn("plain", plain_text(F.col("category_level")))
    label = F.when(relabel_rule(F.col("plain"), rules) > 0, relabel_category(F.col("plain"), rules)).otherwise(F.col("category_level"))
    by_text = entries.withColumn("name", plain_text(F.col("category_level"))).groupBy("name").agg(
        F.min_by("cluster", "category_level").alias("by_text"))
    missed = missed.select("category_level", plain_text(label).alias("name")).join(by_text, "name", "left")

    rates = weeks.where(F.col("begin_of_week") >= F.lit(since)).select(
        "category_level", "begin_of_week", finite_log_rate("qty_capped", "num_instock_items").alias("log_rate"))
    alike = CL.correlation_pairs(kept_panel(CL.dense_panel(rates))).toDF("category_level", "other", "r")
    mapped = static_mapping(weeks, entries).toDF("other", "cluster")
    likeness = alike.join(mapped, "other").groupBy("category_level", "cluster").agg(F.avg("r").alias("r"))
    best = likeness.groupBy("category_level").agg(F.min_by(F.struct("cluster", "r"), F.struct(-F.round("r", 9), "cluster")).alias("best"))

    text, pattern = F.col("by_text").isNotNull(), F.col("best").isNotNull()
    return missed.join(best, "category_level", "left").select(
        "category_level", F.coalesce("by_text", "best.cluster").alias("cluster"),
        F.when(text, F.lit("text")).when(pattern, F.lit("pattern")).alias("basis"), F.when(~text, F.col("best.r")).alias("similarity"))


# ---- jobs over a folder of tables -------------------------------------------------------------


def category_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Week x category panel of finite log rates since 2018, zero where a category has no row."""
    return CL.dense_panel(materialized_rates(read_demand(spark, folder), SNAPSHOT_DATE)).select("begin_of_week", "category_level", "value")


def standardized_category_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Panel standardised per category to mean 0 and unit population deviation."""
    panel = CL.dense_panel(materialized_rates(read_demand(spark, folder), SNAPSHOT_DATE))
    return CL.standardize(panel).select("begin_of_week", "category_level", "z")


def flat_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose clustering series is constant since 2018."""
    return CL.flat_series(CL.dense_panel(materialized_rates(read_demand(spark, folder), SNAPSHOT_DATE)))


def category_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of non-constant categories."""
    panel = CL.dense_panel(materialized_rates(read_demand(spark, folder), SNAPSHOT_DATE))
    return CL.correlation_pairs(kept_panel(panel))


def correlation_distance(spark: SparkSession, folder: str) -> DataFrame:
    """``sqrt(2 (1 - r))`` for every ordered pair of kept categories."""
    return distances(read_demand(spark, folder), SNAPSHOT_DATE)


def profile_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance between categories' correlation-distance profiles."""
    return CL.profile_distance(distances(read_demand(spark, folder), SNAPSHOT_DATE))


def ward_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Ward merge tree of the kept categories."""
    return tree_and_points(spark, read_demand(spark, folder), SNAPSHOT_DATE)[0]


def ward_clusters_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster labels of every kept category for k = 2..12."""
    tree, points = tree_and_points(spark, read_demand(spark, folder), SNAPSHOT_DATE)
    return CL.cut_tree(tree, points, CUT_RANGE)


def learned_cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """Eight learned seasonality clusters of the kept categories."""
    return learn_clusters(spark, read_demand(spark, folder), SNAPSHOT_DATE)


def cluster_map_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Learned versus static cluster per category, with the share of pairwise agreement."""
    demand = read_demand(spark, folder)
    learned = learn_clusters(spark, demand, SNAPSHOT_DATE).withColumnRenamed("cluster", "learned_cluster")
    static = static_mapping(completed_category_weeks(demand, as_of=SNAPSHOT_DATE), read_cluster_map(spark, folder)).withColumnRenamed(
        "cluster", "static_cluster")
    both = learned.join(static, "category_level", "full")
    return CL.pair_agreement(both, "category_level", "learned_cluster", "static_cluster").select(
        "category_level", "learned_cluster", "static_cluster", "same_group_share")


def cluster_map_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A cluster for every observed category that the static map misses, so that its sales can rejoin the forecast."""
    return suggest_clusters(completed_category_weeks(read_demand(spark, folder), SNAPSHOT_DATE), read_cluster_map(spark, folder))


def cluster_forecast_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Output B on learned clusters: the mapping is learned first, then each cluster is forecast."""
    from weekcast.plans.forecast import compute_cluster_forecast

    demand = read_demand(spark, folder)
    mapping = learn_clusters(spark, demand, SNAPSHOT_DATE)
    result, skipped = compute_cluster_forecast(demand, mapping, SNAPSHOT_DATE)
    save_table(spark, skipped, "cluster_forecast_learned_skipped")
    return result
