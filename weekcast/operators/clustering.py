"""Grouping categories that move together: panel, correlation, distances and Ward clustering.

The clustering works on the category dimension: ``K`` categories (a few dozen,
set by the assortment and independent of the sales volume) observed over ``W``
weeks.  Inputs are the aggregated category-week log rates, never fact rows.

* The panel is zero-filled: a category without a row in a week has value 0.
  Every observed week gets every observed category by a generator over
  category numbers and an equi-join, one row per week and category.
  Correlations come from a self-join of the standardised panel on week; each
  week holds exactly ``K`` rows, so the join emits ``K^2`` pairs per week and
  ``K^2 W`` in all, no matter how large the feed is.
* Ward clustering runs in rounds (Murtagh's reciprocal nearest neighbours):
  every round computes centroid distances between current clusters with a
  self-join on the feature index, lets each cluster pick its nearest
  neighbour, and merges all mutual pairs at once.  For Ward's criterion this
  gives the same merge tree as merging one cheapest pair at a time.  The state
  is written as a table under the session's checkpoint folder after each
  round, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.session import checkpoint_dir


def week_key_grid(weeks: DataFrame, keys: DataFrame, week_col: str = "begin_of_week",
                  key: str = "category_level") -> DataFrame:
    """Every (week, key) combination of two small sets, without a cross join.

    Keys are numbered ``1..K`` (``K`` is counted first, a scalar), each week
    emits the numbers with a generator, and the names come back by an
    equi-join on the number.  The grid has ``W x K`` rows by definition.
    """
    numbered = keys.select(key).distinct()
    numbered = numbered.withColumn("_id", F.dense_rank().over(Window.orderBy(key)))
    total = numbered.count()
    if total == 0:
        return weeks.select(week_col, F.lit(None).cast("string").alias(key)).limit(0)
    grid = weeks.select(week_col).distinct().select(
        week_col, F.explode(F.sequence(F.lit(1), F.lit(total))).alias("_id"))
    return grid.join(numbered, "_id").select(week_col, key)


def dense_panel(rates: DataFrame, value_col: str = "log_rate", week_col: str = "begin_of_week",
                key: str = "category_level") -> DataFrame:
    """Long week x category panel with 0 where a category has no row that week.

    Every observed week gets every observed category (``week_key_grid``) and
    picks up its value by an equi-join on (week, category).  Category names are
    never used as column names, so names differing only in case stay apart.
    """
    grid = week_key_grid(rates, rates, week_col, key)
    values = rates.select(week_col, key, F.col(value_col).alias("value"))
    panel = grid.join(values, [week_col, key], "left")
    return panel.select(week_col, key, F.coalesce("value", F.lit(0.0)).alias("value"))


def standardize(panel: DataFrame, key: str = "category_level", value_col: str = "value") -> DataFrame:
    """``z = (value - mean) / population deviation`` per category; 0 for a constant category."""
    w = Window.partitionBy(key)
    mean = F.avg(value_col).over(w)
    sd = F.stddev_pop(value_col).over(w)
    return panel.withColumn("z", F.coalesce(F.try_divide(F.col(value_col) - mean, F.when(sd > 0, sd)), F.lit(0.0)))


def flat_series(panel: DataFrame, key: str = "category_level", value_col: str = "value") -> DataFrame:
    """Categories whose panel column is constant: ``key``, the constant ``value`` and ``weeks``."""
    per = panel.groupBy(key).agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"),
                                 F.count(F.lit(1)).alias("weeks"))
    return per.where(F.col("_lo") == F.col("_hi")).select(key, F.col("_lo").alias("value"), "weeks")


def correlation_pairs(standardized: DataFrame, key: str = "category_level", week_col: str = "begin_of_week",
                      z_col: str = "z") -> DataFrame:
    """Pearson ``r`` of every ordered pair of categories present in ``standardized``.

    ``standardized`` is the dense, standardised panel of the kept (non-constant)
    categories, so ``r(a, b)`` is the mean of ``z_a z_b`` over the panel weeks.
    The self-join on week pairs at most ``K`` rows with ``K`` rows per week.
    """
    a = standardized.select(F.col(key).alias("category_a"), week_col, F.col(z_col).alias("za"))
    b = standardized.select(F.col(key).alias("category_b"), week_col, F.col(z_col).alias("zb"))
    pairs = a.join(b, week_col).groupBy("category_a", "category_b").agg(F.avg(F.col("za") * F.col("zb")).alias("r"))
    r = F.when(F.col("category_a") == F.col("category_b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return pairs.select("category_a", "category_b", r.alias("r"))


def correlation_distance(corr: DataFrame) -> DataFrame:
    """``d = sqrt(2 (1 - r))``, negative rounding residue clamped to 0."""
    return corr.select("category_a", "category_b",
                       F.sqrt(F.greatest(F.lit(0.0), 2.0 * (1.0 - F.col("r")))).alias("d"))


def profile_distance(dist: DataFrame) -> DataFrame:
    """Euclidean distance between categories' rows of the distance matrix (their profiles)."""
    a = dist.select(F.col("category_a"), F.col("category_b").alias("c"), F.col("d").alias("da"))
    b = dist.select(F.col("category_a").alias("category_b"), F.col("category_b").alias("c"), F.col("d").alias("db"))
    return a.join(b, "c").groupBy("category_a", "category_b").agg(
        F.sqrt(F.sum((F.col("da") - F.col("db")) ** 2)).alias("e"))


# Costs that differ by less than this many decimal places tell are ties.
COST_PLACES = 9


# One Ward round over the state table (kind 'p': squared centroid distance of each
# pair of clusters, 's': clusters).  Every cluster picks its cheapest pair, ties
# to the smallest names; pairs that both members pick merge into the smaller
# name.  The cheapest pair of all is always picked by both, so a round merges.
# Distances of merged clusters follow from the old ones and the sizes: with w the
# share of a part in its new cluster, the sum of w * w' * distance over the parts
# of both, less the spread within each.
WARD_ROUND_SQL = """
WITH sizes AS (
  SELECT a AS cid, n, members FROM {state} WHERE kind = 's'
), cost AS (
  SELECT p.a, p.b, sqrt(2.0D * x.n * y.n / (x.n + y.n) * p.v) AS cost,
         p.v * x.n * y.n / ((x.n + y.n) * (x.n + y.n)) AS spread
  FROM {state} p JOIN sizes x ON p.a = x.cid JOIN sizes y ON p.b = y.cid WHERE p.kind = 'p'
), nn AS (
  SELECT cid, min(named_struct('rank', round(cost, {places}), 'a', a, 'b', b, 'cost', cost, 'spread', spread)) AS best
  FROM (SELECT *, explode(array(a, b)) AS cid FROM cost) GROUP BY cid
), mutual AS (
  SELECT best.a AS keep, best.b AS gone, min(best.cost) AS height, min(best.spread) AS spread
  FROM nn GROUP BY 1, 2 HAVING count(*) = 2
), named AS (
  SELECT s.cid, s.n, s.members, coalesce(m.keep, s.cid) AS name, m.height, coalesce(m.spread, 0.0D) AS spread
  FROM sizes s LEFT JOIN (SELECT *, explode(array(keep, gone)) AS cid FROM mutual) m ON s.cid = m.cid
), merged AS (
  SELECT name, sum(n) AS n, array_sort(flatten(collect_list(members))) AS members, max(height) AS height,
         max(spread) AS spread, explode(collect_list(named_struct('cid', cid, 'n', n))) AS part
  FROM named GROUP BY name
)
SELECT 'p' AS kind, least(x.name, y.name) AS a, greatest(x.name, y.name) AS b,
       greatest(sum(p.v * x.part.n / x.n * y.part.n / y.n) - max(x.spread + y.spread), 0.0D) AS v,
       CAST(NULL AS BIGINT) AS n, CAST(NULL AS ARRAY<STRING>) AS members, CAST(NULL AS DOUBLE) AS height
FROM {state} p JOIN merged x ON p.a = x.part.cid JOIN merged y ON p.b = y.part.cid
WHERE p.kind = 'p' AND x.name <> y.name GROUP BY 2, 3
UNION ALL
SELECT 's', name, NULL, NULL, n, members, height FROM merged WHERE part.cid = name
"""


class RoundStore:
    """Per-round state written as Parquet under the session's checkpoint folder.

    Reading a written table back starts every round from a plain scan: the
    lineage is cut, the state survives lost executors, and the optimiser sees
    no constraints carried over from earlier rounds.  The store removes only
    the folder it created, at ``close``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        base = checkpoint_dir(spark).rstrip("/")
        self.root = f"{base}/{name}-{uuid.uuid4().hex}"
        self._n = 0

    def save(self, df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
        self._n += 1
        path = f"{self.root}/rounds/{self._n:05d}-{label}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_result(self, df: DataFrame, label: str) -> DataFrame:
        """Write the final table, then drop the round tables it was computed from."""
        path = f"{self.root}/{label}"
        df.write.mode("errorifexists").parquet(path)
        self._delete(f"{self.root}/rounds")
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        self._delete(self.root)

    def _delete(self, location: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)


def ward_linkage(spark: SparkSession, features: DataFrame, point: str = "category_a", dim: str = "category_b",
                 value: str = "d") -> DataFrame:
    """Full Ward merge tree of the points (one feature vector per point, long form).

    Returns one row per merge: ``step`` (1.. by ascending height, a merge
    always after those it contains), ``height`` (the Ward cost
    ``sqrt(2 nA nB / (nA + nB)) * |centroid A - centroid B|``), ``size`` and the
    sorted ``members``.  Ties merge the pair with the smallest names first (a
    cluster is named by its smallest member), one after another.  The result is
    materialised in the checkpoint folder and returned as a scan of it.
    """
    store = RoundStore(spark, "ward")
    rows = features.select(F.col(point).alias("a"), F.col(dim).alias("c"), F.col(value).cast("double").alias("v"))
    pairs = rows.alias("x").join(rows.alias("y"), (F.col("x.c") == F.col("y.c")) & (F.col("x.a") < F.col("y.a"))).groupBy(
        F.col("x.a").alias("a"), F.col("y.a").alias("b")).agg(F.sum((F.col("x.v") - F.col("y.v")) ** 2).alias("v"))
    none = {"n": "long", "members": "array<string>", "height": "double", "b": "string", "v": "double"}
    blank = lambda *names: [F.lit(None).cast(none[c]).alias(c) for c in names]
    sizes = rows.select("a").distinct().select(F.lit("s").alias("kind"), "a", *blank("b", "v"), F.lit(1).cast("long").alias("n"),
                                               F.array("a").alias("members"), *blank("height"))
    state = store.save(pairs.select(F.lit("p").alias("kind"), "*", *blank("n", "members", "height")).unionByName(sizes), "state", "kind")
    merge_parts: list[DataFrame] = []
    view = f"ward_state_{uuid.uuid4().hex}"
    remaining = state.where(F.col("kind") == "s").count()
    while remaining > 1:
        state.createOrReplaceTempView(view)
        state = store.save(spark.sql(WARD_ROUND_SQL.format(state=view, places=COST_PLACES)), "state", "kind")
        merge_parts.append(state.withColumn("turn", F.lit(len(merge_parts))))
        before, remaining = remaining, state.where(F.col("kind") == "s").count()
        if remaining == before:
            raise RuntimeError(f"no two of {remaining} clusters could be merged; a distance may be undefined")
    spark.catalog.dropTempView(view)
    if not merge_parts:
        store.close()
        return spark.createDataFrame([], "step int, height double, size bigint, members array<string>")
    merges = merge_parts[0]
    for part in merge_parts[1:]:
        merges = merges.unionByName(part)
    merges = merges.where((F.col("kind") == "s") & F.col("height").isNotNull()).select("height", F.col("n").alias("size"), "members", "turn")
    order = Window.orderBy(F.round("height", COST_PLACES), "turn", "members")
    tree = merges.select(F.row_number().over(order).cast("int").alias("step"), "height", "size", "members")
    return store.save_result(tree, "tree")


def cut_tree(linkage: DataFrame, points: DataFrame, ks: list[int], point: str = "category_level",
             prefix: str = "SEAS_CLUSTER") -> DataFrame:
    """Clusters for each ``k``: apply the ``K - k`` lowest merges, name clusters by smallest member.

    ``points`` lists the K points (column ``point``).  A point's cluster is the
    latest applied merge containing it, or itself.  ``k`` values above K are
    left out.  Output: k, point, cluster.
    """
    total = points.count()
    wanted = [int(k) for k in ks if int(k) <= total]
    if not wanted:
        return points.select(F.lit(0).alias("k"), point, F.lit("").alias("cluster")).limit(0)
    memberships = linkage.select("step", F.explode("members").alias(point), F.col("members")[0].alias("root"))
    pk = points.select(point, F.explode(F.array(*[F.lit(k) for k in wanted])).alias("k"))
    applied = F.when(F.col("step") <= F.lit(total) - F.col("k"), F.struct("step", "root"))
    latest = pk.join(memberships, point, "left").groupBy("k", point).agg(F.max(applied).alias("m"))
    named = latest.select("k", point, F.coalesce(F.col("m.root"), F.col(point)).alias("_root"))
    rank = F.dense_rank().over(Window.partitionBy("k").orderBy("_root"))
    return named.select(F.col("k").cast("int"), point, F.concat(F.lit(prefix), rank.cast("string")).alias("cluster"))


def pair_agreement(labels: DataFrame, point: str, left: str, right: str, out: str = "same_group_share") -> DataFrame:
    """Share of other points that agree with each point on "same cluster" in both labellings.

    For a point with labels (L, R), among the other T - 1 points labelled in
    both: those with (L, R) agree, and so do those sharing neither label, so
    ``agree = (n(L,R) - 1) + (T - n(L) - n(R) + n(L,R))``.  Counts come from
    windows over the label groups, so no pair of points is ever formed.
    Points missing a label, or with no other labelled point, get null.
    """
    has_both = F.col(left).isNotNull() & F.col(right).isNotNull()
    lab = labels.withColumn("_b", has_both)
    ones = F.when(F.col("_b"), 1).otherwise(0)
    lab = (lab.withColumn("_t", F.sum(ones).over(Window.partitionBy("_b")))
           .withColumn("_nl", F.sum(ones).over(Window.partitionBy("_b", left)))
           .withColumn("_nr", F.sum(ones).over(Window.partitionBy("_b", right)))
           .withColumn("_nlr", F.sum(ones).over(Window.partitionBy("_b", left, right))))
    agree = (F.col("_nlr") - 1) + (F.col("_t") - F.col("_nl") - F.col("_nr") + F.col("_nlr"))
    share = F.when(F.col("_b") & (F.col("_t") > 1), agree / (F.col("_t") - 1))
    return lab.withColumn(out, share.cast("double")).drop("_b", "_t", "_nl", "_nr", "_nlr")
