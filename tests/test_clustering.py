"""Clustering: panel and distances against SQL, Ward against a one-merge-at-a-time NumPy version."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weekcast.operators import clustering as CL
from weekcast.plans import clustering as P
from weekcast.plans import clustering_oracle as O
from weekcast.plans.categories import static_cluster_map

CASES = [
    ("category_panel", P.category_panel, O.CATEGORY_PANEL_SQL),
    ("standardized_category_rates", P.standardized_category_rates, O.STANDARDIZED_CATEGORY_RATES_SQL),
    ("flat_categories", P.flat_categories, O.FLAT_CATEGORIES_SQL),
    ("category_correlation", P.category_correlation, O.CATEGORY_CORRELATION_SQL),
    ("correlation_distance", P.correlation_distance, O.CORRELATION_DISTANCE_SQL),
    ("profile_distance", P.profile_distance, O.PROFILE_DISTANCE_SQL),
    ("cluster_map_suggestions", P.cluster_map_suggestions, O.CLUSTER_MAP_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_clustering_inputs_match_sql(spark, data_root, name, job, sql):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        assert_same(job(spark, folder), sql, folder, rel=1e-6, abs_=1e-8)


def ward_numpy(names, x):
    """One cheapest merge at a time; ties to the pair with the smallest member names."""
    clusters = {n: ([n], x[i]) for i, n in enumerate(names)}
    merges = []
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                ma, ca = clusters[a]
                mb, cb = clusters[b]
                na, nb = len(ma), len(mb)
                cost = np.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                cand = (cost, a, b)
                if best is None or cand < best:
                    best = cand
        cost, a, b = best
        ma, ca = clusters.pop(a)
        mb, cb = clusters.pop(b)
        members = sorted(ma + mb)
        clusters[members[0]] = (members, (len(ma) * ca + len(mb) * cb) / (len(ma) + len(mb)))
        merges.append((cost, members))
    return merges


def _rates(spark, series):
    start = dt.date(2020, 1, 6)
    rows = [(k, start + dt.timedelta(days=7 * i), float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "category_level string, begin_of_week date, log_rate double")


def _tree(spark, series):
    panel = CL.dense_panel(_rates(spark, series))
    d = CL.correlation_distance(CL.correlation_pairs(P.kept_panel(panel)))
    return d, CL.ward_linkage(spark, d)


FIVE = {"a": [1, 2, 3, 4], "b": [2, 4, 6, 8], "c": [4, 3, 2, 1], "d": [4, 3, 1, 2], "e": [1, 3, 2, 4]}


def test_five_series_golden(spark):
    d, tree = _tree(spark, FIVE)
    dist = {(r.category_a, r.category_b): r.d for r in d.collect()}
    assert dist[("a", "d")] == pytest.approx(1.897367, abs=1e-6)
    assert dist[("a", "e")] == pytest.approx(0.632456, abs=1e-6)
    rows = tree.orderBy("step").collect()
    assert [list(r.members) for r in rows] == [["a", "b"], ["c", "d"], ["a", "b", "e"], ["a", "b", "c", "d", "e"]]
    assert [r.height for r in rows] == pytest.approx([0.0, 0.933415, 1.296524, 5.562123], abs=1e-6)
    points = d.select(d.category_a.alias("category_level")).distinct()
    cut = {r.category_level: r.cluster for r in CL.cut_tree(tree, points, [2]).collect()}
    assert cut == {"a": "SEAS_CLUSTER1", "b": "SEAS_CLUSTER1", "e": "SEAS_CLUSTER1",
                   "c": "SEAS_CLUSTER2", "d": "SEAS_CLUSTER2"}


def test_flat_series_changes_nothing(spark):
    _, base = _tree(spark, FIVE)
    _, with_flat = _tree(spark, {**FIVE, "flat": [3, 3, 3, 3]})
    a = [(list(r.members), round(r.height, 9)) for r in base.orderBy("step").collect()]
    b = [(list(r.members), round(r.height, 9)) for r in with_flat.orderBy("step").collect()]
    assert a == b


def test_ward_rounds_match_sequential_ward(spark, sf_mid):
    d = P.correlation_distance(spark, sf_mid).toPandas()
    names = sorted(d["category_a"].unique())
    mat = d.pivot(index="category_a", columns="category_b", values="d").loc[names, names].to_numpy()
    expected = ward_numpy(names, mat)
    got = P.ward_linkage(spark, sf_mid).orderBy("step").collect()
    assert len(got) == len(names) - 1
    exp_sorted = sorted(expected, key=lambda m: (m[0], m[1]))
    assert [list(r.members) for r in got] == [m for _, m in exp_sorted]
    assert [r.height for r in got] == pytest.approx([h for h, _ in exp_sorted], rel=1e-9)
    heights = [r.height for r in got]
    assert heights == sorted(heights)


def test_cuts_nest(spark, sf_small):
    cuts = P.ward_clusters_by_k(spark, sf_small).toPandas()
    for k in range(3, int(cuts["k"].max()) + 1):
        fine = cuts[cuts.k == k].set_index("category_level")["cluster"]
        coarse = cuts[cuts.k == k - 1].set_index("category_level")["cluster"]
        for c in fine.unique():
            members = fine[fine == c].index
            assert coarse.loc[members].nunique() == 1


def test_ties_merge_one_by_one_in_name_order(spark):
    names = [f"c{k}" for k in range(1, 8)]
    rows = [(a, b, float(a != b)) for a in names for b in names]
    tree = CL.ward_linkage(spark, spark.createDataFrame(rows, "category_a string, category_b string, d double")).orderBy("step")
    assert [r.members for r in tree.collect()] == [names[:k] for k in range(2, 8)]
    points = spark.createDataFrame([(n,) for n in names], "category_level string")
    cuts = CL.cut_tree(tree, points, list(range(1, 8)))
    assert {r.k: r.n for r in cuts.groupBy("k").agg(F.countDistinct("cluster").alias("n")).collect()} == {k: k for k in range(1, 8)}
    assert {r["count"] for r in cuts.groupBy("k").count().collect()} == {7}


def test_learned_map_and_its_agreement_match_python(spark, sf_mid):
    d = P.correlation_distance(spark, sf_mid).toPandas()
    names = sorted(d["category_a"].unique())
    merges = ward_numpy(names, d.pivot(index="category_a", columns="category_b", values="d").loc[names, names].to_numpy())
    group = {name: name for name in names}
    for _cost, members in sorted(merges, key=lambda m: (m[0], m[1]))[:len(names) - 8]:
        group |= dict.fromkeys(members, members[0])
    label = {first: f"SEAS_CLUSTER{k}" for k, first in enumerate(sorted(set(group.values())), 1)}
    learned = {name: label[first] for name, first in group.items()}
    assert len(label) == 8

    rows = {r.category_level: r for r in P.cluster_map_agreement(spark, sf_mid).collect()}
    assert {r.category_level: r.cluster for r in P.learned_cluster_map(spark, sf_mid).collect()} == learned
    static = {r.category_level: r.cluster for r in static_cluster_map(spark, sf_mid).collect()}
    assert rows.keys() == learned.keys() | static.keys()
    shared = learned.keys() & static.keys()
    for name, row in rows.items():
        assert (row.learned_cluster, row.static_cluster) == (learned.get(name), static.get(name))
        same = [(learned[name] == learned[x]) == (static[name] == static[x]) for x in shared - {name}] if name in shared else []
        assert row.same_group_share == (pytest.approx(sum(same) / len(same)) if same else None)
