"""Grid-cell spatial joins equal brute force over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lorekeep.operators import spatial as sp

POINTS = "id bigint, grp int, side int, x int, y int, k int, near int, far int"


def points(spark, n=120, seed=7, span=60):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 2), rnd.randint(0, 1), rnd.randint(-span, span), rnd.randint(-span, span),
             rnd.randint(0, 5), rnd.randint(0, 6), rnd.choice([0, 3, 9, 25])) for i in range(n)]
    # a crowded square and exact ties
    rows += [(1000 + i, 1, i % 2, 5, 5, 3, 1, 4) for i in range(12)]
    return rows, spark.createDataFrame(rows, POINTS)


def dist(a, b):
    dx, dy = abs(a[3] - b[3]), abs(a[4] - b[4])
    return max(dx, dy) + min(dx, dy) // 2


def brute_pairs(rows):
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1] == b[1] and a[2] != b[2]:
                yield a, b, dist(a, b)


def other_side(L, R):
    return L("side") != R("side")


@pytest.mark.parametrize("cell", [1, 3, 8, 200])
def test_knn_join_equals_brute_force(spark, cell):
    rows, df = points(spark)
    got = {(r.id, r.rank): (r.neighbour_id, r.distance) for r in
           sp.knn_join(df, df, F.col("k"), group=["grp"], condition=other_side, cell=cell).collect()}
    want = {}
    by_id = {}
    for a, b, d in brute_pairs(rows):
        by_id.setdefault(a[0], []).append((d, b[0]))
    for a in rows:
        for rank, (d, nid) in enumerate(sorted(by_id.get(a[0], []))[:a[5]], start=1):
            want[(a[0], rank)] = (nid, d)
    assert got == want


@pytest.mark.parametrize("cell", [None, 2, 50])
def test_band_join_equals_brute_force(spark, cell):
    rows, df = points(spark)
    got = {(r.id, r.neighbour_id): (r.distance, r.band) for r in
           sp.distance_band_join(df, df, "near", "far", group=["grp"], condition=other_side, cell=cell).collect()}
    want = {}
    for a, b, d in brute_pairs(rows):
        if d <= a[6]:
            want[(a[0], b[0])] = (d, "near")
        elif a[6] < d < a[7]:
            want[(a[0], b[0])] = (d, "far")
    assert got == want


def test_small_case(spark):
    sites = spark.createDataFrame([(1, 2, 2), (2, 3, 0), (3, 1, 1), (4, 5, 0)], "id bigint, x int, y int")
    probe = spark.createDataFrame([(0, 0, 0)], "id bigint, x int, y int")
    two = [(r.neighbour_id, r.distance) for r in sp.knn_join(probe, sites, 2, cell=1).orderBy("rank").collect()]
    assert two == [(3, 1), (1, 3)]
    nine = [r.neighbour_id for r in sp.knn_join(probe, sites, 9, cell=1).orderBy("rank").collect()]
    assert nine == [3, 1, 2, 4]


def test_band_small_case(spark):
    sites = spark.createDataFrame([(1, 2, 2), (2, 3, 0), (3, 1, 1), (4, 5, 0)], "id bigint, x int, y int")
    wide = spark.createDataFrame([(0, 0, 0, 1, 5)], "id bigint, x int, y int, near int, far int")
    got = {r.neighbour_id: r.band for r in sp.distance_band_join(wide, sites, "near", "far").collect()}
    assert got == {3: "near", 1: "far", 2: "far"}
    near_only = spark.createDataFrame([(0, 0, 0, 3, 0)], "id bigint, x int, y int, near int, far int")
    got = {r.neighbour_id: r.band for r in sp.distance_band_join(near_only, sites, "near", "far").collect()}
    assert got == {1: "near", 2: "near", 3: "near"}


def test_a_huge_radius_probes_only_occupied_cells(spark):
    sites = spark.createDataFrame([(i, 0, i * 100, i * 50) for i in range(20)] + [(99, 1, 5, 5)], "id bigint, grp int, x int, y int")
    probes = sp.occupied_probes(sites, sites, 10, F.lit(1_000_000), ["grp"])
    assert {r.id: r["count"] for r in probes.groupBy("id").count().collect()} == {**{i: 20 for i in range(20)}, 99: 1}
    wide = sites.withColumn("near", F.lit(0)).withColumn("far", F.lit(1_000_000_000))
    pairs = sp.distance_band_join(wide, wide, "near", "far", group=["grp"], cell=10)
    assert pairs.count() == 20 * 19


def test_a_group_short_of_neighbours_is_settled_once_covered(spark, monkeypatch):
    # Group 1 has two rows close together; group 0 spreads far out.
    rows = [(1, 1, 0, 0), (2, 1, 3, 0)] + [(10 + i, 0, i * 1000, 0) for i in range(5)]
    sites = spark.createDataFrame(rows, "id bigint, grp int, x int, y int")
    searched, search = [], sp.neighbourhood_pairs
    monkeypatch.setattr(sp, "neighbourhood_pairs", lambda left, *a, **b: (searched.append(left), search(left, *a, **b))[1])
    got = sp.knn_join(sites, sites, 3, group=["grp"], cell=4).collect()
    assert {(r.id, r.neighbour_id, r["rank"]) for r in got if r.id < 10} == {(1, 2, 1), (2, 1, 1)}
    assert len(got) == 2 + 5 * 3
    assert all(row.grp == 0 for row in searched[1].select("grp").collect())
