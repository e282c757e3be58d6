"""Estimates checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from brute import records
from folders import data_folder
from marquee import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_movies_by_genre(spark, folder):
    path = data_folder(folder)
    exact = defaultdict(set)
    for _, _, rec in records(path):
        for g in rec.get("genre_ids") or []:
            if g is not None:
                exact[g].add(rec.get("id"))
    got = {r["genre_id"]: r["movies"] for r in jobs.approx_distinct_movies_by_genre(spark, path).collect()}
    assert set(got) == set(exact)
    for g, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_frequent_movies(spark, folder):
    path = data_folder(folder)
    ids = [rec.get("id") for _, _, rec in records(path)]
    n = len(ids)
    counts = Counter(i for i in ids if i is not None)
    got = {r["id"]: r["approx_count"] for r in jobs.approx_frequent_movies(spark, path).collect()}
    for i, c in counts.items():
        if c >= 0.002 * n:
            assert i in got, (i, c)
    for i, a in got.items():
        assert counts[i] >= 0.001 * n
        assert counts[i] - 0.001 * n <= a <= counts[i]


def test_frequent_items_sketch_bound(spark):
    from marquee.operators.sketches import frequent_items
    # skewed made-up ids spread over many tasks: one id holds a third of all rows
    values = [7] * 3000 + [i % 500 for i in range(6000)] + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "id long").repartition(8)
    k = 50
    items, total = frequent_items(df, "id", k)
    got = {r["item"]: (r["approx_count"], total) for r in items.collect()}
    counts = Counter(v for v in values if v is not None)
    n = len(values)
    assert total == n
    for item, (approx, _) in got.items():
        assert counts[item] - n / (k + 1) <= approx <= counts[item]
    assert 7 in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_popularity_quantiles(spark, folder):
    path = data_folder(folder)
    values = defaultdict(list)
    for row, _, rec in records(path):
        if rec.get("popularity") is not None:
            values[row["feed"]].append(rec["popularity"])
    for r in jobs.approx_popularity_quantiles(spark, path).collect():
        vs = sorted(values[r["feed"]])
        n = len(vs)
        assert r["n"] == n
        for x, est in ((50, r["p50"]), (90, r["p90"]), (99, r["p99"])):
            assert est in vs
            at_most = sum(1 for v in vs if v <= est)
            assert abs(at_most - math.ceil(x * n / 100)) <= 0.01 * n
