"""Title and lookup reports against brute-force Python."""

from __future__ import annotations

import pytest

from brute import genre_name_changes, title_clusters, title_conflicts
from compare import norm, spark_rows
from folders import data_folder
from marquee import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_conflicts(spark, folder):
    path = data_folder(folder)
    got = {r["id"]: (r["exact_titles"], r["normalised_titles"], list(r["titles"]))
           for r in jobs.title_conflicts(spark, path).collect()}
    assert got == title_conflicts(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_clusters(spark, folder):
    path = data_folder(folder)
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in jobs.title_clusters(spark, path).collect()}
    assert got == title_clusters(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_name_changes(spark, folder):
    path = data_folder(folder)
    got = spark_rows(jobs.genre_name_changes(spark, path))
    want = {tuple(norm(v) for v in k): c for k, c in genre_name_changes(path).items()}
    assert got == want
