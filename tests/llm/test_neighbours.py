"""Nearest neighbours: recall against brute force, and exact ranks and scores."""

from __future__ import annotations

import numpy as np

from marquee.llm.neighbours import hadamard, nearest_neighbours

VECTORS = "vec_id bigint, embedding array<float>"


def frame(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v])
                                  for i, v in rows], VECTORS)


def brute_force(rows, query, k):
    """The k best (score, id) pairs, ties to the smaller id."""
    vector = np.array(dict(rows)[query], np.float32).astype(float)
    score = lambda v: (v * vector).sum() / np.sqrt((v * v).sum() * (vector * vector).sum())
    all_scores = [(-score(np.array(v, np.float32).astype(float)), i) for i, v in rows if i != query]
    return [(i, -s) for s, i in sorted(all_scores)[:k]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    rows = list(enumerate(rng.normal(size=(1500, 32)).tolist()))
    rows += [(1500 + i, rows[7][1]) for i in range(300)]  # one very common vector
    vectors = frame(spark, rows)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 7"), block=100)
    hits = total = 0
    for query in {r.query_id for r in found.collect()}:
        got = [(r.vec_id, r.score) for r in found.where(f"query_id = {query}").orderBy("rank").collect()]
        want = brute_force(rows, query, 5)
        hits += len({i for i, _ in got} & {i for i, _ in want})
        total += 5
        exact = dict(brute_force(rows, query, len(rows)))
        assert len(got) == 5 and all(abs(s - exact[i]) < 1e-12 for i, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
    assert hits / total >= .9
    assert [r.vec_id for r in found.where("query_id = 7").orderBy("rank").collect()] == list(range(1500, 1505))


def test_few_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = frame(spark, [(1, [1, 0, 0]), (2, [1, 1, 0]), (3, [-2, 0, 0]), (4, None), (5, [0, 0, 0]),
                            (6, [nan, 1, 0]), (7, [inf, 1, 0]), (8, [None, 1, 0]), (9, [2, 0, 0]),
                            (9, [2, 0, 0]), (None, [1, 0, 0]), (10, [1, 0]), (11, [])])
    rows = nearest_neighbours(vectors, vectors, k=5).collect()
    assert {r.query_id for r in rows} == {1, 2, 3, 9}
    assert [(r.rank, r.vec_id) for r in sorted(rows) if r.query_id == 1] == [(1, 9), (2, 2), (3, 3)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_rotation_keeps_lengths():
    rows = np.random.default_rng(1).normal(size=(4, 16))
    assert np.allclose((hadamard(rows) ** 2).sum(axis=1), (rows ** 2).sum(axis=1))
    assert np.allclose(hadamard(hadamard(rows)), rows)
