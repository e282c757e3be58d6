"""Linked vectors against all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from marquee.llm.embedding_duplicates import linked_pairs, linked_vectors, directions


def cosine(x: list[float], y: list[float]) -> float:
    return sum(a * b for a, b in zip(x, y)) / math.hypot(*x) / math.hypot(*y)


def usable(x) -> bool:
    return x is not None and all(v is not None and math.isfinite(v) for v in x) and any(x)


def classes_by_brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    links = {i: [j for j, y in rows if j != i and usable(x) and usable(y) and len(x) == len(y)
                 and cosine(x, y) >= 0.95] for i, x in rows}
    found = {}
    for i in links:
        seen, waiting = {i}, [i]
        while waiting:
            new = set(links[waiting.pop()]) - seen
            seen |= new
            waiting += new
        found[i] = len(links[i]), min(seen)
    return found


def test_bounds_lose_no_pair():
    """Pairs close to the threshold on both sides, among others far from it."""
    rng = np.random.default_rng(2)
    for dims in (3, 64, 1500):
        base = rng.normal(size=(300, dims))
        near = base + rng.normal(size=(300, dims)) * rng.uniform(.2, .45, size=(300, 1))
        units = directions(np.concatenate([base, near]).astype(np.float32).astype(np.float64))
        found = {(a, b) for i, j in linked_pairs(units, units, .95, same=True) for a, b in zip(i, j)}
        wanted = np.triu(units @ units.T >= .95, 1)
        assert found == set(zip(*np.nonzero(wanted))) and found


def test_classes_equal_brute_force(spark):
    rng = random.Random(6)
    point = lambda n: [rng.gauss(0, 1) for _ in range(n)]
    vectors = [point(8) for _ in range(40)]
    for v in vectors[:20]:  # chains and clusters around some vectors
        for _ in range(rng.randint(1, 5)):
            v = [x + rng.gauss(0, .25) for x in v]
            vectors.append(v)
    vectors += [vectors[0]] * 30 + [[2 * x for x in vectors[0]]]
    vectors += [None, [], [0.0] * 8, [None, *vectors[0][1:]], [math.inf] * 8, [math.nan] * 8]
    vectors += [[1e-30] * 8, [1e200] * 8, [-0.0] + [1.0] * 7, [0.0] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, entry string")
    wanted = classes_by_brute_force([(i, v and [None if x is None else x / 1e100 if x > 1e100 else x * 1e20
                                                if x < 1e-20 and x > 0 else x for x in v]) for i, v in rows])
    for tile in (16, 8192):  # many centres and tiles, or one
        got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(df, tile=tile).collect()}
        assert got == wanted
    assert linked_vectors(df.limit(0)).count() == 0
    assert linked_vectors(df.where("embedding is null")).count() == 1
