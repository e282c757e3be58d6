"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import random

from rows import by_id, odd_documents
from pyspark.sql import functions as F

from marquee.llm.periodic_runs import repeats, runs_of_texts


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_brute_force(words: list[str]) -> str:
    dropped = {i for start, length, period in runs_by_brute_force(words)
               for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng: random.Random) -> list[str]:
    """Random words mixed with passages repeated up to eight times."""
    words: list[str] = []
    while len(words) < 60:
        passage = [str(rng.randrange(rng.choice([2, 4, 30]))) for _ in range(rng.randint(1, 6))]
        words += (passage * 8)[:rng.randint(1, 8 * len(passage))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        texts = [made_up_words(rng)[:rng.randrange(60)] for _ in range(rng.randint(1, 5))]
        runs, owner = runs_of_texts([[w.encode() for w in t] for t in texts])
        got = [[tuple(r) for r in runs[owner == i].tolist()] for i in range(len(texts))]
        assert got == [runs_by_brute_force(t) for t in texts]


def test_very_long_texts():
    once = [b"%d" % i for i in range(50_000)]
    runs, _ = runs_of_texts([once * 4, [b"a"] * 200_000])
    assert runs.tolist() == [[0, 200_000, 50_000], [0, 200_000, 1]]


def test_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(made_up_words(rng)) for _ in range(20)]
    texts += ["", None, " \n", "ä " * 9, "one word " * 6, "x\ty\n" * 4 + "x z"]
    docs = odd_documents(spark, texts)
    found = docs.select("doc_id", repeats(F.col("text")).alias("found"))
    assert found.count() == docs.count()
    for doc_id, row in by_id(found.where("doc_id is not null")).items():
        words = (texts[doc_id] or "").encode().split()
        assert [tuple(r) for r in row.found.runs] == runs_by_brute_force(words)
        assert row.found.collapsed == collapsed_by_brute_force([w.decode() for w in words])
    assert docs.limit(0).select(repeats(F.col("text"))).count() == 0
