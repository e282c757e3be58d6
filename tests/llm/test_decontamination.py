"""Benchmark passages against a brute-force search of every window."""

from __future__ import annotations

import random

import pytest

from rows import by_id, odd_documents, prose

from marquee.llm.decontamination import (benchmark_matches, hit_words, index_passages, search_shard,
                                         split_words, without_benchmark_text)
import numpy as np

ITEMS = "item_id bigint, text string"


def brute_force(text, items, window=10):
    """Hit word positions and items of one text."""
    words, hit, found = split_words(text), set(), set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window, len(item))
        if not item or item_id is None:
            continue
        wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item_id)
    return hit, sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(12, items[0][1]), (13, "a a a a a a a a a a a a"), (14, ""), (15, None), (None, "x y")]
    texts = [prose(rng, 50) for _ in range(20)] + ["", None, "a " * 40, items[3][1]]
    for _ in range(40):
        words = prose(rng, 60).split()
        source = rng.choice(items[:13])[1].split()
        start = rng.randrange(len(source))
        words[20:20] = source[start:start + rng.randint(1, 30)]
        texts.append(" ".join(words).upper().replace(" ", "-*\n"))
    return texts, items


def test_matches_equal_brute_force(spark, case):
    texts, items = case
    found = benchmark_matches(odd_documents(spark, texts), spark.createDataFrame(items, ITEMS))
    rows = by_id(found.select("doc.doc_id", "match", hit_words(found["match"]).alias("n")))
    assert found.count() == len(texts) + 3
    for i, text in enumerate(texts):
        hit, wanted = brute_force(text, items)
        assert rows[i]["n"] == len(hit) and rows[i]["match"]["items"] == wanted, text
        assert rows[i]["match"]["n_words"] == len(split_words(text))
        longest = rows[i]["match"]["longest"]
        if hit:
            item = split_words(dict(items)[longest["item_id"]])[longest["item_start"]:]
            words = split_words(text)[longest["start"]:]
            n = longest["n_words"]
            assert words[:n] == item[:n] and words[n:n + 1] != item[n:n + 1] or len(item) == n


def test_blocks_and_shards_change_nothing(spark, case):
    texts, items = case
    docs, bench = odd_documents(spark, texts), spark.createDataFrame(items, ITEMS)
    state = lambda df: sorted((str(r.doc.doc_id), r.match.n_words, str(r.match.spans), r.match["items"])
                              for r in df.collect())
    assert state(benchmark_matches(docs, bench)) == state(
        benchmark_matches(docs, bench, block_chars=600))
    index = index_passages(items)
    numbered = [np.array([index.vocabulary.get(w, 0) for w in split_words(t)], np.int64) for t in texts]
    together = [(m["spans"], m["items"]) for m in search_shard(numbered, index)]
    assert together == [(m["spans"], m["items"]) for t in numbered for m in search_shard([t], index)]


def test_only_clean_documents_stay(spark, case):
    texts, items = case
    docs, bench = odd_documents(spark, texts), spark.createDataFrame(items, ITEMS)
    kept = without_benchmark_text(docs, bench)
    clean = {i for i, t in enumerate(texts) if not brute_force(t, items)[0]}
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == clean
    assert without_benchmark_text(docs, bench.limit(0)).count() == docs.count()
    assert without_benchmark_text(docs.limit(0), bench).count() == 0
