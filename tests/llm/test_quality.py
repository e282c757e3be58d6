"""Held-out accuracy of the quality classifier on made-up good and junk texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rows import by_id, odd_documents, prose

from marquee.llm.quality import fit_quality, pool_adjacent_violators, quality_score


def junk(rng):
    words = prose(rng, rng.randint(20, 80)).split()
    return " | ".join(words) if rng.random() < .5 else " ".join([words[0]] * 40 + words[:5])


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    good = [rng.random() < .6 for _ in range(600)]
    texts = [prose(rng, rng.randint(20, 80)) + "." if g else junk(rng) for g in good]
    docs = odd_documents(spark, texts + ["", None])
    labels = spark.createDataFrame(
        [(i, int(g)) for i, g in enumerate(good) if i % 4] + [(1, int(good[1])), (None, 1), (5, None)],
        "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    rows = by_id(docs.select("doc_id", quality_score(model, F.col("text")).alias("score")))
    assert all(0 <= r.score <= 1 for r in rows.values())
    unseen = [i for i in range(600) if i % 4 == 0]
    assert np.mean([(rows[i].score >= .5) == good[i] for i in unseen]) > .95


def test_without_both_labels_every_text_passes(spark):
    docs = odd_documents(spark, ["one text", "another"])
    for labels in ([], [(0, 1)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        assert model is None
    assert docs.select(quality_score(None, F.col("text")).alias("s")).where("s = 1").count() == 5
    assert fit_quality(docs.limit(0), spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")) is None


def test_calibration_rises_and_keeps_the_mean():
    values, weights = np.array([.1, .5, .3, .2, .9, .8]), np.array([1, 2, 1, 3, 1, 1.])
    level = pool_adjacent_violators(values, weights)
    assert (np.diff(level) >= 0).all()
    assert np.isclose((level * weights).sum(), (values * weights).sum())
    assert np.allclose(level, [.1, 1.9 / 6, 1.9 / 6, 1.9 / 6, .85, .85])
