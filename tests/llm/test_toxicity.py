"""Severity grades learned from made-up abusive words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rows import by_id, odd_documents, prose

from marquee.llm.toxicity import BUCKETS, fit_severity, learn_severity, severity, word_buckets

INSULTS = ["grobnak", "wurzfink", "plompig", "snarfling"]  # made up for the test


def text_with(rng, insults):
    words = prose(rng, 40).split() + rng.sample(INSULTS, insults)
    rng.shuffle(words)
    return " ".join(words)


def test_expected_grade_follows_severity(spark):
    rng = random.Random(2)
    grades = [rng.choice([0, 0, 0, 0, 2, 4]) for _ in range(500)]
    docs = odd_documents(spark, [text_with(rng, g) for g in grades] + ["", None])
    labels = spark.createDataFrame([(i, int(g > 0)) for i, g in enumerate(grades) if i % 4]
                                   + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    model = learn_severity(docs, labels)
    rows = by_id(docs.select("doc_id", severity(model, F.col("text")).alias("s")))
    unseen = [i for i in range(500) if i % 4 == 0]
    assert np.mean([(rows[i].s.toxic >= .3) == (grades[i] > 0) for i in unseen]) > .97
    mean = [np.mean([rows[i].s.expected for i in unseen if grades[i] == g]) for g in (0, 2, 4)]
    assert mean[0] < .3 < mean[1] < mean[2]
    assert rows[None].s.toxic < .5


def test_thresholds_rise_and_one_grade_gives_no_model(spark):
    rng = random.Random(4)
    grades = np.array([0, 1, 2, 3] * 60)
    model = fit_severity([word_buckets(text_with(rng, int(g))) for g in grades], grades)
    assert (np.diff(model.thresholds) >= 0).all()
    assert fit_severity([word_buckets("a")] * 3, np.zeros(3, int)) is None
    docs = odd_documents(spark, ["a", "b"])
    none = learn_severity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert docs.select(severity(none, F.col("text")).alias("s")).where("s.toxic = 0").count() == 5


def test_long_texts_teach_all_their_words(spark):
    """The insult is the last of 12,000 features; the others are a text's own."""
    filler = lambda i: [f"{i}x{n:x}" for n in range(12_000)]
    insult = next(w for w in (f"grob{i}" for i in range(10 ** 6)) if word_buckets(w)[0] > BUCKETS - 5)
    docs = spark.createDataFrame([(i, " ".join(filler(i) + [insult] * (i % 2))) for i in range(24)],
                                 "doc_id bigint, text string")
    model = learn_severity(docs, spark.createDataFrame([(i, i % 2) for i in range(22)], "doc_id bigint, toxic int"))
    chance = by_id(docs.where("doc_id >= 22").select("doc_id", severity(model, F.col("text")).alias("s")))
    assert chance[22].s.toxic < .2 and chance[23].s.toxic > .8
