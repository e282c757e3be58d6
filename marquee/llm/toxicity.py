"""Toxicity severity by cumulative-link ordinal regression.

A text is a sparse set of hashed words, and of beginnings that several of its
words share, which catch stems in compound and inflected forms.  One weight per feature is shared by all severity thresholds: the chance that a text reaches grade k is
sigmoid(weights - threshold k).  The result is the expected grade.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged

TRAINING_DOCS = 20_000  # labelled texts used for fitting, at most about this many
BUCKETS = 1 << 18
BEGINNINGS = (5, 7)  # bytes that words must share to count as a feature
LEAST_TEXTS = 10  # training texts that must share a word to give it a weight
STEPS = 400
RATE = 0.5
SPARSITY = 5e-4  # penalty on each word's weight
GRADES = 3  # severity grades above zero derived from yes-or-no labels
MARKED_TEXTS = 5  # toxic texts that must share a word to call it typical of them
MARKED_SHARE = 0.9  # share of a typical word's texts that are toxic

# Words are runs of letters, digits and non-ASCII characters, without case.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def word_buckets(text: str | None) -> np.ndarray:
    """Sorted hash buckets of a text's distinct words and their shared beginnings."""
    words = set((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split())
    parts = list(words)
    for size in BEGINNINGS:
        shared = Counter(w[:size] for w in words if len(w) >= size)
        parts += [b"^" + start for start, times in shared.items() if times > 1]
    hashed = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))
    return np.unique(hashed % BUCKETS)


@dataclass
class SeverityModel:
    """Shared word weights and one rising threshold per grade above zero."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, buckets: np.ndarray) -> np.ndarray:
        """Chance that a text with these words reaches each grade."""
        return sigmoid(self.weights[buckets].sum() - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def graded(buckets: list[np.ndarray], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Severity grades for texts that are only labelled toxic or not.

    Harmless texts have grade 0.  Toxic ones are ranked by how many words they
    hold that are typical of toxic texts, and cut into equal grades from 1 on.
    """
    every = np.bincount(np.concatenate(buckets), minlength=BUCKETS)
    bad = np.bincount(np.concatenate([b for b, t in zip(buckets, toxic) if t] or [buckets[0][:0]]),
                      minlength=BUCKETS)
    typical = (bad >= MARKED_TEXTS) & (bad >= MARKED_SHARE * every)
    count = np.array([typical[b].sum() for b in buckets])
    cuts = np.quantile(count[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, count, "left"), 0)


def fit_severity(buckets: list[np.ndarray], grades: np.ndarray) -> SeverityModel | None:
    """Maximum likelihood weights and thresholds, by Adagrad steps over all rows.

    Weights are never negative, so harmless words cannot hide an insult and a
    text without words counts as harmless.  A penalty keeps the weight of
    uninformative words at zero, and words of fewer than ``LEAST_TEXTS`` texts
    get none: they would only memorise their texts.  Returns None where all
    grades are equal.
    """
    present = np.unique(grades)
    if len(present) < 2:
        return None
    top = int(grades.max())
    flat = np.concatenate(buckets)
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    common = np.bincount(flat, minlength=BUCKETS)[flat] >= LEAST_TEXTS
    flat, row = flat[common], row[common]
    reached = grades[:, None] >= np.arange(1, top + 1)  # one column per threshold
    share = np.clip(reached.mean(axis=0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(BUCKETS), -np.log(share / (1 - share))
    seen_w, seen_t = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    for _ in range(STEPS):
        margin = np.bincount(row, weights[flat], len(buckets))
        above = sigmoid(margin[:, None] - thresholds)
        # P(grade) is the difference of neighbouring chances to reach a grade
        bounds = np.hstack([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))])
        index = np.arange(len(grades))
        chance = np.maximum(bounds[index, grades] - bounds[index, grades + 1], 1e-9)
        slope = bounds * (1 - bounds)
        low, high = slope[index, grades] / chance, slope[index, grades + 1] / chance
        by_row = (high - low) / len(grades)
        step = np.bincount(flat, by_row[row], BUCKETS)
        shift = np.array([low[grades == k].sum() - high[grades == k - 1].sum()
                          for k in range(1, top + 1)]) / len(grades)
        seen_w += step ** 2
        seen_t += shift ** 2
        rate = RATE / np.sqrt(seen_w)
        weights = np.maximum(weights - rate * (step + SPARSITY), 0)
        thresholds = np.maximum.accumulate(thresholds - RATE * shift / np.sqrt(seen_t))
    return SeverityModel(weights.astype(np.float32), thresholds)


def learn_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   training_docs: int = TRAINING_DOCS) -> SeverityModel | None:
    """Fit on at most about ``training_docs`` labelled texts, chosen by a hash of the id.

    Labels may be yes-or-no (0 and 1), which are graded by ``graded``, or whole
    grades from 0 on.  Null labels and ids are left out; an id labelled twice
    takes its larger label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label >= 0")
    share = min(1.0, training_docs / max(known.count(), 1))
    chosen = (known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("id").agg(F.max("label").cast("int").alias("label")))

    @F.arrow_udf("array<int>")
    def training_words(texts: pa.Array) -> pa.Array:
        return pa.array([word_buckets(t.as_py()) for t in texts], pa.list_(pa.int32()))

    words = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "id")  # of bounded size, see above
                   .select("label", training_words("text").alias("words")), "training-words")
    # features of too few texts play no part in the fit, so they stay behind
    texts_with = words.select(F.explode("words").alias("word")).groupBy("word").count()
    common = np.zeros(BUCKETS, bool)
    common[[r[0] for r in texts_with.where(F.col("count") >= min(LEAST_TEXTS, MARKED_TEXTS)).select("word").collect()]] = True

    @F.arrow_udf("binary")
    def common_words(lists: pa.Array) -> pa.Array:
        every = (words.values.to_numpy() for words in lists)
        return pa.array([w[common[w]].astype("<i4").tobytes() for w in every], pa.binary())

    rows = words.select("label", common_words("words").alias("words")).collect()
    if not rows:
        return None
    buckets = [np.frombuffer(r["words"], "<i4").astype(np.int64) for r in rows]
    grades = np.array([r["label"] for r in rows])
    return fit_severity(buckets, graded(buckets, grades > 0) if grades.max() <= 1 else grades)


def severity(model: SeverityModel | None, text: Column) -> Column:
    """Struct of the expected grade and the chance of any toxicity (null text: as empty).

    Without a model, both are zero.
    """
    shape = "struct<expected:double,toxic:double>"
    if model is None:
        return F.struct(F.lit(0.0).alias("expected"), F.lit(0.0).alias("toxic")).cast(shape)

    @F.arrow_udf(shape)
    def grade(texts: pa.Array) -> pa.Array:
        reach = np.array([model.reach(word_buckets(t.as_py())) for t in texts])
        reach = reach.reshape(len(texts), len(model.thresholds))
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])],
                                          ["expected", "toxic"])

    return grade(text)
