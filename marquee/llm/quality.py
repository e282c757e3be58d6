"""Text quality scores from document statistics.

A Gaussian-kernel ridge classifier, made linear by random Fourier features: each
text is reduced to a few statistics, these are projected on random frequencies,
and ridge weights follow from normal equations that tasks sum per partition.
Isotonic calibration turns the raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged

TRAINING_DOCS = 20_000  # labelled texts used for fitting, at most about this many
FREQUENCIES = 256
KERNEL_WIDTH = 4.0  # in standard deviations of the statistics
RIDGE = 1e-4
PARTIAL_SUMS = 16  # partial normal equations that reach the driver
CALIBRATION_BINS = 1000
ACCEPTED_SCORE = 0.7

MARKUP = np.zeros(256, bool)
MARKUP[[ord(c) for c in "#$%&*|<>{}[]\\^~_=+@/"]] = True
STATISTICS = 16


def text_statistics(text: str | None) -> list[float]:
    """Shape and repetition of a text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = raw.split(b"\n")
    sentences = [s.strip() for s in raw.split(b".")]
    n, n_words = max(len(raw), 1), max(len(words), 1)
    distinct = len(set(words))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    return [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        letters / n,
        counts[65:91].sum() / max(letters, 1),
        counts[48:58].sum() / n,
        np.sqrt(counts[MARKUP].sum() / n),
        np.sqrt(counts[33] / n),
        np.sqrt(counts[124] / n),
        (counts[44] + counts[46]) / n_words,
        distinct / n_words,
        np.log1p(n_words) * (1 - distinct / n_words),
        np.sqrt(repeats / n_words),
        len(raw) / n_words if words else 0.0,
        1 - len(set(lines)) / len(lines),
        1 - len(set(sentences)) / len(sentences),
        np.log1p(len(lines)),
    ]


def statistics_column(text: Column) -> Column:
    """The statistics of each text as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py()) for t in texts]).reshape(len(texts), STATISTICS)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * STATISTICS
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))

    return measure(text)


@dataclass
class QualityModel:
    """Everything needed to score a text: about a hundred kilobytes at most."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None  # raw scores, rising
    levels: np.ndarray | None = None  # calibrated score at each knot

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability that each text is good."""
        return np.interp(self.features(statistics) @ self.weights, self.knots, self.levels)


def pool_adjacent_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` in weighted squared distance."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m2, w2, n2 = blocks.pop()
            m1, w1, n1 = blocks.pop()
            blocks.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), STATISTICS)


def _sums(rows: np.ndarray, labels: np.ndarray) -> bytes:
    return np.ascontiguousarray(np.hstack([rows.T @ rows, (rows.T @ labels)[:, None]])).tobytes()


def _summed(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    total = np.zeros(shape)
    for row in parts.toLocalIterator():
        total += np.frombuffer(row["sums"]).reshape(shape)
    return total


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", training_docs: int = TRAINING_DOCS,
                seed: int = 7) -> QualityModel | None:
    """Learn to tell label 1 from label 0.

    At most about ``training_docs`` labelled ids are used, chosen by a hash of
    the id.  Rows without id or label are left out; an id labelled twice takes
    its larger label.  Returns None where not both labels occur.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label in (0, 1)")
    total = known.count()
    share = min(1.0, training_docs / max(total, 1))
    chosen = (known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("id").agg(F.max("label").cast("double").alias("label")))
    # of bounded size, see above, so that the texts need not be shuffled
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id")
    sample = staged(sample.select(
        "label", statistics_column(F.col("text")).alias("statistics"),
        F.pmod(F.xxhash64("id"), F.lit(PARTIAL_SUMS)).alias("part")), "quality-sample")
    by_label = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(by_label) < 2:
        return None
    moments = sample.select(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                              for i in range(STATISTICS))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]) + 1e-6,
                         rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FREQUENCIES)),
                         rng.uniform(0, 2 * np.pi, FREQUENCIES))
    size = FREQUENCIES + 1

    def normal_equations(table: pa.Table) -> pa.Table:
        rows = model.features(_matrix(table["statistics"]))
        return pa.table({"sums": pa.array([_sums(rows, table["label"].to_numpy())], pa.binary())})

    sums = _summed(sample.groupBy("part").applyInArrow(normal_equations, "sums binary"),
                   (size, size + 1))
    penalty = RIDGE * sum(by_label.values()) * np.eye(size)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def raw_scores(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            raw = model.features(_matrix(table["statistics"])) @ model.weights
            yield pa.record_batch({"raw": pa.array(raw), "label": batch["label"]})

    edges = F.floor(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * CALIBRATION_BINS)
    bins = (sample.select("statistics", "label").mapInArrow(raw_scores, "raw double, label double")
            .groupBy(edges.alias("bin"))
            .agg(F.avg("raw").alias("raw"), F.avg("label").alias("level"), F.count("*").alias("n"))
            .orderBy("bin").toPandas())  # at most 3 * CALIBRATION_BINS + 1 rows
    model.knots = bins["raw"].to_numpy()
    model.levels = pool_adjacent_violators(bins["level"].to_numpy(), bins["n"].to_numpy())
    return model


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score of each text from 0 to 1; 1 everywhere without a model."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py()) for t in texts]).reshape(len(texts), STATISTICS)
        return pa.array(model.score(rows))

    return score(text)
