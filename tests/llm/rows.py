"""Small made-up documents shared by the corpus tests, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_documents(spark, texts: list[str | None]):
    """Documents with the texts, a repeated row, null ids and columns with awkward names."""
    rows = [(i, t, None if i % 3 else "x", i) for i, t in enumerate(texts)]
    rows += [rows[0], (None, None, None, None), (None, "", "y", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, fingerprint bigint")


def by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
