"""Cleans a document corpus for training, stage by stage.

Every stage reads what the one before it kept, as a written table: low-quality
documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, secrets are blanked out, and what is left is tokenised.

    spark-submit corpus_pipeline.py <folder holding documents, labels and benchmark>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, credentials, decontamination, near_duplicates, quality
from marquee.llm.jobs import tokenizer_file, training_labels
from marquee.llm.staging import staged
from marquee.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, training_labels(spark, folder))
    score = quality.quality_score(model, F.col("text"))
    return docs.where(score >= quality.ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text; ``n_chars`` follows the new text."""
    formats = credentials.infer_formats(credentials.labelled_values(docs))
    clean = docs.withColumn("text", credentials.redacted(F.col("text"), formats))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_documents),
    ("secrets", blank_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns their token ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
