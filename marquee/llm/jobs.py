"""Corpus jobs as ``(spark, folder) -> DataFrame``.

Each job applies one operator of this package to its whole table in ``folder``
and reduces the operator's output to a compact report.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (bpe, credentials, decontamination, embedding_duplicates, licences,
                         near_duplicates, neighbours, quality, token_alignment, toxicity)
from marquee.sources.tables import read_table

TOXIC_CHANCE = 0.2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back to measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that models may learn from."""
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in each document, with likeness and number of passages."""
    return licences.licence_matches(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.benchmark_matches(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    hit = decontamination.hit_words(F.col("match"))
    items = F.array_sort(F.transform("match.items", lambda i: i.cast("string")))
    return found.select(
        "doc.doc_id", F.col("match.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.coalesce("match.longest.n_words", F.lit(0)).alias("longest_match"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity grade of each document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn_severity(docs, read_table(spark, folder, "labels"))
    graded = docs.select("doc_id", toxicity.severity(model, F.col("text")).alias("grade"))
    return graded.select("doc_id", F.col("grade.expected").alias("severity"),
                         F.col("grade.toxic").alias("toxic_chance"),
                         (F.col("grade.toxic") >= TOXIC_CHANCE).alias("toxic"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fixed quarter of the labels is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of each document."""
    classes = near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))
    return classes.withColumn("fingerprint", near_duplicates.fingerprint_hex(F.col("fingerprint")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document by fixed patterns and by learned formats."""
    docs = read_table(spark, folder, "documents")
    formats = credentials.infer_formats(credentials.labelled_values(docs))
    found = docs.select("doc_id", credentials.secret_spans(F.col("text"), formats).alias("found"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("found", lambda s: s["kind"] != credentials.LEARNED)
    return found.select(
        "doc_id", *map(of_kind, credentials.KINDS),
        F.sha2(credentials.listed_spans(by_pattern).cast("binary"), 256).alias("base_sha256"),
        credentials.listed_spans(F.col("found")).alias("spans"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    path = tokenizer_file()
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id", "n_tokens", bpe.packed_ids_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(encoded, path, F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding; the first of a group is kept."""
    linked = embedding_duplicates.linked_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def token_alignment_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how usual its pairs are."""
    found, _ = token_alignment.aligned_documents(
        read_table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"),
        summary=lambda groups: hashlib.sha256(groups).hexdigest())
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                        "count_sum", F.col("groups").alias("groups_sha256"))
