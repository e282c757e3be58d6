"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by a pseudo-rotation (random signs and fast Hadamard
transforms, three times) and hashed to the signed axis it lies closest to.  Every
vector stands in one cell of each hash table; a query probes its closest axes in
each table, and the vectors found there are ranked by their exact cosine.

Cells are cut into blocks of bounded size, so a cell that holds a third of all
vectors is searched by many tasks, each of which passes on only its best few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

TABLES = 4
PROBES = 32  # axes probed in each table
BLOCK_VECTORS = 1000  # vectors, and queries, that one task compares at once
SEED = 11


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    n, size = rows.shape
    out, half = rows, 1
    while half < size:
        pairs = out.reshape(n, size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return out.reshape(n, size) / np.sqrt(size)


def signed_axes(vectors: np.ndarray, table: int, count: int, seed: int = SEED) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first.

    Axis i is positive, axis i + size its negative.
    """
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    rng = np.random.default_rng([seed, table, size])
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], size))
    both = np.hstack([turned, -turned])
    if count == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _matrix(column) -> np.ndarray:
    """Rows of a list column of equal lengths as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def cells(vector: Column, probes: int, tables: int = TABLES) -> Column:
    """Array of (table, axis) numbers: ``probes`` cells of every table."""

    @F.arrow_udf("array<int>")
    def hashed(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        rows = _matrix(vectors)
        found = [signed_axes(rows, t, min(probes, 2 * rows.shape[1])) for t in range(tables)]
        width = 4 * max(rows.shape[1], 2)  # more than the axes of one table
        flat = np.hstack([axes + t * width for t, axes in enumerate(found)]).astype(np.int32)
        bounds = np.arange(len(rows) + 1, dtype=np.int32) * flat.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.ravel()))

    return hashed(vector)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best_of_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            rows, ids = _matrix(vectors["vector"]), vectors["id"].to_numpy()
            length = np.sqrt((rows * rows).sum(axis=1))
            order = np.argsort(ids, kind="stable")  # equal scores go to the smaller id
            rows, ids, length = rows[order], ids[order], length[order]
            for query_id, query in zip(queries["id"].to_pylist(), _matrix(queries["vector"])):
                score = (rows * query).sum(axis=1) / (length * np.sqrt((query * query).sum()))
                score[ids == query_id] = -np.inf
                best = np.argsort(-score, kind="stable")[:k]
                best = best[score[best] > -np.inf]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[best].tolist()
                out["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()),
                         "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return search


def _search_cells(queries: DataFrame, vectors: DataFrame, k: int, block: int) -> DataFrame:
    """Best ``k`` per query and block; both sides have (id, vector, cell) rows."""
    # one row per cell of a table: a few hundred, whatever the number of vectors
    sizes = (vectors.groupBy("cell").agg(F.count("*").alias("v"))
             .join(queries.groupBy("cell").agg(F.count("*").alias("q")), "cell")
             .select("cell", F.ceil(F.col("v") / block).cast("int").alias("v_blocks"),
                     F.ceil(F.col("q") / block).cast("int").alias("q_blocks")))
    sizes = F.broadcast(sizes)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        return (rows.join(sizes, "cell")
                .withColumn(own[0], F.pmod(F.xxhash64("id", "cell"), F.col(own)).cast("int"))
                .withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("id", "vector", "cell", "v", "q"))

    left = dealt(queries, "q_blocks", "v_blocks").groupBy("cell", "v", "q")
    right = dealt(vectors, "v_blocks", "q_blocks").groupBy("cell", "v", "q")
    return left.cogroup(right).applyInArrow(_best_of_block(k),
                                            "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES,
                       block: int = BLOCK_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    The score is the cosine in double precision; equal scores rank the smaller
    id first.  A query's own id is no candidate.  Vectors and queries that are
    null, zero or hold null or non-finite components take no part, nor do rows
    without an id, nor vectors of another length than most (of equally frequent
    lengths, the smallest counts).  Queries for which the tables offer fewer than
    ``k`` vectors are compared with all of them.
    """
    length = (vectors.where(usable(F.col(vector_col))).groupBy(F.size(vector_col).alias("length")).count()
              .orderBy(F.desc("count"), "length").first())

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
        fits = F.size("vector") == (length["length"] if length else 0)
        return rows.where(F.col("id").isNotNull() & fits & usable(F.col("vector"))).distinct()

    every, asked = prepared(vectors), prepared(queries)

    def hashed(rows: DataFrame, count: int) -> DataFrame:
        return rows.select("id", "vector", F.explode(cells(F.col("vector"), count, tables)).alias("cell"))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    best = staged(ranked(_search_cells(hashed(asked, probes), hashed(every, 1), k, block)),
                  "nearest-in-tables")
    complete = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = staged(asked.join(complete, "id", "left_anti"), "queries-with-few-neighbours")
    if short.isEmpty():
        return best
    whole = F.lit(0).alias("cell")
    exact = ranked(_search_cells(short.select("*", whole), every.select("*", whole), k, block))
    return best.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(exact)
