"""Near-duplicate embeddings: every pair of vectors with at least a given cosine.

Vectors are packed into tiles of a few thousand, and tiles are compared by matrix
products of their directions, rounded to 8-bit integers.  The rounding error of
each vector is measured, which bounds how far the product of two rounded vectors
can lie from their cosine.  Most pairs are decided by this; only those that may
lie on either side of the threshold are computed anew from the original vectors
in double precision.

* Equal vectors are one entry with a count, so thousands of copies cost nothing.
* Vectors are tiled by the nearest of some centres.  If x and y are at most an angle
  t apart and y is nearest to centre c, then c is at most 2t further from x than
  the centre nearest to x.  Tiles without a vector within that reach are not compared.
* A task compares two tiles and passes on, for each vector, how many others it is
  linked to and a label of its group, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.neighbours import usable
from marquee.llm.staging import staged
from marquee.operators.graph import connected_components
from marquee.operators.joins import join_counted
from marquee.session import work_root

LEAST_COSINE = 0.95
TILE_VECTORS = 8192
MOST_CENTRES = 1024
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 15
ROUNDING = 1e-9  # more than double precision loses in any step here


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow of very long or short ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Rounded:
    """Directions as integers up to ``levels``, with each row's scale and error bound.

    The integers are small enough for 32-bit floats to hold every dot product of
    two rows exactly, so that fast matrix products can be used.
    """

    def __init__(self, units: np.ndarray):
        levels = min(127, math.isqrt((1 << 24) // units.shape[1]))
        self.scale = np.abs(units).max(axis=1) / levels
        self.steps = np.rint(units / self.scale[:, None]).astype(np.int8)
        rest = units - self.steps * self.scale[:, None]
        self.error = np.sqrt((rest * rest).sum(axis=1)) + ROUNDING


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float, same: bool):
    """Yield index arrays (i, j) of all rows of two tiles with a cosine of ``least`` or more.

    For a tile with itself (``same``) each pair comes once, with i < j.
    """
    one, other = Rounded(left), Rounded(right)
    columns = other.steps.astype(np.float32).T
    worst, widest = other.error.max(), other.scale.max()
    for top in range(0, len(left), ROWS_AT_ONCE):
        part = slice(top, top + ROWS_AT_ONCE)
        product = one.steps[part].astype(np.float32) @ columns
        # what the product must reach, whichever column it is
        slack = one.error[part] + worst + 3 * one.error[part] * worst
        lowest = np.maximum(least - slack, 0) / (one.scale[part] * widest)
        i, j = np.nonzero(product >= np.floor(lowest).astype(np.float32)[:, None])
        cosine = product[i, j] * (one.scale[part][i] * other.scale[j])
        i += top
        slack = one.error[i] + other.error[j] + 3 * one.error[i] * other.error[j]
        keep = cosine + slack >= least
        if same:
            keep &= i < j
        i, j, sure = i[keep], j[keep], (cosine - slack >= least)[keep]
        open_pairs = np.flatnonzero(~sure)
        for start in range(0, len(open_pairs), PAIRS_AT_ONCE):
            some = open_pairs[start:start + PAIRS_AT_ONCE]
            sure[some] = (left[i[some]] * right[j[some]]).sum(axis=1) >= least
        yield i[sure], j[sure]


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels in which the groups of each pair (i, j) have become one."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return labels
        onto = np.arange(len(labels))
        np.minimum.at(onto, np.maximum(a, b), np.minimum(a, b))
        labels = onto[labels]


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


PACKED = ("dims int, cell int, part int, reach array<int>, entries binary, copies binary, "
          "vectors binary")


def _pack(key: tuple, rows: pa.Table) -> pa.Table:
    """One row that holds all vectors of a tile, and the cells within their reach."""
    reach = np.unique(_values(rows["reach"]))
    return pa.table({**{name: pa.array([k.as_py()], pa.int32()) for name, k in zip(("dims", "cell", "part"), key)},
                     "reach": pa.array([reach], pa.list_(pa.int32())),
                     "entries": [rows["entry"].to_numpy().tobytes()],
                     "copies": [rows["copies"].to_numpy().tobytes()],
                     "vectors": [_values(rows["vector"]).tobytes()]})


def _compare(least: float):
    """Links within the tile, or between the two tiles, of a group."""
    def links(tiles: pa.Table) -> pa.Table:
        tiles = tiles.select(["dims", "entries", "copies", "vectors"]).to_pylist()
        entries = [np.frombuffer(t["entries"], np.int64) for t in tiles]
        copies = np.concatenate([np.frombuffer(t["copies"], np.int64) for t in tiles])
        units = []
        for tile, own in zip(tiles, entries):
            width = len(tile["vectors"]) // (len(own) * tile["dims"])
            values = np.frombuffer(tile["vectors"], f"f{width}").astype(np.float64)
            units.append(directions(values.reshape(len(own), -1)))
        every = np.concatenate(entries)
        labels, partners = np.arange(len(every)), np.zeros(len(every), np.int64)
        for i, j in linked_pairs(units[0], units[-1], least, same=len(tiles) == 1):
            j = j + len(every) - len(entries[-1])
            np.add.at(partners, i, copies[j])
            np.add.at(partners, j, copies[i])
            labels = merge_labels(labels, i, j)
        found = np.flatnonzero(partners)
        return pa.table({"entry": every[found], "partners": partners[found], "hub": every[labels[found]]})
    return links


def _cells(centres: np.ndarray, angle: float):
    """Column function: the centre nearest to a vector, and all centres within its reach.

    Vectors of another length than the centres share the first cell.
    """
    @F.arrow_udf("struct<cell: int, reach: array<int>>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        cell, reach = np.zeros(len(vectors), np.int32), [np.zeros(1, np.int32)] * len(vectors)
        alike = np.flatnonzero(vectors.value_lengths().to_numpy() == centres.shape[1])
        if len(alike):
            values = vectors.take(pa.array(alike)).flatten().to_numpy(zero_copy_only=False)
            units = directions(values.astype(np.float64).reshape(len(alike), -1))
            away = np.arccos(np.clip(units @ centres.T, -1, 1))
            cell[alike] = away.argmin(axis=1)
            near = away <= away.min(axis=1, keepdims=True) + 2 * angle + 1e-6
            for i, row in zip(alike, near):
                reach[i] = np.flatnonzero(row).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(reach, pa.list_(pa.int32()))],
                                          ["cell", "reach"])
    return of_vectors


def _tile_links(entries: DataFrame, least: float, tile: int) -> DataFrame:
    """(entry, partners, hub) rows: links found in each comparison of tiles."""
    number = entries.count()
    count = min(MOST_CENTRES, max(1, number // (2 * tile)))
    sample = entries.orderBy(F.xxhash64("vector"), "entry").limit(count).select("vector").collect()
    dims = len(sample[0][0]) if sample else 1
    centres = directions(np.array([r[0] for r in sample if len(r[0]) == dims] or [[1.0]], np.float64))
    placed = entries.select("*", F.size("vector").alias("dims"),
                            _cells(centres, math.acos(least))(F.col("vector")).alias("at"))
    placed = staged(placed.select("entry", "copies", "vector", "dims", "at.*"), "vectors-by-cell")
    sizes = placed.groupBy("dims", "cell").agg(F.ceil(F.count("*") / tile).alias("parts"))
    part = F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int")
    tiles = staged(placed.join(sizes, ["dims", "cell"]).withColumn("part", part)
                   .groupBy("dims", "cell", "part").applyInArrow(_pack, PACKED)
                   .withColumn("tile", F.struct("dims", "cell", "part")), "vector-tiles")

    reached = tiles.select(F.col("tile").alias("a"), "dims", F.explode("reach").alias("cell"))
    pairs = (reached.join(tiles.select("dims", "cell", F.col("tile").alias("b")), ["dims", "cell"])
             .where(F.col("a") <= F.col("b")))
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"))
    return (sides.join(tiles.select("tile", "dims", "entries", "copies", "vectors"), "tile")
            .groupBy("a", "b").applyInArrow(_compare(least), "entry bigint, partners bigint, hub bigint"))


def linked_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id",
                   vector_col: str = "embedding", tile: int = TILE_VECTORS) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    ``n_links`` is the number of other rows whose cosine with this row is at least
    ``least`` (above 0), ``component_id`` the smallest id reachable over such links,
    the row's own included.  Vectors that are null, zero or hold null or non-finite
    components are linked with nothing, and vectors of different lengths not with
    each other.  Rows that repeat an id are vectors of their own.
    """
    work_root(vectors.sparkSession)  # names the checkpoint folder the components need
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable(F.col("vector")), F.lit(False)))
    entries = staged(rows.where("usable").groupBy("vector")
                     .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                     .withColumn("entry", F.monotonically_increasing_id()), "distinct-vectors")
    links = staged(_tile_links(entries, least, tile), "vector-links")
    partners = links.groupBy("entry").agg(F.sum("partners").alias("partners"))
    groups = connected_components(links, "entry", "hub").withColumnRenamed("id", "entry")
    linked = entries.select("entry", "first").join(groups, "entry")
    least_id = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = linked.join(least_id, "component").join(partners, "entry").select(
        "entry", "partners", "component_id")
    single = F.col("partners").isNull()
    classes = staged(entries.join(linked, "entry", "left").select(
        "vector", "copies", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        F.when(single, F.col("first")).otherwise(F.col("component_id")).alias("component_id")),
        "vector-classes")
    found = join_counted(rows.where("usable"), classes, "vector", "copies").select(
        F.col("id").alias(id_col), "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select(
        F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone)
