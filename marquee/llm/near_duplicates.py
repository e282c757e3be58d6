"""SimHash near-duplicates: fingerprints linked by pivot distance tables.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
are linked when at most ``max_bits`` bits differ, and linked texts form
classes.  Links are found without comparing all pairs:

* The 64 bits are cut into ``max_bits + 2`` parts, and the Hamming distances of
  every part to a set of reference fingerprints (pivots) are tabulated.  If at
  most ``max_bits`` bits differ, at least two parts are equal, so their rows of
  the table are equal too: the table rows of each pair of parts are the keys
  that bring candidates together.
* Candidates whose tables differ by more than ``max_bits`` in any coordinate
  are discarded; the rest are verified on the fingerprints themselves.
* A key held by many fingerprints (thousands of edited copies of one page) is
  not paired up.  Its fingerprints are linked through common midpoints: two
  fingerprints differ by at most 2r bits exactly when some 64-bit word lies
  within r bits of both.  That costs a fixed number of rows per fingerprint, and
  the pairs found pass the same tables and the same verification.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.operators.graph import connected_components
from marquee.operators.joins import join_counted
from marquee.session import work_root

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_SEED = 42
PIVOTS_PER_PART = 12
PAIRED_KEY_LIMIT = 16  # keys with more fingerprints are linked through midpoints
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; zero for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text shorter than one shingle is a single shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, HASHES_AT_ONCE):
        stop = min(start + HASHES_AT_ONCE, shingles)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(start, stop)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer (null text: zero)."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts),
                             np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of_texts(text)


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _part_masks(parts: int) -> list[int]:
    bounds = [64 * i // parts for i in range(parts + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]


def pivot_distances(value: Column, parts: int) -> Column:
    """Array of distances between each part of a fingerprint and that part's pivots."""
    rng = random.Random(parts)
    return F.array(*(
        F.bit_count(value.bitwiseAND(F.lit(_signed(mask)))
                    .bitwiseXOR(F.lit(_signed(rng.getrandbits(64) & mask)))).cast("tinyint")
        for mask in _part_masks(parts) for _ in range(PIVOTS_PER_PART)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) pairs that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per distinct ``fingerprint``.  Every returned pair
    is within the distance.  Close fingerprints are joined directly or, on
    crowded keys, through a shared neighbour, so the connected components are
    those of the complete set of links.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    parts = max_bits + 2
    width = PIVOTS_PER_PART
    coordinates = prints.select("fingerprint",
                                pivot_distances(F.col("fingerprint"), parts).alias("distances"))
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.slice("distances", a * width + 1, width),
                   F.slice("distances", b * width + 1, width))
        for i, (a, b) in enumerate(combinations(range(parts), 2))))
    keyed = staged(coordinates.select("fingerprint", "distances", F.explode(keys).alias("key")),
                   "fingerprint-keys")
    crowds = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(keyed.join(crowds, "key"), "shared-fingerprint-keys")

    bucket = (shared.where(F.col("n") <= PAIRED_KEY_LIMIT).groupBy("key")
              .agg(F.collect_list(F.struct("fingerprint", "distances")).alias("members")))

    def near(a: Column, b: Column, a_distances: Column, b_distances: Column) -> Column:
        apart = F.zip_with(a_distances, b_distances, lambda p, q: F.abs(p - q))
        return ((a < b) & (F.array_max(apart) <= max_bits)
                & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))

    pairs = F.flatten(F.transform("members", lambda x: F.transform(
        F.filter("members", lambda y: near(x["fingerprint"], y["fingerprint"],
                                           x["distances"], y["distances"])),
        lambda y: F.struct(x["fingerprint"].alias("a"), y["fingerprint"].alias("b")))))
    paired = bucket.select(F.inline(pairs))

    flips = [0]
    for _ in range(max_bits // 2):
        flips = sorted({f ^ (1 << bit) for f in flips for bit in range(64)} | set(flips))
    around = F.transform(F.array(*(F.lit(_signed(f)) for f in flips)),
                         lambda f: F.col("fingerprint").bitwiseXOR(f))
    points = (shared.where(F.col("n") > PAIRED_KEY_LIMIT).select("fingerprint").distinct()
              .select("fingerprint", F.explode(around).alias("point")))
    hubs = (points.groupBy("point")
            .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
            .where("a < last").select("point", "a"))
    a, b = F.col("a"), F.col("b")
    crowded = (points.join(hubs, "point").select("a", F.col("fingerprint").alias("b"))
               .where(near(a, b, pivot_distances(a, parts), pivot_distances(b, parts))))
    return paired.unionByName(crowded).distinct()


def fingerprint_classes(firsts: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, class, component_id) from one (fingerprint, smallest id) row each.

    ``class`` is the least fingerprint of the class, so it is never null.  Further
    columns of ``firsts`` are kept.
    """
    work_root(firsts.sparkSession)  # names the checkpoint folder the components need
    links = fingerprint_links(firsts.select("fingerprint"), max_bits)
    members = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("key"))
    component = connected_components(members).select(
        F.col("id").alias("fingerprint"), F.col("component").alias("class"))
    linked = firsts.join(component, "fingerprint")
    least = linked.groupBy("class").agg(F.min("first").alias("component_id"))
    linked = linked.join(least, "class").select("fingerprint", "class", "component_id")
    further = [c for c in firsts.columns if c not in ("fingerprint", "first")]
    return firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", *further, F.coalesce("class", "fingerprint").alias("class"),
        F.when(F.col("class").isNull(), F.col("first")).otherwise(F.col("component_id"))
        .alias("component_id"))


def _with_classes(marked: DataFrame, max_bits: int) -> DataFrame:
    """``marked`` with class and component_id; copies of one text stay spread over tasks."""
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = fingerprint_classes(staged(firsts, "distinct-fingerprints"), max_bits)
    return join_counted(marked, staged(classes, "fingerprint-classes"), "fingerprint", "copies")


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Rows that repeat an id keep their own fingerprints; a class
    whose ids are all null has a null ``component_id``.
    """
    marked = staged(docs.select(F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                    "fingerprints")
    return (_with_classes(marked, max_bits)
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every near-duplicate class: that with the smallest id.

    Of rows that repeat this id, one stays.  A class without any id also keeps
    one row.  All columns, whatever their names, are returned as they were.
    """
    marked = staged(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
                                F.monotonically_increasing_id().alias("row")), "fingerprinted")
    best = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")
    kept = (_with_classes(marked.select("id", "fingerprint", "row"), max_bits)
            .groupBy("class").agg(best).select("row"))
    return marked.join(kept, "row", "left_semi").select("doc.*")
