"""Unnesting nested listing pages and lookup envelopes.

A loaded listing page holds its records as ``results: ARRAY<STRUCT<...>>``.
Exploding the whole struct makes Spark read every record field from Parquet,
including multi-kilobyte overviews.  ``flatten_records`` therefore extracts the
requested fields as parallel arrays (``results.id``, ``results.popularity``...),
zips them and explodes the zip: the Parquet scan then reads only those nested
fields, and the explode stays inside whole-stage code generation.  No shuffle
is involved; each page row is unnested in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = (
    "id", "title", "original_title", "original_language", "overview", "popularity",
    "vote_average", "vote_count", "release_date", "genre_ids", "adult", "video",
    "poster_path",
)


def flatten_records(pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS,
                    keep: Iterable[str] = ("snapshot_id", "feed", "page"),
                    array_col: str = "results", pos_col: str = "pos") -> DataFrame:
    """One row per element of ``array_col``: the kept page columns, the 0-based
    position and the requested record fields.

    NULL or empty arrays give no rows; repeated page rows give repeated records.
    """
    keep = list(keep)
    zipped = F.arrays_zip(*[F.col(f"{array_col}.{f}").alias(f) for f in fields])
    exploded = pages.select(*keep, F.posexplode(zipped).alias(pos_col, "_r"))
    return exploded.select(*keep, pos_col, *[F.col(f"_r.{f}").alias(f) for f in fields])


def flatten_tags(records: DataFrame, keep: Iterable[str],
                 array_col: str = "genre_ids", pos_col: str = "genre_pos",
                 value_col: str = "genre_id") -> DataFrame:
    """Second-level unnest: one row per element of ``array_col``.

    An id listed twice gives two rows; NULL or empty lists give none; a NULL
    element gives a row with a NULL value.
    """
    keep = list(keep)
    return records.select(*keep, F.posexplode(array_col).alias(pos_col, value_col))


def flatten_lookup(envelopes: DataFrame, keep: Iterable[str] = ("list_id", "language", "fetched_at"),
                   array_col: str = "genres") -> DataFrame:
    """One row per lookup entry: kept columns, 0-based pos, genre_id and name."""
    keep = list(keep)
    return (envelopes
            .select(*keep, F.posexplode(array_col).alias("pos", "_g"))
            .select(*keep, "pos", F.col("_g.id").alias("genre_id"), F.col("_g.name").alias("name")))


def nest_records(records: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 fields: Sequence[str], array_col: str = "results") -> DataFrame:
    """Inverse of ``flatten_records`` for bounded groups (one page each).

    Records are collected per group in ``order_cols`` order.  Use it only on
    groups whose size is bounded, such as a page of a listing or a top-k cut.
    """
    order = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    packed = F.struct(*order, F.struct(*[F.col(f) for f in fields]).alias("_rec"))
    return (records.groupBy(*group_cols)
            .agg(F.array_sort(F.collect_list(packed)).alias("_sorted"))
            .select(*group_cols, F.transform("_sorted", lambda s: s["_rec"]).alias(array_col)))
