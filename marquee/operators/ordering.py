"""Ranks in (page, position) order without sorting a whole snapshot in one task.

Records of a listing are ordered by page, then position on the page.  The
1-based place of a record is the number of records on earlier pages plus its
position: the earlier-page counts come from a running sum over one row per
page, so the only windows are over a snapshot's pages and within one page.
A snapshot holding a large share of all records is therefore ranked by many
tasks, never by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_offsets(page_counts: DataFrame, group: str = "snapshot_id") -> DataFrame:
    """(group, page, offset): records on the group's earlier pages."""
    w = Window.partitionBy(group).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return page_counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))


def rank_in_listing_order(records: DataFrame, group: str = "snapshot_id",
                          rank_col: str = "rank") -> DataFrame:
    """Add the 1-based place of every record in (page, pos) order per group.

    Each (group, page, pos) must hold one record, as a complete snapshot does.
    """
    counts = records.groupBy(group, "page").agg(F.count(F.lit(1)).alias("n"))
    offsets = page_offsets(counts, group).select(group, "page", "offset")
    return (records.join(offsets, [group, "page"])
            .withColumn(rank_col, (F.col("offset") + F.col("pos") + 1).cast("int"))
            .drop("offset"))


def rank_by_first_occurrence(records: DataFrame, key: str = "id", group: str = "snapshot_id",
                             rank_col: str = "rank") -> DataFrame:
    """(group, key, rank): distinct keys of each group numbered by the (page,
    pos) of their first occurrence."""
    first = (records.groupBy(group, key)
             .agg(F.min(F.struct("page", "pos")).alias("first_at"))
             .select(group, key, F.col("first_at.page").alias("page"),
                     F.col("first_at.pos").alias("pos")))
    counts = first.groupBy(group, "page").agg(F.count(F.lit(1)).alias("n"))
    offsets = page_offsets(counts, group).select(group, "page", "offset")
    within = Window.partitionBy(group, "page").orderBy("pos")
    return (first.join(offsets, [group, "page"])
            .withColumn(rank_col, (F.col("offset") + F.row_number().over(within)).cast("int"))
            .select(group, key, rank_col))
