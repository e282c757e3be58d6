"""Audits of the loaded page history: lateness, freshness and pagination.

These read page-level columns only (no record fields), so their scans skip
the nested ``results`` column except for its sizes where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import utc_date


def late_loaded_pages(pages: DataFrame) -> DataFrame:
    """Page loads whose UTC load day is later than their run day."""
    load_day = utc_date("loaded_at")
    late = pages.where(load_day > F.col("run_date"))
    return (late.groupBy("snapshot_id", "page", "loaded_at")
            .agg(F.max("dataset").alias("dataset"), F.max("feed").alias("feed"),
                 F.max("run_date").alias("run_date"))
            .select("snapshot_id", "page", "loaded_at", "dataset", "feed", "run_date",
                    F.datediff(utc_date("loaded_at"), F.col("run_date")).alias("days_late")))


def dataset_freshness(pages: DataFrame) -> DataFrame:
    """Per dataset and feed: latest run and load, run days, snapshots, reruns.

    A rerun is a (run_date, region) holding two or more snapshots; a NULL
    region is a value of its own.
    """
    fetches = (pages.groupBy("dataset", "feed", "run_date", "region", "snapshot_id")
               .agg(F.max("loaded_at").alias("loaded_at")))
    per_run = (fetches.groupBy("dataset", "feed", "run_date", "region")
               .agg(F.count(F.lit(1)).alias("fetches"), F.max("loaded_at").alias("loaded_at")))
    runs = (per_run.groupBy("dataset", "feed")
            .agg(F.max("run_date").alias("last_run_date"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.count_distinct("run_date").alias("run_dates"),
                 F.count_if(F.col("fetches") >= 2).alias("reruns")))
    snapshots = (fetches.groupBy("dataset", "feed")
                 .agg(F.count_distinct("snapshot_id").alias("snapshots")))
    return (runs.join(snapshots, ["dataset", "feed"])
            .select("dataset", "feed", "last_run_date", "last_loaded_at", "run_dates",
                    "snapshots", "reruns"))


def pagination_gaps(pages: DataFrame) -> DataFrame:
    """Missing, extra, repeated and inconsistent pages of every snapshot.

    One aggregation per (snapshot, page) and one per snapshot; the expected
    page range 1..T is compared with the set of present pages as arrays, whose
    size is bounded by the snapshot's own page count.
    """
    per_page = (pages.groupBy("snapshot_id", "page")
                .agg(F.max("feed").alias("feed"), F.count(F.lit(1)).alias("rows"),
                     F.collect_set("total_pages").alias("totals")))
    per_snapshot = per_page.groupBy("snapshot_id").agg(
        F.max("feed").alias("feed"),
        F.max(F.when(F.col("page") == 1, F.element_at("totals", 1))).alias("total_pages"),
        F.count(F.lit(1)).alias("pages_present"),
        F.array_sort(F.collect_list("page")).alias("present"),
        F.array_sort(F.collect_list(F.when(F.col("rows") > 1, F.col("page")))).alias("repeated_pages"),
        F.collect_list(F.struct("page", "totals")).alias("page_totals"))
    t = F.col("total_pages")
    expected = F.sequence(F.lit(1).cast("bigint"), F.greatest(t, F.lit(1).cast("bigint")))
    stale = F.array_sort(F.transform(
        F.filter("page_totals", lambda p: F.exists(p["totals"], lambda x: ~x.eqNullSafe(t))),
        lambda p: p["page"]))
    return per_snapshot.select(
        "snapshot_id", "feed", "total_pages", "pages_present",
        F.when(t.isNotNull(), F.array_except(expected, F.col("present"))).alias("missing_pages"),
        F.when(t.isNotNull(), F.filter("present", lambda p: p > F.greatest(t, F.lit(1)))).alias("extra_pages"),
        "repeated_pages",
        F.when(t.isNotNull(), stale).alias("stale_pages"))
