"""Reports of past listings, kept up to date as late replies fill or replace their pages.

The pages of all now_playing listings and the five reports over each are stored by run
day.  Late replies touch few of these days: only the touched ones are read and written,
and in them only the rows of the affected listings change.  Each stored page remembers
the reply it came from, so replies that were merged before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import reports
from marquee.plans.replies import one_row_per_page, replies_as_pages
from marquee.sources.files import stored

DAY = "listing_day"
PAGE = ("snapshot_id", "page")


class ListingReports:
    """Stored pages and reports of now_playing listings under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _replace_days(self, rows: DataFrame, name: str) -> None:
        """Write whole run days in place of what is stored of them."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(f"{self.root}/{name}"))

    def pages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/pages")

    def rows(self) -> DataFrame:
        """snapshot_id, report, label and value of every stored report row."""
        return self.spark.read.schema(f"snapshot_id bigint, report string, label string, value double, {DAY} date"
                                      ).parquet(f"{self.root}/reports")

    def _reports_of(self, pages: DataFrame, days: DataFrame, genre_lists: DataFrame) -> DataFrame:
        """Report rows of the listings in ``pages``; ``days`` has the run day of each."""
        # all five reports start from the cut, so it is made once; a listing's few records are kept together
        cuts = stored(reports.now_playing_cut(pages).groupBy("snapshot_id")
                      .agg(F.collect_list(F.struct(*reports.CUT_FIELDS)).alias("records")), "listing-cuts")
        cut = cuts.select("snapshot_id", F.inline("records"))
        return reports.report_rows(reports.curated_reports(cut, genre_lists), ["snapshot_id"]).join(days, "snapshot_id")

    def create(self, pages: DataFrame, genre_lists: DataFrame) -> None:
        """Store the listings loaded so far, read from Parquet files; a page that was loaded twice counts once."""
        listed = pages.where(F.col("feed") == reports.NOW_PLAYING)
        days = stored(listed.groupBy("snapshot_id").agg(F.min("run_date").alias(DAY)), "listing-days")
        self._replace_days(one_row_per_page(listed).join(days, "snapshot_id")
                           .withColumn("response_id", F.lit(None).cast("bigint")), "pages")
        self._replace_days(self._reports_of(self.pages(), days, genre_lists), "reports")

    def merge(self, replies: DataFrame, genre_lists: DataFrame) -> DataFrame:
        """Merge the newest accepted reply of each page of a stored listing.

        Returns the new report rows of the listings that this affects.
        """
        pages = self.pages()
        listings = stored(pages.select("snapshot_id", DAY).distinct(), "listing-days")
        # only replies to stored listings are parsed; the request path holds a credential, so it is not stored
        late = stored(replies.drop("request_path").join(listings, "snapshot_id", "left_semi"), "late-replies")
        new = replies_as_pages(late, keep=["response_id"]).withColumn("feed", F.lit(reports.NOW_PLAYING))
        merged = pages.where("response_id is not null").select(*PAGE, F.col("response_id").alias("merged"))
        new = stored(new.join(listings, "snapshot_id")
                     .join(merged, list(PAGE), "left").where(~F.col("response_id").eqNullSafe(F.col("merged")))
                     .select(pages.columns), "late-pages")
        affected = stored(new.select("snapshot_id", DAY).distinct(), "affected-listings")
        days = [r[0] for r in affected.select(DAY).distinct().collect()]  # run days, not listings
        touched = F.col(DAY).isin(days)
        whole = pages.where(touched).join(new.select(*PAGE), list(PAGE), "left_anti").unionByName(new)
        own = affected.select("snapshot_id")
        fresh = stored(self._reports_of(whole.join(own, "snapshot_id", "left_semi"), affected, genre_lists), "new-reports")
        others = self.rows().where(touched).join(own, "snapshot_id", "left_anti")
        if days:
            # reports first: a stop in between leaves the pages as they were, and the merge is done again
            self._replace_days(others.unionByName(fresh), "reports")
            self._replace_days(whole, "pages")
        return fresh.drop(DAY)
