"""Reports of past listings after late replies, against all reports made anew."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from compare import spark_rows
from folders import data_folder
from marquee.plans import reports
from marquee.plans.backfill import ListingReports
from marquee.sources import tables


def files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_pages_are_read_once_for_all_reports(spark, scratch_dir):
    path = data_folder("sf0.001")
    lookup = tables.genre_lists(spark, path)
    history = ListingReports(spark, scratch_dir)
    history.create(tables.listing_pages(spark, path), lookup)
    days = spark.createDataFrame(history.pages().select("snapshot_id", "listing_day").distinct().collect())
    found = history._reports_of(history.pages(), days, lookup)
    assert spark_rows(found.drop("listing_day")) == spark_rows(history.rows().drop("listing_day")) != Counter()
    assert not [file for file in found.inputFiles() if scratch_dir in file]  # what is left to read is the stored cut
