"""The stored table of current movies after several merges, against the reference SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from folders import data_folder
from marquee import jobs
from marquee.plans.current_movies import TABLE, CurrentMovies
from marquee.plans.sink import TableStore
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_order_of_pages_gives_the_same_table(spark, scratch_dir, folder):
    pages = tables.listing_pages(spark, data_folder(folder))
    part = F.pmod(F.xxhash64("snapshot_id", "page"), F.lit(3))
    for i in (2, 0, 1):  # the pages of one snapshot arrive in different merges
        assert CurrentMovies(spark, scratch_dir).merge(pages.where(part == i)) > 0
    current = CurrentMovies(spark, scratch_dir)
    assert spark_rows(current.rows()) == spark_rows(jobs.movie_current(spark, data_folder(folder)))
    files = Counter(map(str, Path(scratch_dir, "tables").rglob("*.parquet")))
    assert current.merge(pages.where(part == 0)) == current.merge(pages.limit(0)) == 0
    assert Counter(map(str, Path(scratch_dir, "tables").rglob("*.parquet"))) == files


def test_a_stopped_merge_is_run_again(spark, scratch_dir, monkeypatch):
    pages = tables.listing_pages(spark, data_folder("sf0.001"))
    current = CurrentMovies(spark, scratch_dir)

    def stop(rows):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(current, "_publish", stop)
        with pytest.raises(RuntimeError):
            current.merge(pages)
    current.merge(pages)
    assert spark_rows(current.rows()) == spark_rows(jobs.movie_current(spark, data_folder("sf0.001")))


def test_the_stored_table_is_not_shuffled(spark, scratch_dir):
    current = CurrentMovies(spark, scratch_dir)
    current.merge(tables.listing_pages(spark, data_folder("sf0.001")))
    # a catalog without the table, like that of a later session, finds it with its buckets
    later = TableStore(spark, scratch_dir, "movies_found_again").read(TABLE)
    assert later.count() == current.rows().count() > 0
    keys = spark.range(5).select(F.col("id").cast("string").alias("movie"))
    joined = keys.hint("merge").join(later, "movie")
    text = joined._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in text
