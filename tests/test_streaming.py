"""Streaming jobs fed in pieces, out of order, with a restart in between.

The input table is split into several Parquet files written in shuffled
order; the first half is processed, the query stops, the rest arrives and
the query restarts from its checkpoint.  The final tables must equal the
batch answers over the whole table.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import norm
from folders import data_folder
from marquee import jobs
from marquee.functions.dates import utc_hour
from marquee.sources import replies as reply_source
from marquee.sources import tables
from marquee.streaming import movies as stream_movies
from marquee.streaming import replies as stream_replies


def split_table(folder: str, name: str, dest, parts: int = 6):
    """Write the table as ``parts`` files, in reverse row order; return the paths."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    rows = rows.take(list(reversed(range(rows.num_rows))))
    size = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_rounds(spark, tmp_path, name, runner):
    src = tmp_path / "src"
    staging = tmp_path / "staging"
    src.mkdir()
    staging.mkdir()
    paths = split_table(data_folder("odd"), name, str(staging))
    schema = tables.read_table(spark, data_folder("odd"), name).schema
    for p in paths[:3]:
        os.rename(p, src / os.path.basename(p))
    args = (str(src), schema, str(tmp_path / "out"), str(tmp_path / "ck"))
    runner(spark, *args, files_per_batch=1)
    for p in paths[3:]:
        os.rename(p, src / os.path.basename(p))
    return runner(spark, *args, files_per_batch=2)


def rows(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def test_stream_status_counts(spark, tmp_path):
    got = run_in_two_rounds(spark, tmp_path, "page_responses", stream_replies.status_counts)
    batch = tables.page_responses(spark, data_folder("odd"))
    want = batch.groupBy("feed", "status", utc_hour("fetched_at").alias("fetch_hour")).agg(
        F.count("*").alias("replies"))
    assert rows(got.select("feed", "status", "fetch_hour", "replies")) == rows(want)


def test_stream_quarantine(spark, tmp_path):
    got = run_in_two_rounds(spark, tmp_path, "page_responses", stream_replies.quarantine)
    want = reply_source.quarantine_rows(tables.page_responses(spark, data_folder("odd")))
    assert rows(got) == rows(want)
    assert "request_path" not in got.columns and "body" not in got.columns


def test_stream_accepted_pages(spark, tmp_path):
    got = run_in_two_rounds(spark, tmp_path, "page_responses", stream_replies.accepted_pages)
    batch = reply_source.accepted_list_replies(tables.page_responses(spark, data_folder("odd")))
    want = (batch.groupBy("snapshot_id", "page")
            .agg(F.max_by(F.struct("response_id", F.size(reply_source.body_records(F.col("_v")))
                                   .alias("record_count")), F.struct("fetched_at", "response_id")).alias("w"))
            .select("snapshot_id", "page", "w.*"))
    assert rows(got.select("snapshot_id", "page", "response_id", "record_count")) == rows(want)


def test_stream_movie_current(spark, tmp_path):
    got = run_in_two_rounds(spark, tmp_path, "listing_pages", stream_movies.movie_current)
    assert rows(got) == rows(jobs.movie_current(spark, data_folder("odd")))


@pytest.mark.parametrize("name", ["stream_status_counts", "stream_quarantine", "stream_accepted_pages",
                                  "stream_movie_current"])
def test_stream_jobs_run_on_a_table_file(spark, name):
    assert getattr(jobs, name)(spark, data_folder("sf0.001")).count() > 0
