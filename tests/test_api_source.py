"""The listings API source, read through file URLs (no server needed)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.plans.daily import DailyJob
from marquee.sources.api import compose, fetch_run, read_feeds
from marquee.sources.replies import classify


def write_feed(root, feed, pages, total):
    folder = root / feed
    folder.mkdir()
    for page in range(1, pages + 1):
        # made-up listing pages for the test
        body = {"page": page, "total_pages": total,
                "results": [{"id": page * 10 + i, "title": f"T{page}-{i}", "popularity": float(i)}
                            for i in range(3)]}
        (folder / f"{page}.json").write_text(json.dumps(body))


def test_paginated_and_single_feeds(spark, tmp_path):
    write_feed(tmp_path, "now_playing", 11, 11)
    write_feed(tmp_path, "popular", 1, 1)
    (tmp_path / "genres").mkdir()
    (tmp_path / "genres" / ".json").write_text('{"genres":[{"id":1,"name":"Action"}]}')
    df = read_feeds(spark, f"file://{tmp_path}/{{feed}}/{{page}}.json", "now_playing,popular,genres",
                    pages_per_task=4)
    rows = df.collect()
    pages = sorted(r["page"] for r in rows if r["feed"] == "now_playing")
    assert pages == list(range(1, 12))
    assert [r["page"] for r in rows if r["feed"] == "genres"] == [None]
    assert all(r["status"] == 200 for r in rows)
    assert df.rdd.getNumPartitions() == 1 + 3 + 1 + 1
    screened = classify(df.withColumn("response_id", F.monotonically_increasing_id())
                      .withColumn("snapshot_id", F.lit(1)))
    assert screened.where("accepted").count() == len(rows)


def test_fetched_run_reaches_the_reports(spark, tmp_path):
    write_feed(tmp_path, "now_playing", 2, 2)
    (tmp_path / "genres").mkdir()
    (tmp_path / "genres" / ".json").write_text('{"genres":[{"id":1,"name":"Action"}]}')
    replies = fetch_run(spark, f"file://{tmp_path}/{{feed}}/{{page}}.json", "made-up",
                        dt.date(2026, 12, 1), feeds="now_playing,genres")
    rows = DailyJob(spark, replies, str(tmp_path / "job"), "first").run().collect()
    assert {r["report"]: r["row_count"] for r in rows} == {
        "avg_votes": 6, "avg_votes_ordered": 5, "avg_votes_by_genres": 0,
        "movie_count_by_release_month": 1, "movie_count_by_genre": 0}


def test_missing_page_is_an_error_without_the_key(spark, tmp_path):
    write_feed(tmp_path, "now_playing", 2, 3)
    df = read_feeds(spark, f"file://{tmp_path}/{{feed}}/{{page}}.json", "now_playing",
                    api_key="made-up-key")
    try:
        df.collect()
        raised = None
    except Exception as error:
        raised = str(error)
    assert raised is not None and "page 3" in raised and "made-up-key" not in raised


def test_key_is_sent_but_never_shown():
    url, shown = compose("https://api.example.org/3/movie/{feed}?page={page}", "popular", 2,
                         "made-up-key")
    assert "api_key=made-up-key" in url
    assert shown == "/3/movie/popular?page=2"
    assert "made-up-key" not in shown
