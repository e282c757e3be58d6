"""Lasting datasets: several runs caught up with together, and what stands after each.

All replies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from marquee.plans.datasets import LastingDatasets

SCHEMA = ("response_id long, dataset string, snapshot_id long, run_date date, feed string, region string, "
          "language string, page long, status int, fetched_at timestamp, request_path string, body string")


def reply(day, feed, body, status=200):
    page = None if feed == "genres" else 1
    number = 10 * day + (feed == "genres")
    return (number, "Shop", number, dt.date(2026, 1, day), feed, "US", "en", page, status,
            dt.datetime(2026, 1, day, 6), f"/{feed}", json.dumps(body))


def listing(day, *titles, **options):
    records = [{"id": n, "title": title, "popularity": 1.5, "vote_average": 7.5, "release_date": "2025-12-01",
                "genre_ids": [1]} for n, title in enumerate(titles)]
    return reply(day, "now_playing", {"page": 1, "total_pages": 1, "results": records}, **options)


def lookup(day, name):
    return reply(day, "genres", {"genres": [{"id": 1, "name": name}]})


def test_jobs_do_not_grow_with_the_runs(spark, tmp_path):
    def jobs(days: int) -> int:
        last = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
        replies = [r for day in range(1, days + 1) for r in (listing(day, f"Film {day}"), lookup(day, "Drama"))]
        before = last()
        LastingDatasets(spark, str(tmp_path / str(days))).run(spark.createDataFrame(replies, SCHEMA))
        return last() - before

    assert jobs(9) < jobs(2) + 20


def test_each_run_finds_what_stands(spark, tmp_path):
    datasets = LastingDatasets(spark, str(tmp_path))

    def labels(report):
        rows = datasets.report_history().where(f"report = '{report}'").collect()
        return sorted((r["run_date"].day, r["label"]) for r in rows)

    datasets.run(spark.createDataFrame([listing(1, "One"), lookup(1, "Drama")], SCHEMA))
    datasets.run(spark.createDataFrame(
        [listing(2, "Two", status=500), listing(3, "Three", "Drei"), lookup(4, "Comedy")], SCHEMA))
    for _ in range(2):
        assert labels("avg_votes") == [(1, "One"), (2, "One"), (3, "Drei"), (3, "Three"), (4, "Drei"), (4, "Three")]
        assert labels("avg_votes_by_genres") == [(1, "Drama"), (2, "Drama"), (3, "Drama"), (4, "Comedy")]
        tables = datasets.tables("Shop")
        assert {r["title"] for r in tables.read("avg_votes").collect()} == {"Three", "Drei"}
        assert tables.read("genres_table").first()["genres"][0]["name"] == "Comedy"
        assert tables.read("now_playing_table").first()["snapshot_id"] == 30
        datasets.run(spark.createDataFrame([lookup(4, "Comedy")], SCHEMA))  # the last run again changes nothing
    assert len(list((tmp_path / "loads").glob("*/table_name=*genres_table/turn=*"))) == 4

    datasets.run(spark.createDataFrame([listing(5)], SCHEMA))  # a listing without records replaces the earlier one
    assert datasets.tables("Shop").read("avg_votes").count() == 0
    assert {day for day, _ in labels("avg_votes")} == {1, 2, 3, 4}
