"""Physical plans: pruned scans, map-side top-k, no cartesian products and
no Python in the report paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folders import data_folder
from marquee import jobs
from marquee.plans import reports
from marquee.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_plan(spark, name: str) -> str:
    """The plan that computes a report, before its result is written."""
    folder = data_folder("sf0.001")
    cut = reports.now_playing_cut(tables.listing_pages(spark, folder))
    return plan(reports.curated_reports(cut, tables.genre_lists(spark, folder))[name])


@pytest.mark.parametrize("name", ["avg_votes", "avg_votes_ordered", "avg_votes_by_genres",
                                  "movie_count_by_release_month", "movie_count_by_genre"])
def test_report_plans(spark, name):
    text = report_plan(spark, name)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "WindowGroupLimit" in text
    assert "overview" not in text and "poster_path" not in text
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,now_playing)]" in text


def test_lookup_is_broadcast(spark):
    text = report_plan(spark, "avg_votes_by_genres")
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("name", ["genre_vote_means", "release_month_counts", "vote_histogram",
                                  "movie_current", "topk_popular", "daily_rank_changes"])
def test_history_scans_read_only_needed_fields(spark, name):
    text = plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert "overview" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _errors(df):
    mean = df.where("split = 'train'").agg(F.avg("vote_average")).first()[0]
    held = df.where("split = 'held_out'")
    err = held.agg(F.avg((F.col("vote_average") - F.col("predicted")) ** 2)).first()[0]
    base = held.agg(F.avg((F.col("vote_average") - F.lit(mean)) ** 2)).first()[0]
    return held.count(), err, base


def test_model_learns_a_planted_signal(spark):
    import datetime as dt
    import random

    from marquee.plans.model import predict_vote_average
    rng = random.Random(3)
    records = []
    for i in range(600):
        genres = rng.sample([101, 102, 103, 104], rng.randint(1, 2))
        lang = rng.choice(["en", "ja", "fr"])
        # made-up movies whose vote depends on genre 101 and language 'ja'
        vote = 5.0 + 2.0 * (101 in genres) - 1.5 * (lang == "ja") + rng.gauss(0, 0.3)
        records.append((i, genres, lang, float(rng.randint(1, 500)), round(vote, 3), 100, "2026-05-01"))
    pages = [(1, p, dt.date(2026, 10, 1), dt.datetime(2026, 10, 1, 8), records[p * 20:(p + 1) * 20])
             for p in range(30)]
    df = spark.createDataFrame(pages, "snapshot_id long, page long, run_date date, loaded_at timestamp, "
                                      "results array<struct<id: long, genre_ids: array<long>, "
                                      "original_language: string, popularity: double, vote_average: double, "
                                      "vote_count: long, release_date: string>>")
    n, err, base = _errors(predict_vote_average(df))
    assert n > 60
    assert err < 0.25 * base


def test_held_out_error_on_listings_stays_near_the_mean(spark):
    n, err, base = _errors(jobs.predict_vote_average(spark, data_folder("sf0.01")))
    assert n > 0
    assert err < 1.15 * base
