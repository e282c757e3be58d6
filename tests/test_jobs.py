"""Jobs that land files and publish tables."""

from __future__ import annotations

import glob
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import extract_feeds as brute_extract
from brute import table
from compare import norm
from folders import data_folder
from marquee import jobs
from marquee.plans import daily, reports
from marquee.plans.sink import TableStore
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_feeds_matches_brute_force(spark, folder):
    path = data_folder(folder)
    got = Counter(tuple(norm(v) for v in r) for r in jobs.extract_feeds(spark, path).collect())
    want = Counter({tuple(norm(v) for v in k): c for k, c in brute_extract(path).items()})
    assert got == want


def _summary(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def daily_run(spark, tmp_path_factory):
    path = data_folder("sf0.001")
    root = str(tmp_path_factory.mktemp("daily"))
    job = daily.DailyJob(spark, tables.page_responses(spark, path), root, "day")
    return job, _summary(job.run())


def test_daily_refresh_counts(spark, daily_run):
    job, summary = daily_run
    landed = job.assembled().where(F.col("feed") == "now_playing")
    sizes = {r["snapshot_id"]: r["n"] for r in landed.groupBy("snapshot_id").agg(F.count("*").alias("n")).collect()}
    by_report = {(r, s): c for r, s, c in summary}
    assert {s for _, s in by_report} == set(sizes)
    for snap, n in sizes.items():
        assert by_report[("avg_votes", snap)] == n
        assert by_report[("avg_votes_ordered", snap)] == min(5, n)


def test_landed_files_hold_the_cut_and_no_credentials(spark, daily_run):
    job, _ = daily_run
    keys = set()
    for reply in table(data_folder("sf0.001"), "page_responses"):
        keys.update(re.findall(r"api_key=([^&]+)", reply["request_path"]))
    assert keys
    for name in glob.glob(os.path.join(job.root, "**", "*"), recursive=True):
        if os.path.isfile(name) and not name.endswith(".crc"):
            data = open(name, "rb").read()
            assert not any(k.encode() in data for k in keys), name
    listings = job.landed_listings().where(F.col("feed") == "now_playing")
    for row in listings.collect():
        assert len(row["results"]) <= 250


def test_rerun_after_stops_matches_one_run(spark, daily_run, tmp_path):
    _, summary = daily_run
    path = data_folder("sf0.001")
    replies = tables.page_responses(spark, path)
    root = str(tmp_path / "rerun")
    for stage in daily.STAGES:
        for inside in (False, True):
            with pytest.raises(daily.JobStopped):
                daily.DailyJob(spark, replies, root, "day", stop_before=stage, stop_inside=inside).run()
            # a stop before or inside a stage leaves it unrecorded, so the restart redoes it
            assert not daily.DailyJob(spark, replies, root, "day").store.stage_done(stage, "day")
    final = daily.DailyJob(spark, replies, root, "day").run()
    assert _summary(final) == summary
    clean = daily.DailyJob(spark, replies, str(tmp_path / "clean"), "day")
    clean.run()
    rerun = daily.DailyJob(spark, replies, root, "day")
    assert Counter(norm(tuple(r)) for r in rerun.landed_listings().collect()) == \
        Counter(norm(tuple(r)) for r in clean.landed_listings().collect())
    for name in daily.REPORTS:
        assert Counter(norm(tuple(r)) for r in rerun.store.read(name).collect()) == \
            Counter(norm(tuple(r)) for r in clean.store.read(name).collect())


def test_restart_makes_shared_inputs_once(spark, tmp_path):
    replies = tables.page_responses(spark, data_folder("sf0.001"))
    made = []
    for stop in ("assemble", "reports", None):
        job = daily.DailyJob(spark, replies, str(tmp_path), "day", stop_before=stop, stop_inside=True)
        try:
            job.run()
        except daily.JobStopped:
            pass
        made.append({name: sorted(glob.glob(f"{job.work}/{name}/part-*")) for name in ("pages", "report_records")})
    assert made[0]["pages"] == made[1]["pages"] == made[2]["pages"] != []
    assert made[1]["report_records"] == made[2]["report_records"] != []


def test_refresh_curated_publishes_reports(spark, tmp_path):
    path = data_folder("sf0.001")
    from marquee.plans import refresh
    store = TableStore(spark, str(tmp_path))
    out = refresh.refresh_curated(spark, tables.listing_pages(spark, path), tables.genre_lists(spark, path),
                                  store, str(tmp_path))
    counts = {r["report"]: r["row_count"] for r in out.collect()}
    assert counts["avg_votes"] == jobs.avg_votes(spark, path).count()
    for name, n in counts.items():
        assert store.read(name).count() == n
    assert list(counts) == list(reports.curated_reports(
        reports.now_playing_cut(tables.listing_pages(spark, path)), tables.genre_lists(spark, path)))


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(3))
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id"))
                                    .otherwise(F.raise_error(F.lit("made-up failure"))).alias("id"))
    with pytest.raises(Exception):
        store.publish("t", failing)
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1, 2]
    store.publish("t", spark.range(2))
    assert store.read("t").count() == 2


def test_run_sql_to_table(spark):
    out = jobs.run_sql_to_table(spark, data_folder("sf0.001"))
    pages = tables.listing_pages(spark, data_folder("sf0.001"))
    total = pages.select(F.sum(F.coalesce(F.size("results"), F.lit(0)))).first()[0]
    assert out.agg(F.sum("records")).first()[0] == total


def test_runs_sharing_a_root_read_only_their_own_files(spark, tmp_path):
    replies = tables.page_responses(spark, data_folder("sf0.01"))
    snaps = sorted(r[0] for r in replies.where(F.col("feed") == "now_playing")
                   .select("snapshot_id").distinct().collect())
    middle = snaps[len(snaps) // 2]
    root = str(tmp_path / "shared")
    first = daily.DailyJob(spark, replies.where(F.col("snapshot_id") < middle), root, run_id="a")
    first.run()
    second = daily.DailyJob(spark, replies.where(F.col("snapshot_id") >= middle), root, run_id="b")
    second.run()
    own = {r["snapshot_id"] for r in second.snapshots().where("feed = 'now_playing'").collect()}
    loaded = {r["snapshot_id"] for r in second.store.read("now_playing_table").select("snapshot_id")
              .distinct().collect()}
    assert loaded == own
    reported = {r["snapshot_id"] for r in second.store.read("avg_votes").select("snapshot_id")
                .distinct().collect()}
    assert reported <= own
    assert first.landed_listings().count() > 0


def made_up_replies(spark, day: int, snapshots: dict[int, int]):
    """Accepted replies of one run day: each now_playing snapshot with so many records."""
    rows = []
    for snapshot, records in snapshots.items():
        body = {"page": 1, "total_pages": min(records, 1), "total_results": records,
                "results": [{"id": i, "title": f"T{i}", "popularity": 1.0, "vote_average": 5.5,
                             "release_date": "2026-09-01", "genre_ids": [1]} for i in range(records)]}
        rows.append((snapshot, "d", "now_playing", None, "en-US", snapshot, day, 1, 1, 200, "/x", json.dumps(body)))
    schema = ("response_id bigint, dataset string, feed string, region string, language string, "
              "snapshot_id bigint, day int, page bigint, attempt int, status int, request_path string, body string")
    date = F.make_date(F.lit(2026), F.lit(12), "day")
    return spark.createDataFrame(rows, schema).select(
        "*", date.alias("run_date"), date.cast("timestamp").alias("fetched_at")).drop("day")


def test_consecutive_days_and_empty_snapshots(spark, tmp_path):
    """Runs under one root return their own rows; a complete snapshot without records counts."""
    first = daily.DailyJob(spark, made_up_replies(spark, 1, {1: 3, 2: 0}), str(tmp_path), "day-1")
    second = daily.DailyJob(spark, made_up_replies(spark, 2, {3: 7}), str(tmp_path), "day-2")
    rows = _summary(first.run())
    assert {(s, n) for report, s, n in rows if report == "avg_votes"} == {(1, 3), (2, 0)}
    assert len([r for r in rows if r[1] == 2]) == len(daily.REPORTS)
    assert {r["snapshot_id"]: len(r["results"]) for r in first.landed_listings().collect()} == {1: 3, 2: 0}
    assert {(s, n) for report, s, n in _summary(second.run()) if report == "avg_votes"} == {(3, 7)}
    assert _summary(first.run()) == rows
    assert second.store.read("avg_votes").count() == 7


def test_merged_history_has_one_row_per_page(spark):
    merged = jobs.merge_page_history(spark, data_folder("sf0.1"))
    assert merged.count() == merged.select("snapshot_id", "page").distinct().count()


def test_reports_and_quarantine_are_tables(spark):
    path = data_folder("sf0.001")
    rows = jobs.avg_votes(spark, path).count()
    assert spark.table("marquee_curated.avg_votes").count() == rows > 0
    rejected = jobs.validate_responses(spark, path).where("not accepted").count()
    assert spark.table("marquee_curated.reply_quarantine").count() == rejected > 0


def test_merged_history_is_told_without_parsing_replies_again(spark):
    merged = jobs.merge_page_history(spark, data_folder("sf0.001"))
    assert merged.where("source = 'reply'").count() > 0
    assert not [f for f in merged.inputFiles() if "page_responses" in f]
