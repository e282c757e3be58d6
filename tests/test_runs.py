"""Jobs over consecutive daily runs, compared with a literal walk through the runs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from brute import accepted, strict_day, table
from compare import spark_rows
from folders import data_folder
from marquee import jobs


def newest_by(replies, key):
    newest = {}
    for reply in sorted(replies, key=lambda r: (r["fetched_at"], r["response_id"])):
        newest[key(reply)] = json.loads(reply["body"])
    return newest


def complete_listing(replies):
    """Cut records of the greatest complete now_playing snapshot, or None."""
    snapshots = defaultdict(dict)
    for (snapshot, page), body in newest_by(replies, lambda r: (r["snapshot_id"], r["page"])).items():
        snapshots[snapshot][page] = body
    for snapshot in sorted(snapshots, reverse=True):
        pages = snapshots[snapshot]
        last = max((pages.get(1) or {}).get("total_pages") or 1, 1)
        if all(p in pages for p in range(1, last + 1)):
            records = [r for p in range(1, last + 1) for r in pages[p]["results"]]
            return sorted(records, key=lambda r: -(r.get("popularity") or 0.0))[:250]
    return None


def report_rows(records, genres):
    for r in records:
        yield "avg_votes", r.get("title"), r.get("vote_average")
    months, counts, votes = Counter(), Counter(), defaultdict(list)
    for r in records:
        day = strict_day(r.get("release_date"))
        months[day and day.strftime("%b %Y")] += 1
        for genre in r.get("genre_ids") or []:
            counts[genre] += 1
            for g in genres:
                if g["id"] == genre and r.get("vote_average") is not None:
                    votes[g["name"]].append(Decimal(str(r["vote_average"])))
    for month, n in months.items():
        yield "movie_count_by_release_month", month, n
    for genre, n in counts.items():
        for name in [g["name"] for g in genres if g["id"] == genre] or [None]:
            yield "movie_count_by_genre", name, n
    for name, values in votes.items():
        mean = sum(values) / len(values)
        yield "avg_votes_by_genres", name, mean.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_after_each_run(spark, folder):
    runs = defaultdict(list)
    for r in table(data_folder(folder), "run_replies"):
        if r["dataset"] is not None and r["run_date"] is not None:
            runs[r["dataset"], r["run_date"]].append(r)
    want, best, standing = Counter(), {}, {}
    for dataset, day in sorted(runs):
        good = [r for r in runs[dataset, day] if accepted(r)]
        records, genres = standing.get(dataset, ([], []))
        listing = complete_listing([r for r in good if r["feed"] == "now_playing"])
        records = records if listing is None else listing
        lookup = newest_by([r for r in good if r["feed"] == "genres"], lambda r: "genres")
        genres = lookup["genres"]["genres"] if lookup else genres
        standing[dataset] = records, genres
        for report, label, value in report_rows(records, genres):
            want[dataset, day, report, label, None if value is None else round(float(value), 9)] += 1
        votes = sorted((r["vote_average"] for r in records if r.get("vote_average") is not None),
                       reverse=True)
        best[dataset, day] = [float(v) for v in votes[:5]]
    got = spark_rows(jobs.daily_runs(spark, data_folder(folder)))
    ordered = defaultdict(list)
    for row in got.elements():
        if row[2] == "avg_votes_ordered":
            ordered[row[:2]].append(row[4])
    assert {k: sorted(v, reverse=True) for k, v in ordered.items()} == {k: v for k, v in best.items() if v}
    assert Counter({k: n for k, n in got.items() if k[2] != "avg_votes_ordered"}) == want


def kind(values):
    kinds = {"boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
             else "number" if isinstance(v, float) else "string" if isinstance(v, str)
             else "array" if isinstance(v, list) else "object" for v in values if v is not None}
    if not kinds:
        return "null"
    return kinds.pop() if len(kinds) == 1 else "number" if kinds == {"integer", "number"} else "mixed"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_changes(spark, folder):
    series = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in table(data_folder(folder), "run_replies"):
        if r["feed"] != "genres" and r["run_date"] is not None and accepted(r):
            for record in json.loads(r["body"])["results"]:
                fields = series[r["dataset"], r["feed"]][r["run_date"]]
                for name, value in record.items():
                    fields[name].append(value)
    want = Counter()
    for (dataset, feed), days in series.items():
        for before, day in zip(sorted(days), sorted(days)[1:]):
            old, new = ({f: kind(v) for f, v in days[d].items()} for d in (before, day))
            for name in old.keys() | new.keys():
                if old.get(name) != new.get(name):
                    want[dataset, feed, day, name, old.get(name), new.get(name)] += 1
    assert want and spark_rows(jobs.schema_changes_per_run(spark, data_folder(folder))) == want
