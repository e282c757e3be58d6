"""A hand-worked listing: three pages of one now_playing snapshot and a lookup.

Every value is made up for the test.  With a cut of k = 7 the kept records
are ids 1, 2, 2, 4, 5, 8, 7: Foxtrot beats Golf on a popularity tie because
it arrived first, and Charlie has no popularity, so it ranks as 0.0.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from marquee.plans import reports

PAGE_SCHEMA = ("snapshot_id bigint, feed string, page bigint, total_pages bigint, "
               "results array<struct<id: bigint, title: string, popularity: double, "
               "vote_average: double, release_date: string, genre_ids: array<bigint>>>")


def record(i, title, pop, vote, date, genres):
    return (i, title, pop, vote, date, genres)


PAGES = [
    (9, "now_playing", 1, 3, [record(1, "Alpha", 90.0, 8.0, "2023-09-30", [1, 2]),
                              record(2, "Bravo", 80.0, 6.25, "2023-10-01", [1]),
                              record(3, "Charlie", None, 9.9, "2023-10-15", [3])]),
    (9, "now_playing", 2, 3, [record(4, "Delta", 70.0, 7.0, "2022-10-05", [2, 2, 99]),
                              record(5, "Écho", 60.0, None, None, [3]),
                              record(7, "Foxtrot", 10.0, 5.0, "2023-10-31", [5])]),
    (9, "now_playing", 3, 3, [record(2, "Bravo", 80.0, 6.25, "2023-10-01", [1]),
                              record(6, "Golf", 10.0, 9.5, "2023-11-01", [1]),
                              record(8, "Hotel", 50.0, 0.0, "2023-12-31", [])]),
]
LOOKUP = [(1, "en-US", dt.datetime(2023, 1, 1), [(1, "Action"), (2, "Drama"), (3, "Comedy"),
                                                  (4, "Western"), (5, "Drama")])]


def rows(df, drop_first=True):
    return Counter(tuple(r)[1:] if drop_first else tuple(r) for r in df.collect())


def test_cut_rejects_negative_k(spark):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    with pytest.raises(ValueError):
        reports.now_playing_cut(pages, k=-1)
    assert reports.now_playing_cut(pages, k=0).count() == 0
    assert reports.now_playing_cut(pages, k=100).count() == 9
