"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.dates import month_label, strict_date, utc_date, utc_hour
from marquee.functions.json import REPEATED_KEYS, whole_object
from marquee.functions.text import normalise_text, normalised
from marquee.sources.replies import infer_body_schema, redact_path


def test_strict_dates(spark):
    texts = ["2026-10-01", "2026-02-30", "2026-9-7", " 2026-10-03", "2026", "", None, "2024-02-29",
             "2026-10-01 ", "2026/10/01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["m"]) for r in df.select(
        "t", strict_date("t").alias("d"), month_label(strict_date("t")).alias("m")).collect()}
    assert got["2026-10-01"] == (dt.date(2026, 10, 1), "Oct 2026")
    assert got["2024-02-29"] == (dt.date(2024, 2, 29), "Feb 2024")
    for bad in ["2026-02-30", "2026-9-7", " 2026-10-03", "2026", "", None, "2026-10-01 ", "2026/10/01"]:
        assert got[bad] == (None, None), bad


def test_utc_buckets_ignore_session_zone(spark):
    moment = dt.datetime(2026, 12, 5, 23, 30, tzinfo=dt.timezone.utc)
    seconds = int(moment.timestamp())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = spark.createDataFrame([(seconds,)], "x long").select(F.timestamp_seconds("x").alias("ts"))
        row = ts.select(utc_date("ts").alias("d"), F.unix_seconds(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 23:30 UTC is already the next day in Kolkata; the UTC day and hour must not move
    assert row["d"] == dt.date(2026, 12, 5)
    assert row["h"] == seconds - 30 * 60


def test_whole_object(spark):
    # made-up reply bodies for the test, including deliberately corrupted ones
    bodies = {
        '{"results":[1,2]}': True,
        ' {"results":[]} \n': True,
        '{"a":"}{][", "results":["\\"}"]}': True,
        '{"results":[1,2]} xx': False,
        '{"results":[1,2]}}': False,
        '{"results":[1]}{"b":2}': False,
        '[{"results":[]}]': False,
        '{"results":[]': False,
        '{"a":1}] [ {}': False,
        '{"a":1}, {"b":2}': False,
        '{"a":1}, 2] [': False,
        '{"a":1, "a":{"b":1, "b":2}}': True,
        '"text"': False,
        '': False,
        '   ': False,
        '{"t":"' + "word " * 20000 + '"}': True,
    }
    spark.conf.set(REPEATED_KEYS, "true")
    df = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    parsed = df.select("body", whole_object("body").isNotNull().alias("ok"))
    got = {r["body"]: r["ok"] for r in parsed.collect()}
    for body, expected in bodies.items():
        assert got[body] is expected, body[:40]
    assert got[None] is False


def test_body_schema_of_accepted_replies(spark):
    # made-up replies for the test: an error, a repeated key and trailing text
    replies = spark.createDataFrame(
        [("popular", 200, '{"results":[{"id":1}]}'),
         ("popular", 200, '{"page":1,"page":2,"results":[{"id":2,"title":"x"}]}'),
         ("popular", 500, '{"status_message":"down"}'),
         ("popular", 200, '{"results":[],"extra":1} end'),
         ("genres", 200, '{"genres":[]}')], "feed string, status int, body string")
    got = {r["feed"]: (r["bodies"], r["schema"]) for r in infer_body_schema(replies).collect()}
    assert got["popular"] == (
        2, "OBJECT<page: BIGINT, results: ARRAY<OBJECT<id: BIGINT, title: STRING>>>")
    assert got["genres"] == (1, "OBJECT<genres: ARRAY<VOID>>")
    assert got[None][0] == 3


def test_redact_paths(spark):
    # made-up credentials for the test
    cases = {
        "/3/movie/popular?api_key=K1&page=2": "/3/movie/popular?page=2",
        "/3/movie/popular?page=2&api_key=K2": "/3/movie/popular?page=2",
        "/3/movie/popular?language=en&api_key=K3&page=2": "/3/movie/popular?language=en&page=2",
        "/3/genre/movie/list?api_key=K4": "/3/genre/movie/list",
        "/3/movie/popular": "/3/movie/popular",
        "/3/movie/popular?api_key=K5&api_key=K6&page=1": "/3/movie/popular?page=1",
        "/3/x?my_api_key=v&page=1": "/3/x?my_api_key=v&page=1",
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    got = {r["p"]: r["r"] for r in df.select("p", redact_path("p").alias("r")).collect()}
    assert got == cases
    for path, out in got.items():
        for secret in ("K1", "K2", "K3", "K4", "K5", "K6"):
            assert secret not in out


def test_title_normalisation(spark):
    # made-up titles for the test
    texts = ["Café  Noir ", "CAFÉ NOIR", "Straße", "strasse", None, "  ", "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["n"] for r in df.select(normalised("t").alias("n")).collect()]
    assert got == [normalise_text(t) for t in texts]
    assert got[0] == got[1] == "café noir"
    assert got[2] == got[3] == "strasse"
    assert got[4] is None and got[5] == "" and got[6] == "a b"


def test_reply_screening_reasons(spark):
    from marquee.sources.replies import classify
    # made-up replies for the test, including deliberately corrupted bodies
    rows = [
        (1, "now_playing", 200, '{"page":1,"results":[{"id":1}]}', None),
        (2, "now_playing", 200, '{"a":1,"a":2,"results":[{"id":1}]}', None),
        (3, "now_playing", 200, '{"results":[1,2,]}', "bad_json"),
        (4, "now_playing", 200, "{'results':[1]}", "bad_json"),
        (5, "now_playing", 200, '{"results":[1]} trailing', "bad_json"),
        (6, "now_playing", 200, '{"page":2,"total_pages":2}', "no_array"),
        (7, "now_playing", 200, '{"results":null}', "no_array"),
        (8, "now_playing", 200, "  \n", "no_body"),
        (9, "now_playing", 503, '{"status_message":"offline"}', "status"),
        (10, "genres", 200, '{"genres":[]}', None),
        (11, "genres", 200, '{"results":[]}', "no_array"),
        (12, "now_playing", 200, None, "no_body"),
        (13, "now_playing", 200, '{"results":[1]', "bad_json"),
        (14, "now_playing", 200, '[{"results":[]}]', "bad_json"),
    ]
    df = spark.createDataFrame([(r[0], 1, 1, r[1], r[2], r[3]) for r in rows],
                               "response_id long, snapshot_id long, page long, feed string, status int, body string")
    got = {r["response_id"]: (r["reason"], r["accepted"]) for r in classify(df).collect()}
    assert got == {r[0]: (r[4], r[4] is None) for r in rows}
