"""Plain-Python versions of some reports, for checking the Spark jobs.

They read the Parquet tables with pyarrow and follow the reports' rules
literally, one record at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def records(folder: str):
    for row in table(folder, "listing_pages"):
        for pos, rec in enumerate(row["results"] or []):
            yield row, pos, rec or {}


def strict_day(text):
    if text is None or not DAY.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def norm(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


def title_conflicts(folder: str) -> dict:
    titles = defaultdict(set)
    for _, _, rec in records(folder):
        if rec.get("title") is not None:
            titles[rec.get("id")].add(rec["title"])
    return {i: (len(t), len({norm(x) for x in t}), sorted(t)) for i, t in titles.items() if len(t) >= 2}


def title_clusters(folder: str) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for _, _, rec in records(folder):
        i, day = rec.get("id"), strict_day(rec.get("release_date"))
        if i is None or day is None:
            continue
        for kind in ("title", "original_title"):
            text = rec.get(kind)
            if text is None or norm(text) == "":
                continue
            key = (kind, day.year, norm(text))
            if key in owners:
                a, b = find(owners[key]), find(i)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[key] = i
                find(i)
    groups = defaultdict(list)
    for i in list(parent):
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


def genre_name_changes(folder: str) -> Counter:
    lists = [r for r in table(folder, "genre_lists") if r["genres"] is not None]
    out = Counter()
    by_lang = defaultdict(list)
    for r in lists:
        by_lang[r["language"]].append(r)
    for lang, rows in by_lang.items():
        rows.sort(key=lambda r: (r["fetched_at"], r["list_id"]))
        for prev, cur in zip(rows, rows[1:]):
            def sets(r):
                s = defaultdict(set)
                for g in r["genres"]:
                    s[g["id"]].add(g["name"])
                return s
            a, b = sets(prev), sets(cur)
            for gid in set(a) | set(b):
                if a.get(gid, set()) != b.get(gid, set()):
                    def ordered(names):
                        return tuple(sorted(n for n in names if n is not None)) + \
                            ((None,) if None in names else ())
                    out[(lang, gid, cur["fetched_at"], ordered(a.get(gid, set())),
                         ordered(b.get(gid, set())))] += 1
    return out


def accepted(reply) -> bool:
    body = reply["body"]
    if reply["status"] != 200 or body is None or body.strip() == "":
        return False
    try:
        value = json.loads(body)
    except ValueError:
        return False
    field = "genres" if reply["feed"] == "genres" else "results"
    return isinstance(value, dict) and isinstance(value.get(field), list)


def extract_feeds(folder: str, k: int = 250) -> Counter:
    replies = [r for r in table(folder, "page_responses") if r["feed"] != "genres" and accepted(r)]
    newest = {}
    for r in replies:
        key = (r["snapshot_id"], r["page"])
        if key not in newest or (r["fetched_at"], r["response_id"]) > \
                (newest[key]["fetched_at"], newest[key]["response_id"]):
            newest[key] = r
    by_snap = defaultdict(dict)
    for (snap, page), r in newest.items():
        by_snap[snap][page] = r
    out = Counter()
    for snap, pages in by_snap.items():
        if 1 not in pages:
            continue
        total = json.loads(pages[1]["body"]).get("total_pages")
        t = max(total if isinstance(total, int) else 1, 1)
        if any(p not in pages for p in range(1, t + 1)):
            continue
        recs = []
        for p in range(1, t + 1):
            for pos, rec in enumerate(json.loads(pages[p]["body"])["results"]):
                recs.append((p, pos, rec if isinstance(rec, dict) else {}))
        first = pages[1]
        if first["feed"] == "now_playing":
            recs.sort(key=lambda x: (-(x[2].get("popularity") or 0.0), x[0], x[1]))
            recs = recs[:k]
        for rank, (_, _, rec) in enumerate(recs, 1):
            def num(v):
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            out[(snap, first["dataset"], first["feed"], first["region"], first["run_date"], rank,
                 rec.get("id"), rec.get("title"), num(rec.get("popularity")),
                 num(rec.get("vote_average")), rec.get("release_date"))] += 1
    return out
