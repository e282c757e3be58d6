"""Genre names by the time of loading, against a search through all lookups."""

from __future__ import annotations

import pytest

from brute import records, table
from folders import data_folder
from marquee import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_valid_when_loaded(spark, folder):
    path = data_folder(folder)
    lookups = [g for g in table(path, "genre_lists") if g["genres"] is not None]
    wanted = {}
    for page, pos, record in records(path):
        known = [g for g in lookups if g["language"] == page["language"] and g["fetched_at"] <= page["loaded_at"]]
        lookup = max(known, key=lambda g: (g["fetched_at"], g["list_id"]), default=None)
        names = None
        if record.get("genre_ids") is not None:
            names = []
            for genre in record["genre_ids"]:
                names += [e["name"] for e in (lookup or {"genres": []})["genres"]
                          if genre is not None and e["id"] == genre] or [None]
        wanted[page["snapshot_id"], page["page"], pos] = (
            record.get("id"), record.get("title"), lookup and lookup["list_id"], names)
    found = jobs.labelled_listings(spark, path).collect()
    assert len(found) == len(wanted)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == wanted
    assert any(r.list_id for r in found)
