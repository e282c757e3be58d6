"""Properties of the core operators on small made-up listings, odd rows included."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.operators.nested import flatten_records, nest_records

SCHEMA = ("snapshot_id long, page long, results array<struct<id: long, popularity: double, "
          "title: string>>")

popularity = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1.5, 7.0, 7.0, 99.0]))
record = st.tuples(st.integers(0, 5), popularity, st.one_of(st.none(), st.text(max_size=3)))
page = st.lists(record, max_size=6)


@settings(max_examples=10, deadline=None)
@given(pages=st.lists(page, min_size=1, max_size=4))
def test_unnesting_undoes_nesting(spark, pages):
    rows = [(1, n + 1, [(i, p, t) for i, p, t in recs]) for n, recs in enumerate(pages) if recs]
    if not rows:
        return
    df = spark.createDataFrame(rows, SCHEMA)
    flat = flatten_records(df, ("id", "popularity", "title"), keep=("snapshot_id", "page"))
    nested = nest_records(flat, ["snapshot_id", "page"], ["pos"], ["id", "popularity", "title"])
    again = {(r["snapshot_id"], r["page"]): [tuple(x) for x in r["results"]] for r in nested.collect()}
    assert again == {(s, p): [tuple(x) for x in recs] for s, p, recs in rows}


def test_components_of_a_long_chain(spark):
    from marquee.operators.graph import connected_components
    # made-up links: id i and i+1 share key i, so all 60 ids form one chain,
    # plus a separate pair and a lone id
    edges = [(i, f"k{i}") for i in range(60)] + [(i + 1, f"k{i}") for i in range(59)]
    edges += [(100, "x"), (101, "x"), (200, "y")]
    df = spark.createDataFrame(edges, "id long, key string")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(60))
    assert got[100] == got[101] == 100 and got[200] == 200
