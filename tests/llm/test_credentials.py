"""Secret spans and learned formats.  All credentials here are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rows import by_id, odd_documents, prose

from marquee.llm.credentials import (find_secrets, infer_automaton, infer_formats, labelled_values,
                                     listed_spans, pattern_spans, redacted, secret_spans)


def key(rng):
    return "zk-" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))


def test_fixed_patterns():
    spans = lambda text: [s[:3] for s in pattern_spans(text)]
    assert spans('é API_key" : "abc123" x') == [("assign", 2, 20)]
    assert spans("token: ab token=") == []
    assert spans("token: token = abcdef") == []  # the short first match uses up the second name
    assert spans("AKIA" + "A" * 15) == [] and spans("xAKIA" + "B" * 16) == [("access", 1, 21)]
    assert spans("g" + "0" * 24) == [("hex", 1, 25)] and spans("0" * 23) == []
    assert spans("\u017fecret=abcdef to\u212aen=abcdef") == []  # look-alikes outside ASCII


def test_automaton_learns_prefix_alphabet_and_length():
    rng = random.Random(1)
    automaton = infer_automaton([key(rng) for _ in range(300)])
    score = automaton.score
    assert score(key(rng)) > -4
    assert score("xk-" + key(rng)[3:]) == score(key(rng)[:20]) == score(key(rng).lower()) == -float("inf")
    assert len(automaton.arcs) < 40


def test_bare_credentials_are_found_and_blanked(spark):
    rng = random.Random(6)
    texts = [f"{prose(rng, 10)} token = {key(rng)} {prose(rng, 5)}" for _ in range(60)]
    bare = key(rng)
    texts += [f"é {bare} end", "A long word: antidisestablishmentarianism", "", None, "secret: hunter22"]
    docs = odd_documents(spark, texts)
    formats = infer_formats(labelled_values(docs))
    marked = docs.select("doc_id", "text", secret_spans(F.col("text"), formats).alias("s"))
    rows = by_id(marked.select("doc_id", listed_spans(F.col("s")).alias("spans"),
                               redacted(F.col("text"), formats).alias("clean")))
    assert rows[60].spans == f"format:2:{2 + len(bare)}" and rows[60].clean == "é [secret] end"
    assert rows[61].spans == rows[62].spans == rows[63].spans == ""
    assert rows[63].clean is None and rows[64].clean == "secret: [secret]"
    assert all("zk-" not in rows[i].clean and "token = [secret]" in rows[i].clean for i in range(60))


def test_dotted_and_named_credentials(spark):
    rng = random.Random(8)
    part = lambda k: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=k))
    dotted = lambda: f"hd{part(18)}.{part(30)}.{part(20)}"
    texts = [f"{prose(rng, 9)} token = {dotted()} {prose(rng, 5)}" for _ in range(60)]
    bare, named = dotted(), dotted()
    texts += [f"see {bare}. Next", f"client_key={named} end"]
    formats = infer_formats(labelled_values(odd_documents(spark, texts)))
    assert [s[:3] for s in find_secrets(texts[60], formats)] == [("format", 4, 4 + len(bare))]
    assert [s[:3] for s in find_secrets(texts[61], formats)] == [("format", 11, 11 + len(named))]
    keys = infer_formats({"assign": [key(rng) for _ in range(60)]})
    known = next(k for k in iter(lambda: key(rng), None) if keys.accepts(k))
    for text in (f"client_key={known}", f"www.{known}.", f"a.b={known}", f"AKIA{'B' * 16}.{known}"):
        assert [text[s[1]:s[2]] for s in find_secrets(text, keys) if s[0] == "format"] == [known]


def test_long_credentials_are_learned_whole(spark):
    rng = random.Random(5)
    long_key = lambda k: "zk-" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=k)) + "-end"
    texts = [f"{prose(rng, 9)} token = {long_key(rng.randint(300, 500))} {prose(rng, 5)}" for _ in range(80)]
    examples = labelled_values(odd_documents(spark, texts))
    assert len(examples["assign"]) == 80 and all(v.endswith("-end") for v in examples["assign"])
    formats = infer_formats(examples)
    for length in (400, 600):  # the second is longer than any example
        found = [find_secrets(long_key(length), formats) for _ in range(20)]
        assert sum(s == [("format", 0, length + 7, 0)] for s in found) >= 15


def test_short_credentials_and_late_ordinary_words(spark):
    rng = random.Random(3)
    short = lambda: "zk" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=8))
    texts = [f"{prose(rng, 30)} token = {short()} {prose(rng, 9)}" for _ in range(200)]
    examples = labelled_values(odd_documents(spark, texts))
    places = [t.split().index(w) for w in examples["ordinary"] for t in texts if w in t.split()]
    assert max(places) > 25  # not the first of each text
    formats = infer_formats(examples)
    bare = [f"see {short()} here" for _ in range(40)]
    assert sum([s[:3] for s in find_secrets(t, formats)] == [("format", 4, 14)] for t in bare) >= 36
    assert not any(find_secrets(prose(rng, 50), formats) for _ in range(20))


def test_empty_corpus_has_no_formats(spark):
    docs = odd_documents(spark, ["x"]).limit(0)
    formats = infer_formats(labelled_values(docs))
    assert not formats.credentials and not formats.accepts("A" * 30)
    assert docs.select(secret_spans(F.col("text"), formats)).count() == 0
