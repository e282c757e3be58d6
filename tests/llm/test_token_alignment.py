"""Token alignment against sets of offsets and plain counters."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from rows import by_id, odd_documents, prose

from marquee.llm.bpe import byte_symbols
from marquee.llm.token_alignment import aligned_documents

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoders():
    """(id, bytes) lists of a text by each tokenizer."""
    one = tokenizers.Tokenizer.from_file(BYTE_FILE)
    one.encode_special_tokens = True
    byte_of = {s: b for b, s in enumerate(byte_symbols())}
    other = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)

    def a(text):
        return [(i, bytes(byte_of[c] for c in one.id_to_token(i)))
                for i in one.encode(" " + text, add_special_tokens=False).ids]

    def b(text):
        return [(i, bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
                 else other.id_to_piece(i).replace("▁", " ").encode()) for i in other.encode(text)]
    return a, b


def offsets(tokens):
    ends, at = [], 0
    for _, raw in tokens:
        at += len(raw)
        ends.append(at)
    return ends


def align(a, b, text):
    """(n_a, n_b, groups, links) of one text."""
    one, other = (a(text), b(text)) if text else ([], [])
    if any(b"".join(raw for _, raw in side) != b" " + text.encode() for side in (one, other) if text):
        one = other = []
    shared = sorted({*offsets(one)} & {*offsets(other)})
    groups, links, start = [], [], 0
    for end in shared:
        parts = [[i for (i, _), at in zip(side, offsets(side)) if start < at <= end] for side in (one, other)]
        groups.append("|".join(",".join(map(str, p)) for p in parts))
        links.append((parts[0][-1], parts[1][-1]))
        start = end
    return len(one), len(other), ";".join(groups), links


def test_documents_and_pairs_equal_plain_counters(spark):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += ["", None, " ", "a  b\t\n", "naïve 漢字 \U0001f600!", "<|endoftext|> <s>", "a▁b",
              "word " * 300, "x" + " " * 12_000 + "y", "ﬁ é", "don't 12345"]
    texts += texts[:5] * 3
    docs = odd_documents(spark, texts).repartition(3)
    found, pairs = aligned_documents(docs, BYTE_FILE, PIECE_FILE)
    a, b = encoders()
    aligned = [align(a, b, t) for t in [*texts, texts[0]]]  # one row is repeated
    count = Counter(link for row in aligned for link in row[3])
    documents = Counter(link for row in aligned for link in set(row[3]))
    most: dict[int, int] = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    assert found.count() == docs.count()
    for doc_id, r in by_id(found.where("doc_id is not null")).items():
        n_a, n_b, groups, links = aligned[doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[doc_id]
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == most[x[1]] for x in links)
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {
        x: (documents[x], n) for x, n in count.items()}


def test_tables_without_tokens(spark):
    docs = odd_documents(spark, [None, ""]).drop("id")
    for some in (docs, docs.limit(0)):
        found, pairs = aligned_documents(some, BYTE_FILE, PIECE_FILE)
        assert found.where("n_a = 0 and n_best = 0 and count_sum = 0 and groups = ''").count() == some.count()
        assert pairs.count() == 0
