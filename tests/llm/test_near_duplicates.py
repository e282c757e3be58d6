"""SimHash classes against all pairs of fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from rows import odd_documents, prose

from marquee.llm.near_duplicates import (duplicate_classes, fingerprint_classes, fingerprint_hex,
                                         keep_one_per_class, text_fingerprint)


def classes_by_brute_force(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    """Least id reachable from each id over fingerprints at most ``bits`` apart."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in prints}


def test_fingerprint_bits_follow_the_majority():
    text = "One two\tTHREE four\n\nfive"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in
              ("one two three", "two three four", "three four five")]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert text_fingerprint(text, 3) == wanted
    assert text_fingerprint("Ab cd", 3) == xxhash.xxh64_intdigest(b"ab cd", 42)
    assert text_fingerprint(None, 3) == text_fingerprint(" \n", 3) == 0


def test_shingle_hash_is_that_of_spark(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("ä b c"))).first()[0]
    assert value % 2 ** 64 == text_fingerprint("ä b c", 3)


def test_classes_equal_brute_force(spark):
    """Single links, long chains and a crowd of variants that shares its keys."""
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:10]:
        for _ in range(rng.randint(1, 6)):  # chains of one or two changed bits
            base ^= 1 << rng.randrange(64)
            base ^= 1 << rng.randrange(64) if rng.random() < .7 else 0
            prints.append(base)
    crowd = rng.getrandbits(64)
    for _ in range(150):
        changed = rng.sample(range(40), rng.randint(1, 5))
        prints.append(crowd ^ sum(1 << b for b in changed))
    prints = list(dict.fromkeys(prints))
    rng.shuffle(prints)
    signed = [(p - 2 ** 64 if p >= 2 ** 63 else p, i) for i, p in enumerate(prints)]
    found = fingerprint_classes(spark.createDataFrame(signed, "fingerprint bigint, first bigint"))
    got = {r.fingerprint: r.component_id for r in found.collect()}
    wanted = classes_by_brute_force(dict(enumerate(prints)))
    assert {i: got[p] for p, i in signed} == wanted


def test_documents_and_the_ones_that_stay(spark):
    rng = random.Random(8)
    texts = [prose(rng, 200) for _ in range(12)] + ["", None, "One word"]
    texts += [texts[3], texts[3].upper(), texts[4] + " end", "one WORD"]
    docs = odd_documents(spark, texts)
    found = duplicate_classes(docs).withColumn("hex", fingerprint_hex(F.col("fingerprint"))).collect()
    prints = {i: text_fingerprint(t, 3) for i, t in enumerate(texts)}
    wanted = classes_by_brute_force(prints)
    assert len(found) == docs.count()
    assert all(r.component_id == wanted[r.doc_id] and r.hex == f"{prints[r.doc_id]:016x}"
               for r in found if r.doc_id is not None)
    assert all(r.component_id == 12 for r in found if r.doc_id is None)  # as the empty text
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))
    assert keep_one_per_class(docs.limit(0)).count() == duplicate_classes(docs.limit(0)).count() == 0
    nameless = docs.where("doc_id is null")
    assert keep_one_per_class(nameless).count() == 1
