"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rows import odd_documents

from marquee.llm.bpe import BytePairTokenizer, decode_ids, encode_texts, merge_word

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def both():
    with open(PATH, encoding="utf-8") as file:
        return BytePairTokenizer(file.read()), Tokenizer.from_file(PATH)


TEXTS = (st.text() | st.text(alphabet="adelmrstv '\n\t\x85\u2028é<|>9") | st.text(alphabet="aenrst", min_size=30)
         | st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "\n", "'s", "x"]))
         .map("".join))


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_same_ids_as_the_library(both, texts):
    own, library = both
    counts, ids = own.encode_all(texts)
    lists = [part.tolist() for part in np.split(ids, np.cumsum(counts))][:-1]
    assert lists == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.decode_all(pa.array(lists, pa.list_(pa.int32()))) == texts


def test_every_character_is_split_as_the_library_does(both):
    own, library = both
    texts = [f"a{chr(c)}1 {chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    counts, ids = own.encode_all(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_merges_the_leftmost_of_equal_pairs():
    assert merge_word([1, 1, 1, 1, 1], {(1, 1): (0, 2), (2, 2): (1, 3)}) == [3, 1]
    assert merge_word([1, 2, 3], {(1, 2): (5, 4), (2, 3): (1, 6)}) == [1, 6]
    assert merge_word([7], {}) == [7] and merge_word([], {}) == []


def test_documents(spark, both):
    texts = ["Hello world", "", None, "é" * 5000, "tab\tand  spaces ", " " * 3000]
    docs = odd_documents(spark, texts)
    encoded = encode_texts(docs, PATH)
    rows = encoded.withColumn("back", decode_ids(encoded, PATH, F.col("ids"))).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        text = (texts[row.doc_id] if row.doc_id is not None else "") or ""
        assert row.back == text and row.n_tokens == len(row.ids)
        assert row.ids == both[1].encode(text, add_special_tokens=False).ids
    assert encode_texts(docs.limit(0), PATH).count() == 0
