"""Alignment of two tokenizers: where their tokens end together, and how often each
pair of tokens does so in the corpus.

Every text is encoded by a byte-level BPE vocabulary (A) and by a sentence-piece
model (B).  Byte offsets at which tokens of both end cut the tokens into groups;
the two tokens that end there are linked.

How often a pair is linked corpus-wide is counted with an inverted index.  Texts are
taken in blocks, and each pair has a bitmap of the block's documents that hold it,
stored as positions or as bits, whichever is shorter.  Documents that hold a pair
more than once are also marked in multiplicity planes: plane k holds bit k - 1 of the
number of further links.  Counting a pair is adding up the set bits of its bitmaps,
and the same bitmaps then carry each pair's score back to its documents.  A row of the
index belongs to one block and one pair, so common pairs are counted by many tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marquee.llm.bpe import byte_symbols
from marquee.llm.staging import staged

CHARS_PER_BLOCK = 4 << 20
DOCS_PER_BLOCK = 1 << 16  # positions are 16-bit numbers
# How byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length overflows the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{10000}")


def _flat(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of a binary array in a row, and where each value ends (from 0)."""
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return memoryview(values.buffers()[2] or b"").cast("B"), bounds


class Vocabulary:
    """Bytes and decimal spellings of the ids of one tokenizer."""

    def __init__(self, pieces: list[bytes], group_end: str):
        self.bytes = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces])
        # an id followed by a comma, or by what ends its part of a group
        self.spelled = pa.array([b"%d%s" % (i, end) for end in (b",", group_end.encode())
                                 for i in range(len(pieces))], pa.large_binary())

    def matches(self, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text add up to that text."""
        raw, bounds = _flat(self.bytes.take(pa.array(np.concatenate([*ids, []]).astype(np.int32))))
        ends = bounds[np.cumsum([0, *map(len, ids)])]
        return np.array([raw[a:b] == t for a, b, t in zip(ends, ends[1:], texts)], bool)


class TokenizerPair:
    """Tokenizers A and B."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            source = file.read()
        self.slow = tokenizers.Tokenizer.from_str(source)
        self.slow.encode_special_tokens = True  # their strings are ordinary text
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["content"] for t in json.loads(source)["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in json.loads(source)["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            pieces[i] = token
        self.a = Vocabulary(pieces, "|")
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.b = Vocabulary([self._piece(i) for i in range(self.model.get_piece_size())], ";")

    def _piece(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text by A (with a space before it) and by B (which adds one).

        Texts that the tokens of either do not spell exactly have no tokens.
        """
        spaced = [" " + t for t in texts]
        a = [np.array(self.slow.encode(t, add_special_tokens=False).ids if LONG_SPACE.search(t)
                      else self.fast.encode_ordinary(t), np.int32) for t in spaced]
        b = [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        raw = [t.encode() for t in spaced]
        exact = self.a.matches(a, raw) & self.b.matches(b, raw) & np.array([t != "" for t in texts])
        none = np.zeros(0, np.int32)
        return [x if e else none for x, e in zip(a, exact)], [x if e else none for x, e in zip(b, exact)]


@lru_cache(maxsize=1)
def _pair_of(byte_name: str, piece_name: str) -> TokenizerPair:
    return TokenizerPair(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


class Aligned:
    """Tokens of a block of texts and the places where they end together."""

    def __init__(self, pair: TokenizerPair, texts: list[str]):
        a, b = pair.encode(texts)
        self.n_a, self.n_b = np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
        self.a, self.b = np.concatenate([*a, []]).astype(np.int64), np.concatenate([*b, []]).astype(np.int64)
        # the bytes of both add up to the same texts, so offsets run on through the block
        ends_a, ends_b = np.cumsum(pair.a.sizes[self.a]), np.cumsum(pair.b.sizes[self.b])
        at = np.searchsorted(ends_b, ends_a)
        self.link_a = np.flatnonzero(ends_b[at] == ends_a)
        self.link_b = at[self.link_a]
        self.doc = np.repeat(np.arange(len(texts)), self.n_a)[self.link_a]
        self.n_links = np.bincount(self.doc, minlength=len(texts))
        self.pair = pair

    def groups(self) -> Iterator[bytes]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3`` in decimal ids."""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.link_a] = last_b[self.link_b] = True
        # a token stands behind all of its side before it, and the other side's in earlier groups
        place_a = np.arange(len(self.a)) + np.append(0, self.link_b + 1)[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(self.b)) + np.append(self.link_a + 1, 0)[np.cumsum(last_b) - last_b]
        words_a, words_b = self.pair.a.spelled, self.pair.b.spelled
        spelled = np.empty(len(self.a) + len(self.b), np.int64)
        spelled[place_a] = self.a + last_a * (len(words_a) // 2)
        spelled[place_b] = self.b + last_b * (len(words_b) // 2) + len(words_a)
        both = pa.concat_arrays([words_a, words_b])
        raw, bounds = _flat(both.take(pa.array(spelled)))
        ends = bounds[np.append(0, np.cumsum(self.n_a + self.n_b))]
        return (bytes(raw[x:y - 1]) if y > x else b"" for x, y in zip(ends, ends[1:]))

    def index(self) -> pa.Table:
        """Bitmaps and multiplicity planes of every pair linked in the block."""
        docs = max(len(self.n_a), 1)
        width = len(self.pair.b.sizes)
        keys, count = np.unique((self.a[self.link_a] * width + self.b[self.link_b]) * docs + self.doc,
                                return_counts=True)
        further = count - 1
        planes, chosen = [np.zeros(len(keys), np.int64)], [np.arange(len(keys))]
        for bit in range(int(further.max(initial=0)).bit_length()):
            chosen.append(np.flatnonzero(further >> bit & 1))
            planes.append(np.full(len(chosen[-1]), bit + 1))
        keys, planes = keys[np.concatenate(chosen)], np.concatenate(planes)
        pairs, positions = keys // docs, (keys % docs).astype("<u2")
        first = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(planes, prepend=-1) != 0))
        bounds = np.append(first, len(keys))
        positions_of = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(positions.tobytes())])
        dense = 2 * np.diff(bounds) > (docs + 7) // 8
        if dense.any():
            bits = []
            for i in np.flatnonzero(dense):
                row = np.zeros(docs, bool)
                row[positions[bounds[i]:bounds[i + 1]]] = True
                bits.append(np.packbits(row, bitorder="little").tobytes())
            source = np.arange(len(first))
            source[dense] = len(first) + np.arange(len(bits))
            positions_of = pa.concat_arrays([positions_of, pa.array(bits, pa.binary())]).take(pa.array(source))
        return pa.table({"a": (pairs[first] // width).astype(np.int32),
                         "b": (pairs[first] % width).astype(np.int32),
                         "plane": planes[first].astype(np.int32), "bits": dense, "docs": positions_of})


INDEX = "a int, b int, plane int, bits boolean, docs binary"
COUNTS = "row int, n_a bigint, n_b bigint, n_links bigint, groups string"


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= CHARS_PER_BLOCK or len(ids) == DOCS_PER_BLOCK:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def links_per_bit() -> Column:
    """How many links of its document a bit stands for: one, or those of its plane."""
    return F.expr("if(plane = 0, 1L, shiftleft(1L, plane - 1))")


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links) for every pair of ids that is linked anywhere.

    Bitmaps of different blocks have no document in common, so the set bits of their
    union are the sum of their own.
    """
    marked = F.when(F.col("bits"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("bigint")
    return index.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, marked)).alias("documents"),
        F.sum(marked * links_per_bit()).alias("links"))


def _carry_back(docs: pa.Table, scored: pa.Table) -> pa.Table:
    """Add up the scores of a block's pairs for each of its documents."""
    size = docs.num_rows
    total, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    bits = scored["bits"].to_numpy()
    weight, links = scored["weight"].to_numpy(), scored["links"].to_numpy()
    top = scored["best"].to_numpy()
    for i, row in enumerate(scored["docs"]):
        raw = np.frombuffer(row.as_buffer(), np.uint8)
        held = (np.flatnonzero(np.unpackbits(raw, bitorder="little")) if bits[i] else raw.view("<u2"))
        total[held] += weight[i] * links[i]  # a bitmap names each document once
        if top[i]:
            best[held] += weight[i]
    row = docs["row"].to_numpy()
    return docs.drop_columns(["block", "row"]).append_column("n_best", pa.array(best[row])).append_column(
        "count_sum", pa.array(total[row]))


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                      text_col: str = "text", summary: Callable[[bytes], str] = bytes.decode
                      ) -> tuple[DataFrame, DataFrame]:
    """The alignment of every document, and the corpus-wide counts of all pairs.

    Documents: id, ``n_a`` and ``n_b`` (tokens), ``n_links``, ``groups`` (the groups as
    ``a1,a2|b1;a3|b2,b3``, or what ``summary`` makes of that text), ``n_best`` (links to
    the A token that their B token is linked with most often, ties included) and
    ``count_sum`` (the counts of all links' pairs).  A null or empty text, and one that
    the tokens of A or B do not spell exactly, has no tokens, zeros and empty groups.
    Rows that repeat an id stay apart.

    Pairs: see ``pair_counts``.
    """
    spark = docs.sparkSession
    names = []
    for path in (byte_file, piece_file):
        spark.sparkContext.addFile(path)
        names.append(path.rstrip("/").rsplit("/", 1)[-1])
    id_field = StructField("id", docs.schema[id_col].dataType)
    doc_type = StructType([id_field, *StructType.fromDDL(COUNTS)])
    schema = StructType([StructField("block", StructType.fromDDL("x bigint")[0].dataType),
                         *doc_type, *StructType.fromDDL(INDEX)])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair_of(*names)
        for number, (ids, texts) in enumerate(_blocks(batches)):
            found = Aligned(pair, texts)
            groups = [summary(g) if g else "" for g in found.groups()]
            counted = pa.table({
                "id": pa.array([i.as_py() for i in ids], ids[0].type), "row": np.arange(len(ids), dtype=np.int32),
                "n_a": found.n_a, "n_b": found.n_b, "n_links": found.n_links, "groups": groups})
            block = (TaskContext.get().partitionId() << 32) + number
            both = pa.concat_tables([counted, found.index()], promote_options="default")
            yield from both.add_column(0, "block", pa.array(np.full(len(both), block))).to_batches()

    rows = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(encode, schema), "aligned-blocks")
    is_doc = F.col("row").isNotNull()
    documents = rows.where(is_doc).select("block", *doc_type.names)
    index = rows.where(~is_doc).select("block", *StructType.fromDDL(INDEX).names)
    pairs = staged(pair_counts(index), "pair-counts")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    scores = pairs.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))
    scored = index.join(scores, ["a", "b"]).select(
        F.col("block").alias("of_block"), "bits", "docs", "links", "best", links_per_bit().alias("weight"))
    result = StructType([f for f in doc_type if f.name != "row"]
                        + StructType.fromDDL("n_best bigint, count_sum bigint").fields)
    found = documents.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(_carry_back, result)
    return found.withColumnRenamed("id", id_col), pairs
