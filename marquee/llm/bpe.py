"""Byte-level BPE encoding and decoding from a public tokenizer file.

Each word is encoded by repeatedly merging its lowest-ranked adjacent pair, the
leftmost of equals.  The pairs stand in a segment tree whose root names the next
merge, so a merge costs a few logarithmic updates and even a word of a million
characters is encoded in n log n steps.

Texts are encoded many at a time: their distinct words are found first, and the
trees of all short words are merged in step, as columns of one matrix.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_MERGE = 1 << 62
FAN_OUT = 32  # children of a tree node
CHARS_AT_ONCE = 4 << 20  # text encoded together, unless one text has more
WORDS_AT_ONCE = 1 << 15  # short words merged together

LETTER, NUMBER, SPACE, OTHER = range(4)
# Endings that make a word of their own together with the apostrophe before them.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the words begin that byte-level vocabularies split texts into.

    ``points`` holds the code points of some texts in a row, ``first`` marks where
    each text begins.  A word is a run of letters, of numbers or of other signs,
    with one space before it; further white space stands by itself.
    """
    if not len(points):
        return first
    kind = character_kinds()[points]
    last = np.append(first[1:], True)
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    before_word = (kind == SPACE) & ~last
    before_word[:-1] &= kind[1:] != SPACE
    start |= before_word
    start[1:][(before_word & (points == ord(" ")))[:-1]] = False

    quote = np.flatnonzero((points == ord("'")) & start & ~last)
    ahead = np.append(points, [0, 0])
    one, two = ahead[quote + 1], ahead[quote + 2]
    short = np.isin(one, [ord(c) for c in SHORT_ENDINGS])
    long = np.zeros_like(short)
    for a, b in LONG_ENDINGS:
        long |= (one == ord(a)) & (two == ord(b)) & ~last[quote + 1]
    start[quote[short | long] + 1] = False
    ends = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[ends[ends < len(start)]] = True
    return start


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from code point 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the BPE merges to one word's token ids.

    ``merges`` maps a pair of ids to (rank, merged id).  Leaf i of the tree holds
    rank and place of the pair that starts at symbol i; every inner node holds
    the least of its ``FAN_OUT`` children.  Most words fit into one node.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    ids = list(symbols)
    shift = n.bit_length()
    leaves = []
    for i in range(n - 1):
        merge = merges.get((ids[i], ids[i + 1]))
        leaves.append(merge[0] << shift | i if merge else NO_MERGE)
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    top = levels[-1]
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    place = (1 << shift) - 1

    while (root := min(top)) < NO_MERGE:
        i = root & place
        gone = after[i]
        merged = ids[i] = merges[ids[i], ids[gone]][1]
        ids[gone] = -1
        after[i] = following = after[gone]
        changed = [i]
        if gone < n - 1:
            leaves[gone] = NO_MERGE
            changed.append(gone)
        leaves[i] = NO_MERGE
        if following < n:
            before[following] = i
            if merge := merges.get((merged, ids[following])):
                leaves[i] = merge[0] << shift | i
        if (previous := before[i]) >= 0:
            merge = merges.get((ids[previous], merged))
            leaves[previous] = merge[0] << shift | previous if merge else NO_MERGE
            changed.append(previous)
        if len(levels) > 1:
            for node in changed:
                for below, level in zip(levels, levels[1:]):
                    node //= FAN_OUT
                    level[node] = min(below[node * FAN_OUT:(node + 1) * FAN_OUT])
    return [t for t in ids if t >= 0]


class BytePairTokenizer:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a ``tokenizers`` file."""
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self.byte_ids = np.array([vocabulary[c] for c in symbols])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.no_id = max([*vocabulary.values(), *self.special.values()]) + 1
        tokens = [b""] * self.no_id
        for token, i in vocabulary.items():
            if token not in self.special:
                tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.bytes_of = pa.array(tokens, pa.large_binary())
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = longest_first and regex.compile(
            "|".join(map(regex.escape, longest_first)))

        keys = np.array([a * (self.no_id + 1) + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NO_MERGE)
        found = np.array(list(self.merges.values()), np.int64).reshape(-1, 2)
        self.pair_ranks = np.append(found[order, 0], 0)
        self.merged_at_rank = np.zeros(int(found[:, 0].max(initial=0)) + 1, np.int64)
        self.merged_at_rank[found[:, 0]] = found[:, 1]

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tree leaves, rank and place, of pairs of neighbouring ids."""
        keys = left * (self.no_id + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at] * 2 * FAN_OUT + place,
                        NO_MERGE)

    def merge_short_words(self, symbols: np.ndarray) -> np.ndarray:
        """``merge_word`` for many words of at most ``FAN_OUT`` symbols at once.

        Each column is a word, filled up with ``no_id``; so are the places that
        merges leave empty.  A word's pairs fit into one tree node.
        """
        size, words = symbols.shape
        edge = np.full((1, words), self.no_id)
        ids = np.concatenate([edge, symbols, edge])
        rows = np.arange(size + 2)[:, None]
        after = np.repeat(rows + 1, words, axis=1)
        before = np.repeat(rows - 1, words, axis=1)
        leaves = np.full(ids.shape, NO_MERGE)
        leaves[:-1] = self._leaves(ids[:-1], ids[1:], rows[:-1])
        while True:
            root = leaves.min(axis=0)
            word = np.flatnonzero(root < NO_MERGE)
            if not len(word):
                return ids[1:-1]
            rank, i = np.divmod(root[word], 2 * FAN_OUT)
            gone = after[i, word]
            following, previous = after[gone, word], before[i, word]
            merged = self.merged_at_rank[rank]
            ids[i, word] = merged
            ids[gone, word] = self.no_id
            after[i, word] = following
            before[following, word] = i
            leaves[gone, word] = NO_MERGE
            leaves[i, word] = self._leaves(merged, ids[following, word], i)
            leaves[previous, word] = self._leaves(ids[previous, word], merged, previous)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The token ids of each word, given as UTF-8."""
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1]
        raw = np.frombuffer(words.buffers()[2], np.uint8)
        sizes = np.diff(bounds)
        order = np.argsort(sizes, kind="stable")
        n_short = int(np.searchsorted(sizes[order], FAN_OUT, "right"))
        ids, counts = [], []
        for block in np.split(order[:n_short], range(WORDS_AT_ONCE, n_short, WORDS_AT_ONCE)):
            place = np.arange(sizes[block].max(initial=1))[:, None]
            inside = place < sizes[block]
            symbols = np.full(inside.shape, self.no_id)
            symbols[inside] = self.byte_ids[raw[(bounds[block] + place)[inside]]]
            merged = self.merge_short_words(symbols).T
            ids.append(merged[merged != self.no_id])
            counts.append((merged != self.no_id).sum(axis=1))
        for i in order[n_short:].tolist():
            long = merge_word(self.byte_ids[raw[bounds[i]:bounds[i + 1]]].tolist(), self.merges)
            ids.append(np.array(long))
            counts.append([len(long)])
        ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
        return lists.take(pa.array(np.argsort(order)))

    def _encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        begins = np.array([0, *accumulate(map(len, texts))])
        first = np.zeros(len(points) + 1, bool)
        first[begins] = True
        special = []  # start, end and id of every special token
        if self.special_pattern and any(token in joined for token in self.special):
            special = [(begin + m.start(), begin + m.end(), self.special[m[0]])
                       for begin, text in zip(begins.tolist(), texts)
                       for m in self.special_pattern.finditer(text)]
            for start, end, _ in special:
                first[[start, end]] = True
        start = word_starts(points, first[:-1])
        for a, b, _ in special:
            start[a + 1:b] = False
        word_at = np.flatnonzero(start)
        size = np.ones(len(points), np.uint8)  # bytes of each character
        for longer in (0x80, 0x800, 0x10000):
            size += points >= longer
        ends = np.cumsum(size, dtype=np.int32)
        bounds = np.append(ends[word_at] - size[word_at], ends[-1:] if len(ends) else 0).astype(np.int32)
        del points, first, start, size, ends  # the larger part of the memory in use
        words = pa.Array.from_buffers(pa.binary(), len(word_at), [
            None, pa.py_buffer(bounds), pa.py_buffer(joined.encode())]).dictionary_encode()
        lists = self._encode_words(words.dictionary)
        index = words.indices.to_numpy()
        if special:
            # a special token is one more entry behind the ordinary words
            numbers = sorted(self.special.values())
            extra = pa.array([[i] for i in numbers], lists.type)
            index = index.copy()
            index[np.searchsorted(word_at, [a for a, _, _ in special])] = [
                len(lists) + numbers.index(i) for _, _, i in special]
            lists = pa.concat_arrays([lists, extra])
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()[index], dtype=np.int64))
        return (np.diff(ends[np.searchsorted(word_at, begins)]),
                lists.take(pa.array(index)).flatten().to_numpy())

    def encode_all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the token ids of all texts in a row.

        Strings of special tokens become those tokens; none are added.
        """
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        together, chars = [], 0

        def flush() -> None:
            if together:
                for found, part in zip((counts, ids), self._encode_together(together)):
                    found.append(part)

        for text in texts:
            together.append(text)
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                flush()
                together, chars = [], 0
        flush()
        return np.concatenate(counts), np.concatenate(ids)

    def decode_all(self, lists: pa.Array) -> list[str]:
        """Text of each list of token ids; bytes that are no UTF-8 become U+FFFD."""
        found = self.bytes_of.take(lists.flatten())
        bounds = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
        raw = memoryview(found.buffers()[2] or b"")
        ends = np.append(0, np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(), dtype=np.int64))
        at = bounds[ends].tolist() if len(found) else [0] * len(ends)
        return [str(raw[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> BytePairTokenizer:
    """The tokenizer of a file shipped with ``SparkContext.addFile``, once per worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairTokenizer(file.read())


def _packed(lists: pa.Array) -> list[bytes]:
    """The ids of each list as little-endian 32-bit integers (null: none)."""
    values = lists.values.to_numpy(zero_copy_only=False).astype("<i4")
    bounds = lists.offsets.to_numpy().tolist()
    return [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _ship(df: DataFrame, tokenizer_path: str) -> str:
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids, n_tokens) for every row: the token ids of the whole text.

    A null text is encoded like an empty one, as no tokens.
    """
    name = _ship(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(name)
        counts, ids = tokenizer.encode_all(t.as_py() or "" for t in texts)
        ends = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    encoded = docs.select(F.col(id_col), encode(F.col(text_col)).alias("ids"))
    return encoded.select(id_col, "ids", F.size("ids").cast("bigint").alias("n_tokens"))


def decode_ids(df: DataFrame, tokenizer_path: str, ids: Column) -> Column:
    """The text that a column of token ids stands for (null: empty)."""
    name = _ship(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(_tokenizer(name).decode_all(lists), pa.string())

    return decode(ids)


def packed_ids_sha256(ids: Column) -> Column:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(ids).hexdigest() for ids in _packed(lists)], pa.string())

    return digest(ids)
