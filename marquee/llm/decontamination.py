"""Benchmark passages in a training corpus, found with suffix arrays.

The corpus is read in shards (one Arrow batch of texts at a time).  Each shard
gets a suffix array over its words, every suffix of every benchmark item is
looked up in it by binary search, and the matching range gives the places where
the item's next ``window`` words occur verbatim.  The benchmark is the small
side: it is sent to the tasks in blocks of bounded size, and every block is held
against all shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import staged

WINDOW = 10
BLOCK_CHARS = 32 << 20  # benchmark text sent to the tasks at once
SHARD_WORDS = 1 << 20  # words of one suffix array, unless one text has more

# Words are runs of digits, letters and non-ASCII characters; every other ASCII
# byte separates them, and A-Z count as a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))

STATE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.int64())),
    ("longest", pa.struct([("n_words", pa.int64()), ("start", pa.int64()),
                           ("item_id", pa.int64()), ("item_start", pa.int64())])),
])
STATE_DDL = ("struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,"
             "items:array<bigint>,longest:struct<n_words:bigint,start:bigint,"
             "item_id:bigint,item_start:bigint>>")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class Passages:
    """A block of benchmark items as word numbers, each item followed by a zero."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    item_of: np.ndarray  # item id of each position
    start_in_item: np.ndarray  # position within its item
    remaining: np.ndarray  # words from here to the item's end
    windows: dict[int, np.ndarray]  # window length -> positions where one starts


def index_passages(items: list[tuple[int, str | None]], window: int = WINDOW) -> Passages:
    """Number the words of the items and list their windows of ``window`` words.

    An item of fewer words is one window; items without words are left out.
    """
    vocabulary: dict[bytes, int] = {}
    words, lengths, ids = [], [], []
    for item_id, text in items:
        item = split_words(text)
        if item and item_id is not None:
            words += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in item] + [0]
            lengths.append(len(item))
            ids.append(item_id)
    lengths = np.array(lengths, np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    within = np.arange(len(words)) - np.repeat(begins, lengths + 1)
    remaining = np.repeat(lengths, lengths + 1) - within
    size = np.repeat(np.minimum(lengths, window), lengths + 1)
    starts = {int(w): np.flatnonzero((size == w) & (remaining >= w)) for w in np.unique(size)}
    return Passages(vocabulary, np.array(words, np.int64),
                    np.repeat(np.array(ids, np.int64), lengths + 1), within, remaining, starts)


def prefix_ranks(words: np.ndarray, depth: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, up to ``depth`` or more.

    Equal ranks mean equal words, and ranks sort as the words do.
    """
    levels, span = [words], 1
    while span < depth:
        last = levels[-1]
        ahead = np.zeros_like(last)
        ahead[:-span] = last[span:]
        pairs = last * (int(last.max()) + 1) + ahead
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64) + 1)
        span *= 2
    return levels


def common_prefix(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from positions ``a`` and ``b`` on, over all levels."""
    size = len(levels[0])
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < size
        same = inside & (levels[level][np.minimum(x, size - 1)]
                         == levels[level][np.minimum(y, size - 1)])
        length[same] += 1 << level
    return length


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def search_shard(shard: list[np.ndarray], passages: Passages) -> list[dict]:
    """Verbatim matches of the benchmark in each text of a shard.

    ``shard`` has one array of word numbers per text (zero: a word that no item
    has).  Returns for each text its hit spans, item ids and longest match.
    """
    found = [{"n_words": len(t), "spans": [], "items": [], "longest": None} for t in shard]
    if not passages.windows or not shard:
        return found
    sizes = np.array([len(t) + 1 for t in shard])
    begins = np.cumsum(sizes) - sizes
    corpus = np.zeros(int(sizes.sum()), np.int64)
    for begin, text in zip(begins, shard):
        corpus[begin:begin + len(text)] = text

    # only stretches of benchmark words at least one window long can match
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (corpus > 0).view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= min(passages.windows)
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return found
    place = ranges(starts, ends - starts + 1)  # each stretch keeps the zero behind it
    remaining = np.repeat(ends, ends - starts + 1) - place
    n = len(place)

    words = np.concatenate([corpus[place], passages.words])
    depth = max(int(passages.remaining.max()), max(passages.windows))
    levels = prefix_ranks(words, depth)
    suffixes = np.argsort(levels[-1][:n], kind="stable")  # the shard's suffix array
    hits = []
    for length, windows in passages.windows.items():
        level = length.bit_length() - 1
        tail = np.zeros_like(words)
        shift = length - (1 << level)
        tail[:len(words) - shift] = levels[level][shift:]
        prefix = levels[level] * (len(words) + len(passages.vocabulary) + 2) + tail
        wanted, window_no = np.unique(prefix[n + windows], return_inverse=True)
        ordered = prefix[suffixes]
        low = np.searchsorted(ordered, wanted, "left")
        high = np.searchsorted(ordered, wanted, "right")
        at = suffixes[ranges(low, high - low)]
        which = np.repeat(np.arange(len(wanted)), high - low)
        hits.append((length, at, which, windows[np.argsort(window_no, kind="stable")],
                     np.bincount(window_no, minlength=len(wanted))))

    cover = np.zeros(len(corpus) + 1, np.int64)
    pairs = []
    for length, at, which, windows, copies in hits:
        np.add.at(cover, place[at], 1)
        np.add.at(cover, place[at] + length, -1)
        text = np.searchsorted(begins, place[at], "right") - 1
        text, which = np.unique(np.stack([text, which]), axis=1)
        first = np.cumsum(copies) - copies
        item = passages.item_of[windows[ranges(first[which], copies[which])]]
        pairs.append(np.stack([np.repeat(text, copies[which]), item]))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (np.cumsum(cover) > 0).view(np.int8), [0]))))
    # a span ends with its text: two touching texts are parted by a word number zero
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        text = int(np.searchsorted(begins, start, "right")) - 1
        found[text]["spans"].append({"start": start - int(begins[text]), "end": end - int(begins[text])})
    for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
        found[text]["items"].append(item)

    # the longest match at each place is with a neighbour in suffix order
    at = np.unique(np.concatenate([h[1] for h in hits]))
    if len(at):
        by_rank = n + np.argsort(levels[-1][n:], kind="stable")
        near = np.searchsorted(levels[-1][by_rank], levels[-1][at])
        best, other = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for neighbour in (near - 1, near):
            item = by_rank[np.clip(neighbour, 0, len(by_rank) - 1)]
            equal = np.minimum(common_prefix(levels, at, item),
                               np.minimum(remaining[at], passages.remaining[item - n]))
            better = equal > best
            best[better], other[better] = equal[better], item[better] - n
        text = np.searchsorted(begins, place[at], "right") - 1
        order = np.lexsort((at, -best, text))
        for i in order[np.unique(text[order], return_index=True)[1]].tolist():
            t = int(text[i])
            found[t]["longest"] = {
                "n_words": int(best[i]), "start": int(place[at[i]] - begins[t]),
                "item_id": int(passages.item_of[other[i]]),
                "item_start": int(passages.start_in_item[other[i]])}
    return found


def _merge(old: dict, new: dict) -> dict:
    """Join what two benchmark blocks found in one text."""
    spans = []
    for span in sorted(old["spans"] + new["spans"], key=lambda s: s["start"]):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    longest = max((x["longest"] for x in (old, new) if x["longest"]),
                  key=lambda m: m["n_words"], default=None)
    return {"n_words": new["n_words"], "spans": spans, "longest": longest,
            "items": sorted({*old["items"], *new["items"]})}


def _search(spark: SparkSession, passages: Passages, text: Column, state: Column) -> Column:
    shared = spark.sparkContext.broadcast(passages)

    @F.arrow_udf(STATE_DDL)
    def search(texts: pa.Array, states: pa.Array) -> pa.Array:
        block = shared.value
        number = block.vocabulary.get
        found, shard, size = [], [], 0
        for value in texts:
            words = split_words(value.as_py())
            shard.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                found += search_shard(shard, block)
                shard, size = [], 0
        found += search_shard(shard, block)
        if states.null_count < len(states):
            found = [_merge(old, new) for old, new in zip(states.to_pylist(), found)]
        return pa.array(found, STATE)

    return search(text, state)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      window: int = WINDOW, item_col: str = "item_id",
                      item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc, match): every row of ``docs`` as a struct with the benchmark text it holds.

    ``match`` has the text's number of words, the ``spans`` of words that lie in
    an occurrence of an item's ``window`` consecutive words, the sorted ids of
    those ``items``, and the ``longest`` verbatim match with its places.  Null
    texts have no words; items without words or id match nothing; an empty
    benchmark gives empty matches.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("bigint").alias("id"),
                             F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    out = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(STATE_DDL).alias("match"))
    text = F.col("doc").getField(text_col)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        passages = index_passages([tuple(r) for r in rows], window)
        out = out.select("doc", _search(spark, passages, text, F.col("match")).alias("match"))
        if blocks > 1:
            out = staged(out, "benchmark-matches")
    return out


def hit_words(match: Column) -> Column:
    """Number of words of a text that lie in benchmark passages."""
    return F.aggregate(match["spans"], F.lit(0).cast("bigint"),
                       lambda n, s: n + s["end"] - s["start"])


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    found = benchmark_matches(docs, benchmark, **options)
    return found.where(F.size("match.spans") == 0).select("doc.*")
