"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a longest possible stretch of consecutive words that repeats with its
smallest period at least four times, and has six words or more.  Runs are found
in two steps:

* Recursive frequency splitting.  Every word of a run occurs in it at least four
  times.  A word that occurs less often within its segment (at first the whole
  text) belongs to no run and splits the segment.  The parts are counted again
  until no word is too rare; most of a text is gone by then.
* A lag scan of what is left.  For every lag, only each lag-th word is compared
  with the next one: a run of that period shows three equal pairs in a row.
  Only there are all words compared.  Lags rise, so a stretch that lies within a
  run already found has a smaller period and is passed over.

Both steps work on many texts at once, and take about n log n steps for n words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
CHARS_AT_ONCE = 4 << 20  # text searched together, unless one text has more


def splits(codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the segments in which every word is frequent enough for a run.

    ``codes`` numbers the words, ``texts`` the text that each of them stands in.
    """
    place, segment = np.arange(len(codes)), texts
    starts, ends = [], []
    while len(place):
        # words of one segment and code lie together in this order
        _, kind, count = np.unique(segment * (codes.max() + 1) + codes[place],
                                   return_inverse=True, return_counts=True)
        rare = count[kind] < LEAST_REPEATS
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        length = np.diff(first, append=len(place))
        stable = ~np.logical_or.reduceat(rare, first)
        starts.append(place[first[stable]])
        ends.append(starts[-1] + length[stable])

        place = place[~rare & ~np.repeat(stable, length)]
        breaks = np.diff(place, prepend=-2) != 1
        breaks[1:] |= texts[place[1:]] != texts[place[:-1]]
        segment = np.cumsum(breaks)
        long = np.bincount(segment, minlength=1)[segment] >= LEAST_WORDS
        place, segment = place[long], segment[long]
    return np.concatenate([*starts, []]).astype(np.int64), np.concatenate([*ends, []]).astype(np.int64)


def equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    done, step, size = 0, 64, min(len(one), len(other))
    while done < size:
        stop = min(done + step, size)
        different = one[done:stop] != other[done:stop]
        if different.any():
            return done + int(different.argmax())
        done, step = stop, 4 * step
    return size


def lag_scan(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run within the segments, as rows."""
    longest_first = np.argsort(starts - ends, kind="stable")
    starts, ends = starts[longest_first], ends[longest_first]
    length = ends - starts
    bounds = np.append(0, np.cumsum(length + 1))  # each segment is followed by a word of its own
    line = -1 - np.arange(bounds[-1])
    offset = np.repeat(starts - bounds[:-1], length)
    here = np.delete(np.arange(bounds[-1]), bounds[1:] - 1)
    line[here] = codes[here + offset]

    reach = np.zeros(len(line), np.int64)  # where the known run ends that reaches furthest
    runs = []
    for lag in range(1, int(length.max(initial=0)) // LEAST_REPEATS + 1):
        least = max(LEAST_WORDS, LEAST_REPEATS * lag)
        sample = line[:bounds[np.searchsorted(-length, -least, "right")]:lag]
        same = sample[1:] == sample[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * lag
        searched = -1
        for i in hits[reach[hits] <= hits + 3 * lag].tolist():
            if i < searched:
                continue
            ahead = equal_ahead(line[i:], line[i + lag:])
            start = i - equal_ahead(line[:i][::-1], line[lag:i + lag][::-1])
            searched, end = i + ahead, i + ahead + lag
            if end - start >= least and reach[start] < end:
                runs.append((start, end - start, lag))
                np.maximum(reach[start:end], end, out=reach[start:end])
    found = np.array(runs, np.int64).reshape(-1, 3)
    segment = np.searchsorted(bounds, found[:, 0], "right") - 1
    found[:, 0] += starts[segment] - bounds[segment]
    return found


def runs_of_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of some texts, given as words: rows (start, length, period), and
    the number of each row's text.  Rows are in order of text, start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    runs = lag_scan(codes, *splits(codes, text))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(sizes) - sizes)[owner]
    return runs, owner


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that stay when every run is cut down to its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def repeats(text: Column) -> Column:
    """Struct of ``runs`` (start, length, period, in words from 0) and ``collapsed``.

    ``collapsed`` is the text with each run cut down to its first period, its words
    joined by single spaces.  Words are runs of anything but ASCII white space.
    A null or empty text has no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        counts, rows, collapsed = np.zeros(len(texts) + 1, np.int64), [], []

        def finish(first: int, group: list[list[bytes]]) -> None:
            runs, owner = runs_of_texts(group)
            rows.append(runs)
            counts[first + 1:first + 1 + len(group)] = np.bincount(owner, minlength=len(group))
            bounds = np.searchsorted(owner, np.arange(len(group) + 1))
            for words, low, high in zip(group, bounds, bounds[1:]):
                kept = without_repeats(words, runs[low:high]) if high > low else words
                collapsed.append(b" ".join(kept))

        first, group, size = 0, [], 0
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            group.append(words)
            size += sum(map(len, words))
            if size > CHARS_AT_ONCE:
                finish(first, group)
                first, group, size = first + len(group), [], 0
        finish(first, group)
        fields = np.concatenate(rows)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in fields.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search(text)
