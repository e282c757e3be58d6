"""Licence texts and notices, found by likeness to templates.

Passages of a text are compared with licence templates by the Dice coefficient
of their word bigrams.  Passages are its lines, its paragraphs, the whole, and
runs of as many words as a template has, across line and paragraph breaks, that
begin where the text shares a bigram with the template.

A likeness of at least d needs a share of d / (2 - d) of a template's bigrams, so
a text without any of its rarest remaining ones cannot match; most texts are ruled
out by that.  Everything is a column expression, and texts are read once.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.licence_texts import TEXTS, notices

LEAST_DICE = 0.8
BREAK = "\u00b6"  # stands for a line break among the words

# Words that make a bigram common in any text.
FUNCTION_WORDS = frozenset(
    "a an and any are as at be by for from if in is it not of on or that the this to under with you".split())

# Several templates per licence: its text or passages of it, file headers and notices.
TEMPLATES = TEXTS | notices() | {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MIT-notice": "Released under the MIT License.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-2.0-notice":
        "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-notice":
        "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0-notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0-notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0-notice": "Licensed under CC BY-NC 4.0.",
}


def normalised_words(passage: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs),
                      lambda a, b: F.concat_ws(" ", a, b))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _commonness(pair: str) -> tuple[int, int, str]:
    """Sorts bigrams that are rare in ordinary texts first."""
    return sum(w in FUNCTION_WORDS for w in pair.split()), -len(pair), pair


def _templates(docs: DataFrame, templates: dict[str, str], least_dice: float) -> list[dict]:
    """The bigrams of each template, worked out by the same expression as those of texts.

    ``least`` is the number of bigrams that a match shares at least; every match
    therefore holds one of the ``rare`` ones.
    """
    rows = docs.sparkSession.createDataFrame(list(templates.items()), "name string, text string")
    known = []
    for name, found in rows.select("name", bigrams(normalised_words(F.col("text")))).orderBy("name").collect():
        pairs = sorted(set(found), key=_commonness)
        if pairs:
            least = math.ceil(len(pairs) * least_dice / (2 - least_dice) - 1e-9)
            known.append({"name": name, "place": -len(known), "length": len(found), "least": least,
                          "pairs": pairs, "rare": pairs[:len(pairs) - least + 1]})
    return known


def _own_passages(text: Column) -> Column:
    """(first, last) word numbers of the lines, the paragraphs and the whole; last is exclusive."""
    marked = F.regexp_replace(F.lower(text), r"\r?\n", f" {BREAK} ")
    items = F.filter(F.split(marked, rf"[^\p{{L}}\p{{N}}{BREAK}]+"), lambda w: w != "")

    def between(ends: Column) -> Column:
        return F.zip_with(F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1)), ends,
                          lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    def passages(words: Column) -> Column:
        breaks = F.transform(F.filter(F.transform(words, lambda w, i: F.when(w == BREAK, i)),
                                      lambda i: i.isNotNull()), lambda i, n: i - n)
        return _let(breaks, lambda at: _let(F.size(words) - F.size(at), lambda n: F.array_distinct(F.concat(
            between(F.concat(at, F.array(n))),
            between(F.concat(F.filter(at, lambda b, i: (i > 0) & (F.get(at, i - 1) == b)), F.array(n))),
            F.array(F.struct(F.lit(0).alias("first"), n.alias("last")))))))

    return _let(items, passages)


def _matches(pairs: Column, own: Column, template: Column, least_dice: float) -> Column:
    """Passages of a text that are like one template."""
    size, length, least = F.size(template["pairs"]), template["length"], template["least"]

    def runs(at: Column) -> Column:
        """Runs of the template's length with enough shared bigrams, repeats included."""
        starts = F.filter(at, lambda i, n: F.coalesce(F.get(at, n + least - 1) < i + length, F.lit(False)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("first"), F.least(i + length, F.size(pairs)).alias("last")))

    def scored(passage: Column) -> Column:
        found = F.array_distinct(F.slice(pairs, passage["first"] + 1, passage["last"] - passage["first"]))
        return _let(found, lambda p: _let(F.size(F.array_intersect(p, template["pairs"])), lambda common: F.struct(
            common.alias("common"), (2 * common / (F.size(p) + size)).alias("dice"),
            template["place"].alias("place"), (-passage["first"]).alias("before"),
            passage["last"].alias("last"), template["name"].alias("licence"))))

    shared = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)),
                      lambda i: i.isNotNull())
    lines = F.filter(F.transform(own, lambda w: F.struct(w["first"].alias("first"), (w["last"] - 1).alias("last"))),
                     lambda w: w["last"] - w["first"] >= least)
    return F.filter(F.transform(_let(shared, lambda at: F.concat(runs(at), F.filter(lines, lambda w: F.exists(
        at, lambda i: (i >= w["first"]) & (i < w["last"]))))), scored), lambda m: m["dice"] >= least_dice)


def _apart(matches: Column) -> Column:
    """Of overlapping matches, the one that shares most with its template."""
    none = F.expr("cast(array() as array<struct<common: int, dice: double, place: int, before: int, "
                  "last: int, licence: string>>)")
    return F.aggregate(F.sort_array(matches, asc=False), none, lambda kept, m: F.when(
        F.exists(kept, lambda k: (-k["before"] < m["last"]) & (-m["before"] < k["last"])), kept)
        .otherwise(F.concat(kept, F.array(m))))


def licence_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id",
                    text_col: str = "text", least_dice: float = LEAST_DICE) -> DataFrame:
    """(id, licence, dice, passages): the licences found in each text.

    One row per text and licence with the best coefficient and the number of
    matching passages.  Where matches overlap, as a notice within a licence text
    does, the one with most bigrams in common counts, then the most similar, then
    the first by name.  Null, empty and one-word texts match nothing.
    """
    known = _templates(docs, templates, least_dice)
    if not known:
        return docs.select(F.col(id_col), F.lit("").alias("licence"), F.lit(0.0).alias("dice"),
                           F.lit(0).cast("bigint").alias("passages")).where(F.lit(False))
    # a constant, which Spark works out once
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<name: string, place: int, length: int, "
                        "least: int, pairs: array<string>, rare: array<string>>>")
    rare = sorted({pair for t in known for pair in t["rare"]})

    # Each step works on the elements of an array, so that it is evaluated once
    # per text; as separate columns, the steps would be repeated in every use.
    # Explosions are outer ones, as plain ones test the size of the array first.
    pairs = F.transform(F.transform(F.array(F.col(text_col)), normalised_words), bigrams)
    hits = F.transform(pairs, lambda p: F.struct(
        p.alias("pairs"), F.filter(p, lambda pair: pair.isin(rare)).alias("rare")))
    likely = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.explode_outer(
        F.filter(hits, lambda h: F.size(h["rare"]) > 0)).alias("hit")).where("hit is not null")

    def possible(template: Column) -> Column:
        return F.arrays_overlap(template["rare"], F.col("hit.rare")) & (
            F.size(F.array_intersect(F.col("hit.pairs"), template["pairs"])) >= template["least"])

    found = F.transform(F.filter(F.array(F.filter(table, possible)), lambda ts: F.size(ts) > 0),
                        lambda ts: _let(_own_passages(F.col("text")), lambda own: _apart(F.flatten(F.transform(
                            ts, lambda t: _matches(F.col("hit.pairs"), own, t, least_dice))))))
    best = likely.select("id", F.explode_outer(F.flatten(found)).alias("best")).where("best is not null")
    return (best.groupBy("id", F.col("best.licence").alias("licence"))
            .agg(F.max("best.dice").alias("dice"), F.count("*").alias("passages"))
            .select(F.col("id").alias(id_col), "licence", "dice", "passages"))
