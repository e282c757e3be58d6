"""Licence likeness against the Dice coefficient worked out in Python."""

from __future__ import annotations

import random
import re

import pytest

from rows import odd_documents, prose

from marquee.llm.licences import TEMPLATES, licence_matches


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def pairs(words):
    return set(zip(words, words[1:]))


def best_licence(text, line):
    """The match with most shared bigrams: the line or any run as long as a template."""
    words, best = words_of(text), (0, 0, 0, None)
    for place, (name, template) in enumerate(sorted(TEMPLATES.items())):
        known, length = pairs(words_of(template)), len(words_of(template))
        if 3 * len(known & pairs(words)) < 2 * len(known):
            continue  # too few to reach 0.8 anywhere
        for run in [words_of(line)] + [words[i:i + length] for i in range(len(words))]:
            found = pairs(run)
            common = len(found & known)
            dice = 2 * common / (len(found) + len(known))
            if dice >= .8:
                best = max(best, (common, dice, -place, name))
    return best


def test_likeness_equals_brute_force(spark):
    rng = random.Random(9)
    passages = [prose(rng, 8)]
    for text in TEMPLATES.values():
        words = text.split()
        for changes in (0, 1, len(words) // 12, len(words) // 4):
            edited = list(words)
            for i in rng.sample(range(len(words)), changes):
                edited[i] = prose(rng, 1)
            passages.append(" ".join(edited))
    texts = [f"{prose(rng, 300)}\n{p.upper()}\n{prose(rng, 30)}" for p in passages]
    found = {}
    for r in licence_matches(odd_documents(spark, texts)).collect():
        found.setdefault(r.doc_id, {})[r.licence] = r.dice
    for i, passage in enumerate(passages):
        _, dice, _, name = best_licence(texts[i], passage)
        if name:
            assert found[i][name] == pytest.approx(dice)
        else:
            assert i not in found


def test_texts_of_several_lines_and_odd_rows(spark):
    mit = TEMPLATES["MIT"]
    texts = [mit, prose(random.Random(1), 50) + "\n\n" + mit + "\n\nend", "", None, "Licensed", "x " * 5000,
             "Licensed under CC BY 4.0.\nReleased under the MIT License."]
    rows = licence_matches(odd_documents(spark, texts)).collect()
    assert {(r.doc_id, r.licence) for r in rows} == {
        (0, "MIT"), (1, "MIT"), (6, "CC-BY-4.0-notice"), (6, "MIT-notice")}
    assert licence_matches(odd_documents(spark, texts).limit(0)).count() == 0
    assert licence_matches(odd_documents(spark, texts), {}).count() == 0


def test_licences_within_longer_texts(spark):
    rng = random.Random(4)
    mit = TEMPLATES["MIT"]
    paragraphs = re.sub(r"(The above copyright|THE\s+SOFTWARE IS PROVIDED)", r"\n\n\1", mit)
    assert len(paragraphs.split("\n\n")) == 3
    texts = [f"{prose(rng, 400)}\n\n{paragraphs}\n\n{prose(rng, 400)}",
             f"{prose(rng, 40)} {paragraphs} {paragraphs} {prose(rng, 40)}",
             "Read the docs first. Released under the MIT License. Contact us for help."]
    rows = {(r.doc_id, r.licence, r.dice, r.passages) for r in
            licence_matches(odd_documents(spark, texts[1:] + texts[:1])).collect()}
    assert rows == {(0, "MIT", 1.0, 4), (1, "MIT-notice", 1.0, 1), (2, "MIT", 1.0, 1)}


WORDINGS = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "This project is licensed under the MIT License": "MIT",
    "Code is available under the terms of the BSD 3-Clause License.": "BSD-3-Clause",
    "Distributed under the GNU Lesser General Public License, version 2.1, or later": "LGPL-2.1",
    "It is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
    "Data under the Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
    "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU "
    "General Public License as published by\nthe Free Software Foundation; either version 2 of the License, "
    "or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be "
    "useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE.  See the\nGNU General Public License for more details.": "GPL-2.0",
    "This is free and unencumbered software released into the public domain.\n\n" + TEMPLATES["Unlicense"][72:]:
        "Unlicense",
    "We use the word license, and the software, under the terms of our contract.": None,
}


def test_usual_wordings(spark):
    found = {r.doc_id: r.licence for r in licence_matches(odd_documents(spark, list(WORDINGS))).collect()}
    for i, (text, licence) in enumerate(WORDINGS.items()):
        assert (found.get(i) or "none").startswith(licence or "none"), (text, found.get(i))
