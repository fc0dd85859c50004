"""Licence notices in made-up texts: labels by hand, phrase places against a brute-force version."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tillroll.llm.licence_rules import signatures
from tillroll.llm.licences import PHRASES, REACH, find_licences, licence_summary

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}




def test_weightier_signatures_suppress_what_they_cover(spark):
    cases = {
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "GNU Lesser General Public License, version 2.1": "lgpl-2.1,gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "the GNU General Public Licence": "gpl",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "// All\tRights   RESERVED; MIT licence": "mit,reserved",
        "submit licence forms; a general public": "",
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licence_summary(find_licences(table)).collect()}
    assert got == {i: ",".join(sorted(filter(None, v.split(",")))) for i, v in enumerate(cases.values())}


def test_phrases_are_found_wherever_their_words_stand(spark):
    rnd = random.Random(2)
    pieces = ["cc", "by", "CC BY", "general", "public", "license", "General-Public License", "all rights", "reserved",
              "all rights reserved", "cc by cc by", "mit license", "spdx", "ü", "K", "0", "ALL"]
    texts = ["".join(rnd.choice(pieces) + rnd.choice([" ", "\n", ", ", "-", "_", "é "]) for _ in range(rnd.randint(0, 60)))
             for _ in range(80)]
    texts += [None, "", " ", "cc by", "cc by " * 30_000]
    table = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)] * 2, "doc_id long, text string, words string, n_words int")
    got = {tuple(r)[:6] for r in licence_summary(find_licences(table)).collect()}
    expected = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        starts = [k for k, _ in places]
        expected.add((i, len(words), len(places), min(starts, default=None), max(starts, default=None),
                      ",".join(sorted({label for _, label in places}))))
    assert got == expected


def test_signatures_are_well_formed():
    rules = signatures()
    assert len(rules) >= 200 and len({(r.label, r.pattern) for r in rules}) == len(rules)
    for r in rules:
        assert 1 < r.weight <= 100 and len(r.pattern.split(" ")) <= REACH
        assert re.match(rf"{r.keyword}( |\(|$)", r.pattern), r.pattern


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licence_summary(find_licences(empty)).collect() == []
    assert find_licences(empty).withColumn("x", F.lit(1)).columns == ["doc_id", "text", "n_words", "licences", "x"]
