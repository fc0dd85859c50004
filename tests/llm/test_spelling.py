"""Spelling variants against a brute-force version over made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm import spelling
from tillroll.llm.spelling import spelling_variants

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1:] == short for i in range(len(longer)))


def brute_force(texts, times=5):
    counts = Counter(w.translate(ASCII_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    partners = {w: sorted((o for o in words if near(w, o)), key=lambda o: (-words[o], o)) for w in words}
    form = {w: p[0] if p and words[p[0]] >= times * words[w] else None for w, p in partners.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(partners[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts(with_long_words: bool):
    rnd = random.Random(5)
    stems = ["".join(rnd.choice("abé") for _ in range(rnd.randint(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rnd.choice([5, 30, 200])
        for _ in range(rnd.randint(0, 4)):
            i = rnd.randrange(len(stem))
            slip = rnd.choice([stem[:i] + stem[i + 1:], stem[:i] + "c" + stem[i:], stem[:i] + "d" + stem[i + 1:]])
            words += [slip] * rnd.choice([4, 5, 6, 40])
    # A chain of forms, capital letters, and letters that only count as they are written.
    words += ["chains"] * 5 + ["chainso"] * 25 + ["chainsoo"] * 125 + ["Chains", "ÉTUDES", "Études"] * 6
    long = "x" * 40_000
    words += ([long] * 5 + [long + "y"] * 25) * with_long_words
    rnd.shuffle(words)
    return [" ".join(words[i::7]) + ". 12" for i in range(7)] + [None, "", "-", "one\ntwo"]


def test_variants_equal_brute_force(spark):
    texts = made_up_texts(with_long_words=True)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {tuple(r) for r in spelling_variants(table).collect()}
    assert got == brute_force(texts)
    assert spelling_variants(table.limit(0)).collect() == []


def test_large_tiles_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 9)
    monkeypatch.setattr(spelling, "GROUP_WORDS", 200)
    texts = made_up_texts(with_long_words=False) + ["abcabc abcabd abcabe abcabf"] * 9
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {tuple(r) for r in spelling_variants(table).collect()} == brute_force(texts)
