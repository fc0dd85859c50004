"""De-duplication of bytes, lines and documents against brute force on small corpora that the tests build."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import BLOCK, block_pairs, drop_near_duplicates, near_duplicates
from tillroll.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, key string"


def corpus(seed: int = 1) -> list[tuple[int, str | None, str]]:
    """Made-up texts: copies, near copies, shared passages, repeats inside a text, and odd ones."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rnd.choice(words) + rnd.choice("   \n") for _ in range(n))

    base, passage = prose(150), prose(30)
    texts: list[str | None] = [base, base, None, "", "  \n\n\n\n ", "one", "one", "a" * 500, passage * 5]
    for _ in range(25):
        near = base.split(" ")
        for _ in range(rnd.randint(1, 4)):
            near[rnd.randrange(len(near))] = rnd.choice(words)
        texts.append(" ".join(near))
        texts.append(prose(rnd.randint(0, 60)) + passage + prose(20))
    rnd.shuffle(texts)
    return [(3 * i, t, "x") for i, t in enumerate(texts)]


def test_repeated_strings_match_brute_force(spark):
    rows, seen, expected = corpus(), set(), {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        expected[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept)
    out = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in out} == expected


def test_repeated_lines_match_brute_force(spark):
    rows, seen, expected = corpus(2), set(), {}
    for doc, text, _ in rows:
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if any(window) and window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        left = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        expected[doc] = (text if text is None else left, len(lines), len(gone), "x")
    out = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert out.columns == ["doc_id", "text", "key", "n_lines", "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines, r.key) for r in out.collect()} == expected


def test_repeated_sentences_within_long_lines_go(spark):
    """Made-up paragraphs of one line each that share three sentences, and two that share a short phrase."""
    def prose(name: str, n: int) -> str:
        return " ".join(f"{name} sentence {i} of nine words in all here." for i in range(n))

    shared = prose("shared", 3)
    rows = [(1, f"{prose('a', 2)} {shared} {prose('b', 2)}", "x"), (2, f"{prose('c', 2)} {shared} {prose('d', 1)}\nend", "x"),
            (3, shared.replace(". ", ".\n"), "x"), (4, "No. No. No. One", "x"), (5, "No. No. No. Two", "x")]
    out = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (rows[0][1], 1, 0), 2: (f"{prose('c', 2)} {prose('d', 1)}\nend", 2, 1), 3: ("", 3, 3),
                   4: (rows[3][1], 1, 0), 5: (rows[4][1], 1, 0)}


def shingles(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark):
    rows = corpus(3)
    sets, root = {d: shingles(t) for d, t, _ in rows}, {d: d for d, _, _ in rows}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {d: (len(sets[d]), find(d)) for d in sets}
    assert len({find(d) for d in sets}) < len(rows) - 10
    assert {r.doc_id for r in drop_near_duplicates(documents).collect()} == {find(d) for d in sets}


def test_rows_sent_for_an_outsider_grow_with_the_copies(spark):
    sent = []
    for copies in (4_000, 16_000):
        region = spark.range(copies + 1).selectExpr("7L AS region", "0 AS place", "id AS key", f"if(id = {copies}, 1L, 0L) AS `group`")
        rows = block_pairs(region).collect()
        pairs = {(r.low, r.high) for r in rows if r.key == copies}
        # Every copy meets the outsider once.
        assert all((r.low, r.high) in pairs for r in rows) and len({r.key for r in rows}) == copies + 1
        sent.append(len(rows))
        assert sent[-1] <= copies + 2 + copies // BLOCK + 1
    assert sent[1] < 4.1 * sent[0]


def test_near_duplicates_in_a_crowd_just_below_the_threshold(spark):
    """Made-up texts of one template: any two share 192 of 226 shingles, and each planted pair 193 of 225."""
    template, rows = " ".join(f"w{i}" for i in range(196)), []
    for i in range(3000):
        pair = i // 2 if i < 120 else i + 5000
        rows.append((i, f"{template} p{pair} " + " ".join(f"d{i}x{k}" for k in range(16)), "x"))
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 if i < 120 else i for i in range(3000)}


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_repeated_lines, near_duplicates])
def test_repeated_and_missing_ids_and_empty_tables(spark, operator):
    text = "\n".join("some words that make up a line of this text number " + str(i) for i in range(9))
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "x"), (None, None, None), (1, "other", "y")]
    out = operator(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = defaultdict(int)
    for r in out:
        counts[r.doc_id] += 1
    assert counts == {1: 3, None: 2}
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
