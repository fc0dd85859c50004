"""Removes passages of lines that already occurred earlier in the corpus.

Every three consecutive lines of a document are one window, so windows overlap. A window whose
lines stand in the same order earlier (in a document with a smaller id, or further up) is
repeated, and its lines go; overlapping repeated windows merge into one removed passage. Single
lines that recur in other surroundings stay.

A line may be a paragraph, and a shared passage then holds no three whole lines. So three
consecutive sentences are a window too, if they have enough words to be no mere phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.repeats import (OPEN, SETTLED, WINDOW_SCHEMA, covered_by_later, first_in_chunk, in_key_order,
                                  merge_spans, span_fields, spans_by_document, window_rows)
from tillroll.llm.rolling import RangeHasher, mix, ranges, text_chunks
from tillroll.llm.shingles import word_bounds
from tillroll.llm.tables import keyed

LINES = 3
# Fewest words in a window of sentences; whole lines are compared however short they are.
WORDS = 15
ADDED = ["n_lines", "n_removed_lines"]


def sentence_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all sentences, how many each document has, and which of them begin a line.

    A sentence ends at a line break, or at a space after a full stop, exclamation or question mark;
    neither belongs to it. An empty document has a single empty sentence.
    """
    is_break, stop = data == 10, (data == 46) | (data == 33) | (data == 63)
    edge, inside = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data), dtype=bool)
    edge[bounds] = True
    inside[1:-1] = (data[1:-1] == 32) & stop[:-2] & ~is_break[2:] & ~edge[1:-2] & ~edge[2:-1]
    breaks = np.flatnonzero(is_break | inside)
    per_doc = np.diff(np.searchsorted(breaks, bounds)) + 1
    first = np.cumsum(per_doc) - per_doc
    start, end = np.empty(per_doc.sum(), dtype=np.int64), np.empty(per_doc.sum(), dtype=np.int64)
    is_first, is_last, opens = (np.zeros(len(start), dtype=bool) for _ in range(3))
    is_first[first], is_last[first + per_doc - 1] = True, True
    start[is_first], start[~is_first] = bounds[:-1], breaks + 1
    end[is_last], end[~is_last] = bounds[1:], breaks
    opens[is_first], opens[~is_first] = True, is_break[breaks]
    return start, end, per_doc, opens


def _runs(per_doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and first item of every ``length`` consecutive items within a document."""
    n = np.maximum(per_doc - length + 1, 0)
    return np.repeat(np.arange(len(n)), n), ranges(np.cumsum(per_doc) - per_doc, n)


def _line_windows(lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_chunks(map(in_key_order, batches)):
            start, end, per_doc, opens = sentence_bounds(data, bounds)
            first, hasher = np.cumsum(per_doc) - per_doc, RangeHasher(data)

            def hashed(at: np.ndarray, start: np.ndarray, end: np.ndarray, hasher: RangeHasher = hasher) -> np.ndarray:
                item = mix(hasher.raw(start, end) + (end - start).astype(np.uint64))
                out = np.zeros((2, len(at)), dtype=np.uint64)
                for k in range(lines):
                    out = np.stack([mix(out[0] * np.uint64(3) + item[at + k]), mix(out[1] + item[at + k] * np.uint64(2 * k + 5))])
                return out

            word = word_bounds(data, bounds)[0]
            doc, at = _runs(per_doc, lines)
            enough = np.searchsorted(word, end[at + lines - 1]) - np.searchsorted(word, start[at]) >= WORDS
            short = np.zeros(len(start) + 1, dtype=np.int64)
            short[at[~enough] + 1] = 1
            short = np.cumsum(short)
            doc, at = doc[enough], at[enough]
            # Whole lines are windows of their own where their sentences don't cover them.
            begin = np.flatnonzero(opens)
            finish = np.append(begin[1:], len(start))
            line_doc, line = _runs(np.add.reduceat(opens, first, dtype=np.int64), lines)
            lo, hi = begin[line], finish[line + lines - 1]
            line_start, line_end = start[begin], end[finish - 1]
            filled = np.any([line_end[line + k] > line_start[line + k] for k in range(lines)], axis=0)
            own = filled & (short[hi - lines + 1] > short[lo])
            digit, rest = np.concatenate([hashed(at, start, end), hashed(line[own], line_start, line_end)], axis=1)
            doc, lo, hi = (np.concatenate(x) for x in ((doc, line_doc[own]), (at, lo[own]), (at + lines, hi[own])))
            if not len(doc):
                continue
            order = np.argsort(lo, kind="stable")
            doc, lo, hi, digit, rest = (x[order] for x in (doc, lo, hi, digit, rest))
            key, lo, hi = part.column("key").to_numpy(zero_copy_only=False)[doc], lo - first[doc], hi - first[doc]
            new = first_in_chunk(digit, rest)
            yield window_rows(key[new], lo[new], hi[new], OPEN, digit[new], rest[new])
            yield window_rows(*merge_spans(key[~new], lo[~new], hi[~new]), SETTLED)

    return run


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, bounds in text_chunks(batches):
        start, end, per_doc, opens = sentence_bounds(data, bounds)
        first = np.cumsum(per_doc) - per_doc
        row, f = span_fields(part, "spans")
        doc, lo, hi = merge_spans(row, f["lo"], f["hi"])
        gone = np.zeros(len(start), dtype=bool)
        gone[ranges(first[doc] + lo, hi - lo)] = True
        line = np.cumsum(opens)
        touched = opens & np.logical_or.reduceat(gone, np.flatnonzero(opens))[line - 1]
        n_lines, removed = (np.add.reduceat(x, first, dtype=np.int64) for x in (opens, touched))
        texts = part.column("text").to_pylist()
        for i in np.flatnonzero(removed):
            left = first[i] + np.flatnonzero(~gone[first[i]:first[i] + per_doc[i]])
            marks = [b"", *(b" " if same else b"\n" for same in line[left[1:]] == line[left[:-1]])]
            texts[i] = b"".join(m + data[a:b].tobytes() for m, a, b in zip(marks, start[left], end[left], strict=False)).decode()
        yield pa.RecordBatch.from_arrays([part.column("rest"), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(removed)],
                                         names=["rest", "text", "n_lines", "n_removed_lines"])


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          lines: int = LINES) -> DataFrame:
    """The documents with repeated passages removed from their texts, plus ``n_lines`` and ``n_removed_lines``.

    All rows and columns stay, in order; an input column named like one of the two counts is
    replaced. A line that goes in part counts as removed. Lines and sentences are compared byte for
    byte. Windows of blank lines only don't count. Texts of fewer than ``lines`` sentences stay as
    they are, as do null texts (null, with one line). A text of which every line goes becomes empty. Rows that repeat an id are documents of their own,
    ordered by text. An empty table gives an empty result.
    """
    columns = [c for c in documents.columns if c not in ADDED]
    rows = keyed(documents.select(*[F.col(f"`{c}`") for c in columns]), id_column, text_column)
    text = F.col("row")[text_column].cast("string")
    windows = rows.select("key", text.alias("text")).mapInArrow(_line_windows(lines), WINDOW_SCHEMA)
    spans = spans_by_document(covered_by_later(windows))
    others = [c for c in columns if c != text_column]
    kind = T.StructType([T.StructField(f"c{i}", documents.schema[c].dataType) for i, c in enumerate(others)])
    none = F.array().cast("array<struct<lo:int,hi:int>>")
    found = rows.join(spans, "key", "left").select(
        F.struct(*[F.col("row")[c].alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"), text.alias("text"),
        F.coalesce("spans", none).alias("spans"))
    out = found.mapInArrow(_drop_lines, T.StructType([
        T.StructField("rest", kind), T.StructField("text", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in ADDED]]))
    place = {c: F.col("rest")[f"c{i}"] for i, c in enumerate(others)} | {text_column: F.col("text")}
    return out.select(*[place[c].alias(c) for c in columns], *ADDED)
