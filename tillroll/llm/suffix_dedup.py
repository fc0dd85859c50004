"""Removes byte strings that already occurred earlier in the corpus.

Every byte covered by a string of ``width`` bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) goes. The method is a depth-limited radix sort of
suffixes: no order beyond ``width`` bytes matters, and each pass sorts by one more digit and
drops the groups that hold a single suffix.

1. First digit: 32 bytes. Only suffixes at anchors take part, the positions whose 32-byte hash is
   the smallest of some ``width``-byte window around them. Equal windows have equal anchors, so no
   repeated window is missed, and about one position in 35 is sorted.
2. Second digit: all that a window through the anchor could reach to both sides. Later suffixes
   of such a group are repeated as a whole.
3. Last digit: where a first digit has several continuations, the windows themselves, through
   their full width. Equal groups are exactly the repeated windows.

Digits are compared by 64-bit hashes, in later passes only within an equal first digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.repeats import (OPEN, SETTLED, WINDOW_SCHEMA, covered_by_later, first_in_chunk, in_key_order,
                                  merge_spans, span_fields, spans_by_document, window_rows)
from tillroll.llm.rolling import RangeHasher, mix, ranges, text_chunks
from tillroll.llm.tables import keyed, staged

WIDTH = 100
DIGIT = 32
# States of an anchor, whose place is its row's ``lo``: its digit is known to continue in several
# ways; look at its windows; all that its windows can reach is repeated.
SEVERAL, PROBE, REPEATED = 2, 3, 4
# The last pass sorts this many shares of the windows one after another, so that only one share
# at a time needs room on the disks.
TURNS = 3


def _sliding(op: np.ufunc, a: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every run of ``width`` values, by doubling."""
    done = 1
    while done * 2 <= width:
        a = op(a[:-done], a[done:])
        done *= 2
    return op(a[:len(a) - (width - done)], a[width - done:]) if done < width else a


def _lowest(hasher: RangeHasher, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for every position, and the lowest one in every window (0 if it crosses documents)."""
    value = (mix(hasher.every(DIGIT)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    reach = width - DIGIT + 1
    lowest = _sliding(np.minimum, value, reach)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(lowest)]
    lowest[np.arange(len(lowest)) + width > ends] = 0
    return value, lowest


def anchors(hasher: RangeHasher, bounds: np.ndarray, width: int) -> np.ndarray:
    """Positions that some window of ``width`` bytes inside one document selects."""
    if bounds[-1] < width:
        return np.zeros(0, dtype=np.int64)
    value, lowest = _lowest(hasher, bounds, width)
    reach = width - DIGIT + 1
    around = np.zeros(len(lowest) + 2 * (reach - 1), dtype=np.uint32)
    around[reach - 1:reach - 1 + len(lowest)] = lowest
    return np.flatnonzero(_sliding(np.maximum, around, reach) == value)


def windows_of(chosen: np.ndarray, hasher: RangeHasher, bounds: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows that select one of the ``chosen`` anchors."""
    value, lowest = _lowest(hasher, bounds, width)
    reach = width - DIGIT + 1
    start = ranges(np.maximum(chosen - reach + 1, 0), np.minimum(chosen + 1, reach))
    own = np.repeat(value[chosen], np.minimum(chosen + 1, reach))
    inside = start < len(lowest)
    wanted = np.zeros(len(lowest), dtype=bool)
    wanted[start[inside][lowest[start[inside]] == own[inside]]] = True
    return np.flatnonzero(wanted)


def _anchor_rows(width: int):
    """First and second digits of all anchors; per chunk one open row for each first digit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_chunks(map(in_key_order, batches)):
            hasher = RangeHasher(data)
            at = anchors(hasher, bounds, width)
            if not len(at):
                continue
            doc = np.searchsorted(bounds, at, side="right") - 1
            lo = np.maximum(bounds[doc], at - (width - DIGIT))
            hi = np.minimum(bounds[doc + 1], at + width)
            digit = mix(hasher.raw(at, at + DIGIT))
            rest = mix(hasher.raw(lo, hi) + mix((at - lo).astype(np.uint64) * np.uint64(1024) + (hi - at).astype(np.uint64)))
            key = part.column("key").to_numpy(zero_copy_only=False)[doc]
            lo, hi, place = lo - bounds[doc], hi - bounds[doc], at - bounds[doc]

            order = np.lexsort((rest, digit))
            d, r = digit[order], rest[order]
            new_digit = np.ones(len(order), dtype=bool)
            new_digit[1:] = d[1:] != d[:-1]
            new_rest = new_digit.copy()
            new_rest[1:] |= r[1:] != r[:-1]
            group = np.cumsum(new_digit) - 1
            several = np.bincount(group, weights=new_rest)[group] > 1
            state = np.where(new_rest, np.where(several, PROBE, OPEN), SETTLED)

            is_open = state == OPEN
            flag = new_digit & several
            o = order[is_open]
            yield window_rows(key[o], place[o], place[o], OPEN, digit[o], rest[o])
            f = order[flag]
            yield window_rows(key[f], place[f], place[f], SEVERAL, digit[f], rest[f])
            s = np.sort(order[state == SETTLED])
            yield window_rows(*merge_spans(key[s], lo[s], hi[s]), SETTLED)
            s = order[state == PROBE]
            yield window_rows(key[s], place[s], place[s], PROBE)

    return run


def _resolve_anchors(rows: DataFrame) -> DataFrame:
    """Settled spans, repeated anchors, and anchors whose windows to look at: ``key, lo, hi, state``."""
    digit = Window.partitionBy("digit")
    same = Window.partitionBy("digit", "rest").orderBy("key", "lo", "state")
    return rows.withColumn("nth", F.row_number().over(same)) \
        .withColumn("several", (F.max("state").over(digit) == SEVERAL) | (F.min("rest").over(digit) != F.max("rest").over(digit))) \
        .withColumn("state", F.when(F.col("state") != OPEN, F.col("state")).when(F.col("nth") > 1, REPEATED)
                    .when(F.col("several"), PROBE).otherwise(OPEN)) \
        .where(F.col("state").isin(SETTLED, PROBE, REPEATED)).select("key", "lo", "hi", "state")


def _window_rows(width: int, turn: int):
    """Windows at the probed anchors whose digit belongs to this turn; settled spans pass in the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_chunks(batches):
            row, f = span_fields(part, "spans")
            key = part.column("key").to_numpy(zero_copy_only=False)
            again, look = f["state"] == REPEATED, f["state"] == PROBE
            lo = np.where(again, np.maximum(f["lo"] - (width - DIGIT), 0), f["lo"])
            hi = np.where(again, np.minimum(f["lo"] + width, np.diff(bounds)[row]), f["hi"])
            done = np.flatnonzero(~look)
            done = done[np.lexsort((lo[done], row[done]))]
            if turn == 0:
                yield window_rows(*merge_spans(key[row[done]], lo[done], hi[done]), SETTLED)
            if not look.any():
                continue
            hasher = RangeHasher(data)
            at = windows_of(bounds[row[look]] + f["lo"][look], hasher, bounds, width)
            half = width // 2
            # 96 bits tell windows apart; the shuffle of these rows is the largest of all.
            digit, rest = mix(hasher.raw(at, at + half)), mix(hasher.raw(at + half, at + width)) >> np.uint64(32)
            now = digit % np.uint64(TURNS) == turn
            at, digit, rest = at[now], digit[now], rest[now]
            doc = np.searchsorted(bounds, at, side="right") - 1
            lo = at - bounds[doc]
            new = first_in_chunk(digit, rest)
            key = key[doc]
            yield window_rows(key[new], lo[new], lo[new] + width, OPEN, digit[new], rest[new])
            yield window_rows(*merge_spans(key[~new], lo[~new], lo[~new] + width), SETTLED)

    return run


def repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Byte spans to remove from each document: ``key, spans`` (sorted, may overlap).

    ``documents`` has a unique long ``key`` in the order that decides which occurrence is first,
    and ``text``; its other columns are ignored. Documents without a repeated string have no row. Strings are judged on the
    input, not on what is left, and never cross documents.
    """
    found = _resolve_anchors(documents.select("key", "text").mapInArrow(_anchor_rows(width), WINDOW_SCHEMA))
    by_document = staged(
        found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "state"))).alias("spans")), "anchors")
    look = documents.select("key", "text").join(by_document, "key").sortWithinPartitions("key")
    turns = [staged(covered_by_later(look.mapInArrow(_window_rows(width, t), WINDOW_SCHEMA)), "spans") for t in range(TURNS)]
    return spans_by_document(reduce(DataFrame.unionByName, turns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, bounds in text_chunks(batches):
        row, f = span_fields(part, "spans")
        doc, lo, hi = merge_spans(row, f["lo"], f["hi"])
        removed = np.bincount(doc, weights=hi - lo, minlength=part.num_rows).astype(np.int64)
        keep = np.ones(len(data), dtype=bool)
        keep[ranges(bounds[doc] + lo, hi - lo)] = False
        kept = data[keep]
        ends = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
        texts = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(np.diff(bounds)), pa.array(removed),
             pa.array(np.bincount(doc, minlength=part.num_rows)),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(texts, pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = WIDTH) -> DataFrame:
    """What each document keeps once strings seen earlier in the corpus are removed.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes, which may end inside a
    character). A null text is empty; texts shorter than ``width`` bytes keep everything. Rows
    that repeat an id are documents of their own, ordered by text; of equal rows the first keeps
    its text. Other columns are ignored. An empty table gives an empty result.
    """
    texts = keyed(documents, id_column, text_column).select(
        "key", F.coalesce(F.col("row")[text_column].cast("string"), F.lit("")).alias("text"),
        F.col("row")[id_column].alias("id"))
    none = F.array().cast("array<struct<lo:int,hi:int>>")
    found = texts.join(repeated_spans(texts, width), "key", "left") \
        .select("id", "text", F.coalesce("spans", none).alias("spans"))
    kind = documents.schema[id_column].dataType.simpleString()
    return found.mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string, kept binary").withColumnRenamed("id", id_column)
