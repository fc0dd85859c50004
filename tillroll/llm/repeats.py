"""First occurrences of hashed windows over a whole corpus, and the spans that later ones cover.

Both line and byte de-duplication ask the same question of every window of a text: does an equal
window start earlier? A task sorts the windows of a few megabytes of text at once and sends on
only the first of each, so that a window which a third of all documents share reaches the
shuffle once per chunk, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rolling import as_signed, mix

# What a row says about its window.
OPEN, SETTLED = 0, 1
WINDOW_SCHEMA = "digit long, rest long, key long, lo int, hi int, state int"


_ROW = pa.schema([("digit", pa.int64()), ("rest", pa.int64()), ("key", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32()),
                  ("state", pa.int32())])


def window_rows(key: np.ndarray, lo: np.ndarray, hi: np.ndarray, state: int,
                digit: np.ndarray | None = None, rest: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of ``WINDOW_SCHEMA``. Without digits a row says something final; such rows spread over all tasks."""
    if digit is None:
        digit = rest = mix(key.astype(np.uint64) * np.uint64(2**32) + lo.astype(np.uint64) + np.uint64(state << 56))
    columns = [as_signed(digit), as_signed(rest), key, lo.astype(np.int32), hi.astype(np.int32),
               np.full(len(key), state, dtype=np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_ROW)


def in_key_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch sorted by ``key``, so that earlier rows are earlier documents."""
    key = batch.column("key").to_numpy(zero_copy_only=False)
    return batch if (key[1:] >= key[:-1]).all() else batch.take(pa.array(np.argsort(key, kind="stable")))


def span_fields(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row numbers and fields of a column of span arrays."""
    column = batch.column(name)
    flat = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    return row, {f.name: values.to_numpy(zero_copy_only=False).astype(np.int64)
                 for f, values in zip(flat.type, flat.flatten(), strict=True)}


def merge_spans(key: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unites spans that overlap or touch within a document; rows sorted by ``key, lo``."""
    if not len(key):
        return key, lo, hi
    doc = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]).astype(np.int64)]))
    far = np.int64(1) << 40
    reach = np.maximum.accumulate(hi + doc * far) - doc * far
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (lo[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return key[first], lo[first], reach[np.append(first[1:], len(key)) - 1]


def first_in_chunk(digit: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Marks the first of each equal ``digit, rest``; rows come in document order."""
    order = np.lexsort((rest, digit))
    d, r = digit[order], rest[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (d[1:] != d[:-1]) | (r[1:] != r[:-1])
    first = np.zeros(len(order), dtype=bool)
    first[order[new]] = True
    return first


def covered_by_later(windows: DataFrame) -> DataFrame:
    """Spans ``key, lo, hi`` of all windows that are not the first of their content."""
    same = Window.partitionBy("digit", "rest").orderBy("key", "lo")
    return windows.withColumn("nth", F.row_number().over(same)) \
        .where(f"state = {SETTLED} OR nth > 1").select("key", "lo", "hi")


def spans_by_document(spans: DataFrame) -> DataFrame:
    """One row per document: ``key, spans``, the latter sorted by start."""
    return spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("spans"))
