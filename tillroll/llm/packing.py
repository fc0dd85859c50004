"""Packs tokenised documents into training sequences of fixed length with little padding.

Harmonic packing: a piece whose length lies between capacity/(j+1) and capacity/j belongs to
class j, and every bin of that class takes exactly j pieces. Bins of one class never depend on
another class or another worker, so each task fills its own while it tokenises. Pieces of less
than capacity/16 share bins in the order they come. Since documents may be cut, a long one gives
whole sequences first, then pieces of exact reciprocal lengths, which fill their bins without
padding.

What a task can't fill at its end is at most one open bin per class. These pieces of 64 tasks at
a time are packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rolling import text_chunks
from tillroll.llm.tables import staged
from tillroll.llm.tokens import WordEncoder

CAPACITY = 4096
CLASSES = 16
TASKS_TOGETHER = 64
# A piece stays whole if a bin of its class then wastes at most this share.
WASTE = 0.02


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One per worker process, so that words learned in a task serve the next ones."""
    return WordEncoder(tokenizer_file)


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        j = capacity // rest
        if j >= CLASSES or j * rest >= (1 - WASTE) * capacity:
            pieces.append(rest)
            break
        pieces.append(capacity // (j + 1))
        rest -= pieces[-1]
    return pieces


class _Bins:
    """Fills bins class by class; pieces are (length, row) pairs."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple[int, tuple]]] = {}
        self.filled = {}

    def add(self, length: int, row: tuple) -> list[tuple[int, tuple]]:
        """The pieces of a bin that is now complete, or none."""
        j = min(self.capacity // length, CLASSES)
        pieces = self.open.setdefault(j, [])
        if j < CLASSES:
            pieces.append((length, row))
            if len(pieces) == j:
                self.open[j] = []
                return pieces
            return []
        used = self.filled.get(j, 0)
        if used + length > self.capacity:
            self.open[j], self.filled[j] = [(length, row)], length
            return pieces
        pieces.append((length, row))
        self.filled[j] = used + length
        return []


def _rows(bins: list[tuple[int | None, list[tuple[int, tuple]]]], schema: pa.Schema) -> pa.RecordBatch:
    out = []
    for sequence, pieces in bins:
        offset = 0
        for length, row in pieces:
            out.append((*row, sequence, offset if sequence is not None else None))
            offset += length
    columns = list(zip(*out, strict=True)) if out else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _piece_schema(kind: pa.DataType) -> pa.Schema:
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.schema([("id", kind), *[(n, pa.int64()) for n in names]])


def _tokenise_and_fill(tokenizer_file: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        task, count, bins, schema = TaskContext.get().partitionId(), 0, _Bins(capacity), None
        for part, data, bounds in text_chunks(batches):
            schema = schema or _piece_schema(part.schema.field("id").type)
            ids, sizes = encoder.encode(data, bounds)
            done, at = [], 0
            for doc, n in zip(part.column("id").to_pylist(), sizes.tolist(), strict=True):
                own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                at += n
                start = 0
                for length in cut_lengths(n + 1, capacity):
                    crc = zlib.crc32(own[start:start + length])
                    full = bins.add(length, (doc, start, length, crc, n + 1))
                    if full:
                        done.append((2 * (task * 2**32 + count), full))
                        count += 1
                    start += length
            yield _rows(done, schema)
        if schema:
            yield _rows([(None, pieces) for pieces in bins.open.values()], schema)

    return run


def _fit_leftovers(capacity: int):
    """Best fit, longest piece first, for all leftover pieces of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = [r for b in batches for r in zip(*[c.to_pylist() for c in b.columns[:5]], strict=True)]
        rows.sort(key=lambda r: (-r[2], str(r[0]), r[1], r[3]))
        room: list[tuple[int, int]] = []
        bins: list[list[tuple[int, tuple]]] = []
        for row in rows:
            length = row[2]
            k = bisect_left(room, (length, -1))
            if k == len(room):
                bins.append([(length, row)])
                insort(room, (capacity - length, len(bins) - 1))
            else:
                free, b = room.pop(k)
                bins[b].append((length, row))
                insort(room, (free - length, b))
        task = TaskContext.get().partitionId()
        yield _rows([(2 * (task * 2**32 + i) + 1, pieces) for i, pieces in enumerate(bins)],
                    _piece_schema(batches[0].schema.field("id").type))

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's ids are those of its whole text, then ``end_id``; a null or empty text has just
    that one. ``start`` counts the document's ids before the piece, ``offset`` those before it in
    its sequence; ``ids_crc32`` is of the ids as little-endian unsigned 32-bit numbers. Each id
    lies in exactly one piece. Sequences shorter than ``capacity`` are padded to it, except those
    whose length is a power of two. Rows that repeat an id, or have none, are packed one by one.
    Other columns are ignored; an empty table gives no pieces. ``tokenizer_file`` must be readable
    at the same path on every worker.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    pieces = staged(texts.mapInArrow(_tokenise_and_fill(tokenizer_file, end_id, capacity), schema)
                    .withColumn("task", F.spark_partition_id()), "pieces")
    tasks = pieces.agg(F.max("task")).first()[0] or 0
    left = pieces.where("sequence_id IS NULL").repartition(tasks // TASKS_TOGETHER + 1, F.floor(F.col("task") / TASKS_TOGETHER))
    fitted = left.drop("task").mapInArrow(_fit_leftovers(capacity), schema)
    return pieces.where("sequence_id IS NOT NULL").drop("task").unionByName(fitted).withColumnRenamed("id", id_column)
