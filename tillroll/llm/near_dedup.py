"""Finds documents that share nearly all their word shingles, and groups them.

An LSH forest: every document has 256 one-byte MinHash values. Rotated to 32 different starting
points they give 32 orders of all documents. In each order documents that agree on the first six
values form a region. The comparison of whole signatures leaves few pairs, and these are confirmed
on the full shingle sets.

The forest is searched twice. First each document is paired only with the most similar of the 64
neighbours before it, in a few orders; that is enough to join most of a dense group. Then every
region is compared as a whole, but for documents already in one group, where another link changes
nothing. So a group of thousands of near copies costs a few confirmed pairs per document.

Thousands of texts from one template may all lie just below the threshold, with a few true pairs
among them. Such a crowded region is cut into blocks, and each pair of blocks is a task of its own
that also confirms its pairs and returns only links that join something. Members of the largest
group are compared with the others alone. So a few texts beside thousands of near copies cost about
a row per copy, while the time for a crowd of unlike texts grows with its square, spread over tasks.

Documents with equal shingle sets count once until the end, so thousands of copies cost one
signature. No pair of a group is emitted unless its signatures agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rolling import as_signed, mix, ranges, text_chunks
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.tables import keyed, staged
from tillroll.operators.graph import connected_components

VALUES = 256
ORDERS = 32
PREFIX = 6
NEIGHBOURS = 64
# Documents per block of a crowded region.
BLOCK = 1024
# The first search takes the best neighbour in every eighth order.
FIRST_ORDERS = range(0, ORDERS, 8)
# Estimates this many standard errors below the threshold are still confirmed on full sets.
SLACK = 4.0
# Keys sent to every worker at once: 8 bytes each, so at most 16 MB.
BROADCAST_KEYS = 2_000_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

# Of the eight values from an order's starting point on, those of its prefix, as flags in one word.
_SAME_PREFIX = np.array([1] * PREFIX + [0] * (VALUES // ORDERS - PREFIX), dtype=np.uint8).view(np.uint64)[0]


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, one row each, reduced to a byte."""
    starts = np.cumsum(counts) - counts
    short = (hashes >> np.uint64(8)).astype(np.uint32)
    out = np.empty((VALUES, len(counts)), dtype=np.uint8)
    for k, m in enumerate(_MULTIPLIERS):
        h = short * m
        h ^= h >> np.uint32(15)
        low = np.minimum.reduceat(h, starts)
        out[k] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out.T


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_chunks(batches):
            hashes, counts = shingle_sets(data, bounds, words)
            has = counts > 0
            starts = (np.cumsum(counts) - counts)[has]
            sums = np.zeros((2, len(counts)), dtype=np.uint64)
            signature = np.zeros((0, VALUES), dtype=np.uint8)
            if has.any():
                for i, salt in enumerate((1, 2)):
                    sums[i, has] = np.add.reduceat(mix(hashes + np.uint64(salt << 56)), starts)
                signature = signatures(hashes, counts[has])
            packed = iter(signature)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(counts), pa.array(as_signed(sums[0])), pa.array(as_signed(sums[1])),
                 pa.array([next(packed).tobytes() if x else None for x in has], pa.binary())],
                names=["key", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _least_agreement(threshold: float) -> float:
    """How many values two signatures must share for their sets to be compared."""
    return VALUES * (1 / 256 + threshold * 255 / 256) - SLACK * np.sqrt(VALUES * threshold * (1 - threshold))


def _compare_neighbours(threshold: float, best_only: bool):
    """Pairs of a sorted partition from different groups whose signatures agree enough; rows are ``region, key, group, signature``."""
    least = _least_agreement(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, key, group = (np.zeros(0, dtype=np.int64) for _ in range(3))
        sig = np.zeros((0, VALUES), dtype=np.uint8)
        for batch in batches:
            known = len(key)
            region, key, group = (np.concatenate([old, batch.column(name).to_numpy(zero_copy_only=False)])
                                  for old, name in ((region, "region"), (key, "key"), (group, "group")))
            sig = np.concatenate([sig, np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint8)
                                  .reshape(-1, VALUES)])
            found = []
            most, partner = np.full(len(key), least), np.full(len(key), -1)
            for back in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
                i = np.flatnonzero(region[back:] == region[:-back]) + back
                i = i[i >= known]
                if not len(i):
                    break
                i = i[group[i] != group[i - back]]
                equal = np.concatenate([np.count_nonzero(sig[part] == sig[part - back], axis=1)
                                        for part in np.array_split(i, len(i) // 8192 + 1)])
                near = i[equal >= most[i]]
                if best_only:
                    most[near], partner[near] = equal[equal >= most[i]] + 1, near - back
                else:
                    found.append(np.stack([key[near], key[near - back]]))
            if best_only:
                near = np.flatnonzero(partner >= 0)
                found.append(np.stack([key[near], key[partner[near]]]))
            if found:
                pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
            region, key, group, sig = region[-NEIGHBOURS:], key[-NEIGHBOURS:], group[-NEIGHBOURS:], sig[-NEIGHBOURS:]

    return run


def _compare_blocks(percent: int):
    """Links between different groups in two blocks of a region, as few as join the same documents."""
    least = _least_agreement(percent / 100)

    def run(rows: pa.Table) -> pa.Table:
        key, group, block, low, high = (rows.column(c).to_numpy() for c in ("key", "group", "block", "low", "high"))
        place = rows.column("place")[0].as_py()
        sig = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, VALUES)
        sets = rows.column("shingles").combine_chunks()
        size = sets.value_lengths().to_numpy().astype(np.int64)
        _, number, held_by = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles that all documents have add the same to every pair, those of a single one nothing.
        some = ((held_by > 1) & (held_by < len(key)))[number]
        bounds = np.concatenate([[0], np.cumsum(some)])[np.concatenate([[0], np.cumsum(size)])]
        number, start, length = number[some], bounds[:-1], np.diff(bounds)
        in_all, present, group, links = np.count_nonzero(held_by == len(key)), np.zeros(len(held_by), dtype=bool), group.copy(), []
        others = np.flatnonzero(block == high)
        for i in np.flatnonzero(block == low):
            j = others[group[others] != group[i]]
            if low[0] == high[0]:
                j = j[j > i]
            equal = sig[j] == sig[i]
            # One word per order. The sum holds eight counts of at most 32, one in each byte.
            equal = equal.view(np.uint64)
            near = equal.sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=1) >= least
            # Two documents that share a region in an earlier order are compared there.
            j = j[near][~((equal[near, :place] & _SAME_PREFIX) == _SAME_PREFIX).any(axis=1)]
            if not len(j):
                continue
            own = number[start[i]:start[i] + length[i]]
            present[own] = True
            hits = np.concatenate([[0], np.cumsum(present[number[ranges(start[j], length[j])]])])
            present[own] = False
            common = in_all + np.diff(hits[np.concatenate([[0], np.cumsum(length[j])])])
            j = j[100 * common >= percent * (size[i] + size[j] - common)]
            joined, first = np.unique(group[j], return_index=True)
            links += [(key[i], key[x]) for x in j[first]]
            group[np.isin(group, joined)] = group[i]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _regions(signed: DataFrame, orders: range) -> DataFrame:
    """``region, place, key, n_members`` of all regions that hold more than one group."""
    step = VALUES // ORDERS
    regions = signed.select("key", "group", F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.xxhash64(F.lit(i), F.substring(F.col("signature"), i * step + 1, PREFIX)).alias("region"))
        for i in orders])).alias("at")).select("key", "group", "at.*")
    # Counted, not numbered by a window, so that a region with a large share of all documents isn't gathered in one task.
    several = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n_members"), F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("region", "n_members")
    return regions.drop("group").join(several, "region")


def closest_pairs(signed: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` of each document and the most similar of the neighbours before it, in a few orders.

    ``signed`` has ``key, group, signature``; documents of one group aren't paired.
    """
    step = VALUES // ORDERS
    turned = _regions(signed, FIRST_ORDERS).join(signed, "key").select("region", "key", "group", F.expr(
        f"concat(substring(signature, place * {step} + 1), substring(signature, 1, place * {step}))").alias("signature"))
    # By range, so that a dense region is spread over tasks; its cuts differ from order to order.
    ordered = turned.repartitionByRange("region", "signature").sortWithinPartitions("region", "signature", "key")
    return ordered.mapInArrow(_compare_neighbours(threshold, best_only=True), "a long, b long").distinct()


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_chunks(batches):
            hashes, counts = shingle_sets(data, bounds, words)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.ListArray.from_arrays(offsets, pa.array(as_signed(hashes)))], names=["key", "shingles"])

    return run


def _sets_of(texts: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``key, shingles`` of the texts with the given keys."""
    involved = staged(keys.distinct(), "involved")
    if involved.count() <= BROADCAST_KEYS:  # else Spark moves the texts to the keys
        involved = F.broadcast(involved)
    return staged(texts.join(involved, "key", "left_semi").mapInArrow(_sets(words), "key long, shingles array<long>"), "sets")


def _links(texts: DataFrame, candidates: DataFrame, percent: int, words: int) -> DataFrame:
    """The candidate pairs ``a, b`` whose full shingle sets reach the threshold."""
    pairs = staged(candidates, "pairs")
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")), words)
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("common"))
    return staged(both.where(100 * F.col("common") >= percent * (F.col("n") + F.col("m") - F.col("common"))).select("a", "b"), "links")


def block_pairs(crowded: DataFrame) -> DataFrame:
    """Every member of a crowded region, once per pair of blocks that it is compared in.

    ``crowded`` has ``region, place, key, group``. Members of the region's largest group are never compared with
    one another, so their blocks meet only those of the others. One outsider among n near copies thus
    costs about n rows; only a crowd of many groups costs more.
    """
    sizes = crowded.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("region").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("largest"))
    outside = F.ceil((F.col("all") - F.col("largest.n")) / BLOCK)
    inside = F.ceil(F.col("largest.n") / BLOCK)
    is_inside = F.col("group") == F.col("largest.group")
    h = F.xxhash64("key")
    # The blocks of the others come first; those of the largest group meet these alone.
    block = F.when(is_inside, outside + F.pmod(h, inside)).otherwise(F.pmod(h, outside))
    last = F.when(is_inside, outside - 1).otherwise(outside + inside - 1)
    return crowded.join(sizes, "region").select("region", "place", "key", block.alias("block"), last.alias("last")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))) \
        .select("region", "place", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _links_between_groups(texts: DataFrame, signed: DataFrame, percent: int, words: int) -> DataFrame:
    """Links ``a, b`` that join all groups with similar documents in a common region.

    ``signed`` has ``key, group, signature``.
    """
    regions = staged(_regions(signed, range(ORDERS)), "regions")
    small = regions.where(F.col("n_members") <= NEIGHBOURS + 1).join(signed, "key").select("region", "key", "group", "signature")
    pairs = small.repartition("region").sortWithinPartitions("region", "key") \
        .mapInArrow(_compare_neighbours(percent / 100, best_only=False), "a long, b long").distinct()
    crowded = regions.where(F.col("n_members") > NEIGHBOURS + 1)
    members = staged(block_pairs(crowded.join(signed.select("key", "group"), "key")), "block-pairs")
    met = members.join(signed, "key").join(_sets_of(texts, crowded.select("key"), words), "key") \
        .groupBy("region", "low", "high").applyInArrow(_compare_blocks(percent), "a long, b long")
    return _links(texts, pairs, percent, words).unionByName(staged(met, "crowded"))


def _grouped(rows: DataFrame, text_column: str, percent: int, words: int) -> DataFrame:
    """``key, n_shingles, component`` of keyed rows."""
    texts = rows.select("key", F.col("row")[text_column].cast("string").alias("text"))
    described = staged(texts.mapInArrow(
        _describe(words), "key long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    filled = described.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    signed = staged(filled.groupBy(*same).agg(F.min("key").alias("key"), F.first("signature").alias("signature")), "distinct")
    alone = signed.select("key", F.col("key").alias("group"), "signature")
    first = connected_components(rows.sparkSession, _links(
        texts, closest_pairs(alone, percent / 100), percent, words))
    joined = staged(signed.join(first.withColumnRenamed("node", "key"), "key", "left")
                    .select("key", F.coalesce("component", "key").alias("group"), "signature"), "joined")
    links = _links_between_groups(texts, joined, percent, words)
    groups = connected_components(rows.sparkSession, links.unionByName(first.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    # Written, so that adaptive execution can split the copies of a very common text over tasks.
    classes = staged(signed.select(*same, F.col("key").alias("node")).join(groups, "node", "left")
                     .select(*same, F.coalesce("component", "node").alias("component")), "classes")
    return filled.join(classes, same).select("key", "n_shingles", "component").unionByName(
        described.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component")))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 85, words: int = 5) -> DataFrame:
    """Groups of near-duplicates: the id, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Two documents are linked if their sets of distinct ``words``-word shingles satisfy
    ``100 * intersection >= percent * union``. Letters A-Z count as a-z; a text with fewer words
    has its whole sequence as only shingle; null, empty and blank texts have none and are linked
    with nothing. ``component_id`` is the smallest id reachable through links, and that document is
    ``kept``. Rows that repeat an id, or have none, are documents of their own, and components are
    then numbered by ``tables.keyed``. Other columns are ignored; an empty table gives an empty result.
    """
    rows = keyed(documents, id_column, text_column)
    grouped = _grouped(rows, text_column, percent, words)
    return rows.select("key", F.col("row")[id_column].alias("name")).join(grouped, "key").select(
        F.col("name").alias(id_column), "n_shingles", F.col("component").alias("component_id"),
        (F.col("component") == F.col("key")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         percent: int = 85, words: int = 5) -> DataFrame:
    """The first document of each group of near-duplicates, all columns; see ``near_duplicates``."""
    rows = keyed(documents, id_column, text_column)
    copies = _grouped(rows, text_column, percent, words).where("component != key").select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")
