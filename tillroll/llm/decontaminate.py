"""Finds benchmark items that leaked into documents, also with small edits.

Each item is compared with windows of its own length in words. Only windows that hold at least
one of the item's five-word shingles in its place can be similar, so the corpus is first met with
the shingles of the benchmark, a few thousand items at a time, and nothing else is fingerprinted.

Windows and items then get 64-bit SimHash fingerprints. Cut into 22 blocks, two fingerprints that
differ in at most 21 bits agree in at least one block; joining on (item, block) finds every such
pair of a window and the item that led to it, and the first block that agrees keeps it once. Shingle similarity of 0.8 puts fingerprints about 10 bits apart, with a spread of 3. The
pairs are confirmed by the exact similarity of both texts: shingles weighted by how often they
occur, shared weight over total weight.

Items of fewer than five words have no such shingle; they are looked up among all windows of as
many words and must match exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed, staged

SHINGLE = 5
BITS = 64
BLOCKS = 22
SIMILARITY = 0.8
# Shingles sent to every worker at once: 24 bytes each, so a few megabytes.
BROADCAST_SHINGLES = 200_000


def words_of(text: Column) -> Column:
    """Words in lower case without punctuation."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\s]+", "")
    return F.filter(F.split(plain, r"\s+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words; of the whole text if it has fewer; none without words."""
    n = F.size(words)
    return F.when(n >= SHINGLE, F.transform(F.sequence(F.lit(1), F.greatest(n - SHINGLE + 1, F.lit(1))),
                                            lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(SHINGLE)]))) \
        .when(n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def simhash(shingles: Column) -> Column:
    """A fingerprint whose bits follow the majority of the shingles' bits."""
    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.when(F.getbit(h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def blocks_of(fingerprint: Column) -> Column:
    """The fingerprint's blocks, each with its place."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*[F.struct(F.lit(i).alias("place"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
                              .alias("value")) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])


def first_equal_block(a: Column, b: Column) -> Column:
    """The place of the first block in which two fingerprints agree; null if they agree in none."""
    return F.get(F.filter(blocks_of(a.bitwiseXOR(b)), lambda block: block["value"] == 0), 0)["place"]


def similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two lists of shingles, each weighing as often as it occurs."""
    def times(h: Column, within: Column) -> Column:
        return F.size(F.filter(within, lambda x: x == h))

    shared = F.aggregate(F.transform(F.array_intersect(a, b), lambda h: F.least(times(h, a), times(h, b))), F.lit(0), lambda n, x: n + x)
    return shared / (F.size(a) + F.size(b) - shared)


def _short_leaks(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """``key, item, best`` like ``_leaks``, for items of fewer words than a shingle; ``whole`` if they are all of a text."""
    def windows(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: F.struct(
            (i - 1).alias("first_word"), F.lit(n).alias("n_words"), F.xxhash64(F.slice("words", i, n)).alias("shingle")))

    seen = texts.select("key", words_of(F.col("text")).alias("words")) \
        .select("key", F.size("words").alias("all_words"), F.explode_outer(F.flatten(F.array(*[windows(n) for n in lengths]))).alias("window")) \
        .select("key", "all_words", "window.*")
    return seen.join(items.select("item", "n_words", F.col("item_shingles")[0].alias("shingle")), ["n_words", "shingle"]) \
        .groupBy("key", "item").agg(F.max(F.struct(F.lit(1.0).alias("similarity"), (-F.col("first_word")).alias("back"), "n_words",
                                                   (F.col("all_words") == F.col("n_words")).alias("whole"))).alias("best"))


def _leaks(rows: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, least: float) -> DataFrame:
    """``key, item, best`` (similarity, minus the first word, words, whether it tells by itself) of keyed rows."""
    # Words are a column of their own before shingles refer to them, so that a text is split once.
    all_items = staged(benchmark.select(F.col(f"`{item_column}`").alias("item"), words_of(F.col(f"`{text_column}`").cast("string")).alias("words"))
                   .where(F.size("words") > 0).distinct()
                   .select(F.monotonically_increasing_id().alias("number"), "item", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("item_shingles")), "items")
    short, items = all_items.where(F.col("n_words") < SHINGLE), all_items.where(F.col("n_words") >= SHINGLE)
    lengths = sorted(r.n_words for r in short.select("n_words").distinct().collect())
    parts = -(-(items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0) // BROADCAST_SHINGLES)
    texts = rows.select("key", F.col("row")[text_column].cast("string").alias("text"))

    def shingled(some_texts: DataFrame, *more: str) -> DataFrame:
        return some_texts.select("key", *more, words_of(F.col("text")).alias("words")) \
            .select("key", *more, shingles_of(F.col("words")).alias("shingles"))

    places = items.select("number", "n_words", F.posexplode_outer("item_shingles").alias("item_place", "shingle"))

    # Outer explodes: for plain ones Spark adds a size filter, which repeats all that leads to the array.
    def windows(part: int) -> DataFrame:
        some = places.where(F.pmod(F.xxhash64("number"), F.lit(max(parts, 1))) == part).select("number", "n_words", "item_place", "shingle")
        return shingled(texts).select("key", F.posexplode_outer("shingles").alias("place", "shingle")).join(F.broadcast(some), "shingle") \
            .select("key", F.greatest(F.col("place") - F.col("item_place"), F.lit(0)).alias("first_word"), "number", "n_words").distinct()

    seen = staged(reduce(DataFrame.unionByName, [windows(p) for p in range(max(parts, 1))])
                  .groupBy("key").agg(F.collect_list(F.struct("first_word", "number", "n_words")).alias("windows")), "windows")
    size = F.greatest(F.col("window.n_words") - SHINGLE + 1, F.lit(1))
    cut = shingled(texts.join(seen, "key"), "windows").select("key", "shingles", F.explode_outer("windows").alias("window")) \
        .select("key", "window.*", F.slice("shingles", F.col("window.first_word") + 1, size).alias("window_shingles"))
    prints = staged(cut.withColumn("print", simhash(F.col("window_shingles"))), "fingerprints")
    item_prints = items.withColumn("item_print", simhash(F.col("item_shingles")))
    near = prints.withColumn("block", F.explode_outer(blocks_of(F.col("print")))) \
        .join(item_prints.select("number", "item", "item_shingles", "item_print", F.explode_outer(blocks_of(F.col("item_print"))).alias("block")),
              ["number", "block"]) \
        .where((F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) < BLOCKS)
               & (F.col("block.place") == first_equal_block(F.col("print"), F.col("item_print"))))
    alike = near.withColumn("similarity", similarity(F.col("window_shingles"), F.col("item_shingles"))).where(F.col("similarity") >= least)
    found = alike.groupBy("key", "item").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words", F.lit(True).alias("whole"))).alias("best"))
    return found.unionByName(_short_leaks(texts, short, lengths)) if lengths else found


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", least: float = SIMILARITY) -> DataFrame:
    """Leaked items: the document's and the item's id, ``similarity``, ``first_word`` and ``n_words``.

    One row per document and item: the most similar window, the first of equal ones. Words are compared in lower
    case without punctuation. Items and texts that are null or have no words match nothing; an
    item of fewer than five words must occur word for word. Repeated documents and
    items are matched one by one; other columns are ignored. Either table may be empty.
    """
    rows = keyed(documents, id_column, text_column)
    found = _leaks(rows, benchmark, text_column, item_column, least)
    return rows.select("key", F.col("row")[id_column].alias("name")).join(found, "key").select(
        F.col("name").alias(id_column), F.col("item").alias(item_column), F.col("best.similarity").alias("similarity"),
        (-F.col("best.back")).alias("first_word"), F.col("best.n_words").alias("n_words"))


def drop_leaked_documents(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          item_column: str = "item_id", least: float = SIMILARITY) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no item of the benchmark; see ``find_leaks``.

    Items of fewer than five words occur by chance; they tell against a document only if they are all of it.
    """
    rows = keyed(documents, id_column, text_column)
    leaked = _leaks(rows, benchmark, text_column, item_column, least).where("best.whole").select("key").distinct()
    return rows.join(leaked, "key", "left_anti").select("row.*")
