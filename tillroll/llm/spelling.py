"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into another.

Two words are one edit apart exactly when their common prefix and common suffix together reach the
longer length minus one. One of the two then covers half of the longer word, so words are dealt to
tiles by their first half and by their last half. Within a tile, blocks of words are laid out as padded
code-point matrices and every pair of blocks is compared at once. Large tiles are cut into blocks of
bounded size, whose pairs go to different tasks. A word leaves its tile with the number of its
near words and the best of them, never with a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import StagedTable, staged

LETTERS = "[A-Za-zÀ-ÿ]+"
# A block holds so many words at most, and fewer if they have more letters than this in all.
BLOCK_WORDS = 1024
BLOCK_LETTERS = 2**20
# Words that one call compares, on average; they can belong to many tiles.
GROUP_WORDS = 2**15

_NEAR = "word string, n_near long, other_n long, other string"


def vocabulary(documents: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: words of whole texts with their number of occurrences.

    Words are runs of Latin letters, accented ones included; only A-Z count as a-z. Null and empty
    texts have none. Occurrences are summed before they are dealt out, so frequent words cost little.
    """
    runs = F.regexp_extract_all(F.col(f"`{text_column}`").cast("string"), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.explode(runs).alias("word")).where(F.length("word") >= least_length)
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _tiles(words: DataFrame) -> DataFrame:
    """Every word once per tile: by either half, with words as long as itself and with words one letter longer."""
    length = F.length("word")
    keys = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [F.struct(longer.alias("longer"), F.lit(side).alias("side"), F.xxhash64(part).alias("half"))
                 for side, part in (("prefix", F.left("word", half)), ("suffix", F.right("word", half)))]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("tile"))


def _block_pairs(tiled: DataFrame) -> DataFrame:
    """Rows ``tile, first, second, block, word, n``: each word in every pair of blocks that its own belongs to."""
    rows = F.greatest(F.lit(1.0), F.least(F.lit(float(BLOCK_WORDS)), F.lit(BLOCK_LETTERS) / F.col("tile.longer")))
    sizes = tiled.groupBy("tile").agg(F.count(F.lit(1)).alias("size")).where("size > 1") \
        .select("tile", F.ceil(F.col("size") / rows).cast("int").alias("blocks"))
    own = F.pmod(F.hash("word"), F.col("blocks"))
    other: Column = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return tiled.join(sizes, "tile").select("tile", "word", "n", own.alias("block"), other.alias("other")) \
        .select("tile", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                "block", "word", "n")


def _code_points(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points the rows of two padded matrices share; the width for equal rows."""
    differs = a != b
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(a)), first], first, a.shape[1])


def one_edit_apart(words: list[str], after: np.ndarray, longer: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart, the longer word having ``longer`` letters, and their common prefixes.

    Every row is compared with the ``after`` rows that follow it, the rest of its block pair: all rows
    with the next one first, then all with the next but one, and so on.
    """
    forward, backward = _code_points(words, longer), _code_points([w[::-1] for w in words], longer)
    length = np.array([len(w) for w in words])
    rows, step = np.flatnonzero(after >= 1), 1
    while len(rows):
        others = rows + step
        prefix = _common(forward[rows], forward[others])
        near = (prefix + _common(backward[rows], backward[others]) >= longer - 1) & (prefix < longer)
        near &= np.maximum(length[rows], length[others]) == longer
        yield rows[near], others[near], prefix[near]
        step += 1
        rows = rows[after[rows] >= step]


def _compare(group: pa.Table) -> pa.Table:
    """Near words within each tile's pair of blocks; a group holds many such pairs."""
    rows = group.to_pandas().sort_values(["longer", "side", "half", "first", "second"], ignore_index=True)
    pair = rows.groupby(["longer", "side", "half", "first", "second"], sort=False)
    after = pair.cumcount(ascending=False).to_numpy()
    crossing, block = (rows["first"] != rows["second"]).to_numpy(), rows["block"].to_numpy()
    by_prefix = (rows["side"] == "prefix").to_numpy()
    # The better of two words has more occurrences, or as many and comes first in code-point order.
    order = rows.sort_values(["n", "word"], ascending=[False, True]).index.to_numpy()
    rank = np.empty(len(rows), dtype=np.int64)
    rank[order] = np.arange(len(rows))
    n_near, best = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), len(rows))
    for longer, part in rows.groupby("longer"):
        start = part.index[0]
        for a, b, prefix in one_edit_apart(part["word"].tolist(), after[part.index], longer):
            a, b = a + start, b + start
            # A pair that shares both halves counts in the tile of its first half alone, and words of
            # one block count where that block is paired with itself.
            counts = ((prefix >= longer // 2) == by_prefix[a]) & (~crossing[a] | (block[a] != block[b]))
            for x, y in ((a[counts], b[counts]), (b[counts], a[counts])):
                n_near[x] += 1
                best[x] = np.minimum(best[x], rank[y])
    hits = np.flatnonzero(n_near)
    other = rows.iloc[order[best[hits]]]
    return pa.table({"word": pa.array(rows["word"].iloc[hits], pa.string()), "n_near": n_near[hits],
                     "other_n": pa.array(other["n"], pa.int64()), "other": pa.array(other["word"], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, other, other_n``: how many words are one edit away, and the most frequent of them.

    ``words`` has distinct non-null ``word`` and ``n``. Ties go to the smallest in code-point order.
    """
    pairs = staged(_block_pairs(_tiles(words)), "block-pairs")
    groups = -(-pairs.count() // GROUP_WORDS)
    spread = pairs.select("tile.*", "first", "second", "block", "word", "n") \
        .withColumn("group", F.pmod(F.xxhash64("longer", "side", "half", "first", "second"), F.lit(max(groups, 1))))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other"))).alias("best")
    return spread.groupBy("group").applyInArrow(_compare, _NEAR) \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), best) \
        .select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.rank")).alias("other_n"))


def _roots(variants: DataFrame) -> DataFrame:
    """``word, root``: the last word when forms are followed. A step at least multiplies the count, so
    chains are short, and every turn doubles the distance covered."""
    links = StagedTable.write(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = StagedTable.write(links.rows.join(onward, "root", "left").select("word", "root", "next"), "forms")
        links.delete()
        if joined.rows.where("next IS NOT NULL").limit(1).count() == 0:
            return joined.rows.select("word", "root")
        links = StagedTable.write(joined.rows.select("word", F.coalesce("next", "root").alias("root")), "forms")
        joined.delete()


def spelling_variants(documents: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Words of all documents, each with the form that it is probably a variant of.

    Returns ``word, form, root, n, n_near, form_n``. Words have at least ``least_length`` letters and
    ``least_count`` occurrences. A word's form is its most frequent near word (ties: the smallest in
    code-point order) if that occurs at least ``times`` as often, else null; ``root`` is where forms lead
    in the end, the word itself without one. Null and empty texts have no words, repeated
    documents count each for themselves, other columns are ignored, and an empty table gives no rows.
    Very long texts are read whole; a word of any length is compared whole.
    """
    words = staged(vocabulary(documents, text_column, least_length, least_count), "vocabulary")
    near = near_words(words)
    is_form = F.col("other_n") >= times * F.col("n")
    variants = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("other")).alias("form"), F.when(is_form, F.col("other_n")).alias("form_n")), "variants")
    return variants.join(_roots(variants), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
