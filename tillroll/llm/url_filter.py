"""Judges page URLs by a short list of rules and a long list of blocked pages.

The long list may hold billions of URLs. A blocked Bloom filter of it, whose size has a fixed
limit, tells nearly all unlisted pages apart without a shuffle; only possible hits reach an exact
join with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import staged

# A block is one cache line of 8 words; each URL sets one bit in each word.
WORDS = 8
URLS_PER_BLOCK = 40
MOST_BLOCKS = 1 << 18
MOST_RULES = 1000
_SALTS = [0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31]


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page.

    Leaves out the scheme, a leading ``www.``, default ports, the fragment, campaign parameters
    and slashes at the end of the path. Null if the URL has no host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)=")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), tail))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule as ``host`` + ``path``, and its verdict; null if none fits.

    Of equally long ones the one with the longer host counts, then one that blocks.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules; list single pages instead")
    first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != "block"))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in first]
    nothing = F.lit(None).cast("string")
    return (F.coalesce(nothing, *[F.when(f, F.lit(r.host + r.path)) for f, r in zip(fits, first, strict=True)]),
            F.coalesce(nothing, *[F.when(f, F.lit(r.verdict)) for f, r in zip(fits, first, strict=True)]))


def _bit(h: Column, word: int) -> Column:
    """The bit that a hash sets in a word of its block."""
    return F.shiftrightunsigned((h.bitwiseAND(F.lit(0x7FFFFFFF)) * F.lit(_SALTS[word])).bitwiseAND(F.lit(0xFFFFFFFF)), 26)


def build_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``h`` of hashes: blocks x ``WORDS``, at most 16 MB.

    Beyond 10 million URLs the filter no longer grows; it then lets more unlisted pages through
    to the exact join, whose result stays the same.
    """
    blocks, urls = 1, listed.count()
    while blocks * URLS_PER_BLOCK < urls and blocks < MOST_BLOCKS:
        blocks *= 2
    block = F.shiftrightunsigned(F.col("h"), 32) % blocks
    set_bits = listed.groupBy(block.alias("block")).agg(*[
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("h"), w).cast("int"))) for w in range(WORDS)])
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    for row in set_bits.collect():
        table[row[0]] = row[1:]
    return table.view(np.uint64)


def _may_be_listed(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    h = h.astype(np.int64).view(np.uint64)
    block = table[((h >> np.uint64(32)) % np.uint64(len(table))).astype(np.int64)]
    low = h & np.uint64(0x7FFFFFFF)
    hit = np.ones(len(h), dtype=bool)
    for w, salt in enumerate(_SALTS):
        hit &= (block[:, w] >> (((low * np.uint64(salt)) & np.uint64(0xFFFFFFFF)) >> np.uint64(26))) & np.uint64(1) == 1
    return hit


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` of every page.

    The verdict is that of the longest fitting rule; without one, pages whose canonical URL is in
    ``listed`` (column ``url``) are blocked and all others allowed. A null URL, or one without
    ``://``, has an empty host and path and isn't listed. All rows stay, repeated ones too; other
    columns are ignored. Either table may be empty.
    """
    blocked = staged(listed.select(canonical(F.col("url")).alias("page")).where("page IS NOT NULL").distinct()
                     .withColumn("h", F.xxhash64("page")), "listed")
    table = pages.sparkSession.sparkContext.broadcast(build_filter(blocked))

    @F.pandas_udf("boolean")
    def may_be_listed(h: pd.Series) -> pd.Series:
        return pd.Series(_may_be_listed(table.value, h.to_numpy()))

    url = F.col(f"`{url_column}`").cast("string")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select(F.col(f"`{id_column}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          canonical(url).alias("page")) \
        .withColumn("maybe", may_be_listed(F.xxhash64("page")) & F.col("page").isNotNull())
    hits = judged.where("maybe").join(blocked.select("page", F.lit(True).alias("listed")), "page", "left")
    every = hits.select("id", "host", "path", F.coalesce("listed", F.lit(False)).alias("listed")) \
        .unionByName(judged.where("NOT maybe").select("id", "host", "path", F.lit(False).alias("listed")))
    return every.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
