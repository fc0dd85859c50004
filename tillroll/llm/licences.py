"""Finds licence notices in texts by ordered signatures.

A text is cut into words once. Only words that are the keyword of a signature are looked at
further: the few words from there on are matched with the signatures of that keyword. Where
detections overlap, one that lies within a weightier one is suppressed. Everything is built-in
column expressions, and the work per text grows with its length alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.licence_rules import Signature, signatures

# Words from the keyword on that a signature may cover.
REACH = 32
# Plain phrases that always count, whatever covers them, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _by_keyword(phrases: Mapping[str, str]) -> Column:
    """Map from keyword to its signatures: ``label, weight, order, plain, pattern``."""
    ordered = [(s, False) for s in signatures()] + [(Signature(label, 1, phrase), True) for phrase, label in phrases.items()]
    rules: dict[str, list[Column]] = {}
    for order, (s, plain) in enumerate(ordered):
        rules.setdefault(s.keyword, []).append(F.struct(
            F.lit(s.label).alias("label"), F.lit(s.weight).alias("weight"), F.lit(order).alias("order"),
            F.lit(plain).alias("plain"), F.lit(f"^(?:{s.pattern})(?= |$)").alias("pattern")))
    return F.create_map(*[c for keyword, found in rules.items() for c in (F.lit(keyword), F.array(*found))])


def _matches(place: Column, rules: Column) -> Column:
    """The signatures that match from a keyword's place on."""
    tried = F.transform(F.element_at(rules, place["word"]), lambda r: F.struct(
        r.alias("rule"), F.call_function("regexp_extract", place["context"], r["pattern"], F.lit(0)).alias("text")))

    def detection(m: Column) -> Column:
        words, rule = F.size(F.split(m["text"], " ")), m["rule"]
        return F.struct(rule["label"].alias("label"), place["at"].alias("first_word"), (place["at"] + words - 1).alias("last_word"),
                        rule["weight"].alias("weight"), rule["plain"].alias("plain"),
                        # Weight first, then length, then order.
                        F.struct(rule["weight"], words, -rule["order"]).alias("rank"))

    return F.transform(F.filter(tried, lambda m: m["text"] != ""), detection)


def _with_suppression(places: Column) -> Column:
    """All detections; ``counts`` is false for those within a weightier one.

    A detection is no longer than ``REACH`` words, so what covers it starts at one of as many places before.
    """
    def judged(place: Column, k: Column) -> Column:
        around = F.flatten(F.slice(places, F.greatest(k + 2 - REACH, F.lit(1)), F.lit(REACH)))

        def covered(d: Column) -> Column:
            return F.exists(around, lambda o: (o["first_word"] <= d["first_word"]) & (o["last_word"] >= d["last_word"])
                            & ~o["plain"] & (o["rank"] > d["rank"]))

        return F.transform(place, lambda d: F.struct(d["label"].alias("label"), d["first_word"].alias("first_word"),
                                                     d["last_word"].alias("last_word"), d["weight"].alias("weight"),
                                                     d["plain"].alias("plain"), (d["plain"] | ~covered(d)).alias("counts")))

    return F.flatten(F.transform(places, judged))


def find_licences(documents: DataFrame, text_column: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The documents with ``n_words`` and ``licences``, an array of detections in text order.

    Words are runs of digits, letters and all characters beyond ASCII, counted from 0; A-Z count as
    a-z. A detection has a ``label``, ``first_word``, ``last_word``, the signature's ``weight`` and whether it
    ``counts``; ``plain`` marks the ``phrases``, which always do. Null and empty texts have no words and
    no detections. Every row is judged for itself, so repeated rows and nulls elsewhere do no harm;
    existing columns of the two names are replaced.
    """
    lower = F.translate(F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")),
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, _SEPARATORS), lambda w: w != "")
    keywords = sorted({s.keyword for s in signatures()} | {p.split(" ")[0] for p in phrases})
    rules = _by_keyword(phrases)
    given = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "licences")])
    split = documents.select(given.alias("given"), words.alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull())
    places = F.transform(hits, lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"), F.array_join(
        F.slice("words", i + 1, F.lit(REACH)), " ").alias("context")))
    found = F.filter(F.transform(places, lambda p: _matches(p, rules)), lambda m: F.size(m) > 0)
    matched = split.select("given", F.size("words").cast("long").alias("n_words"), found.alias("places"))
    return matched.select("given.*", "n_words", _with_suppression(F.col("places")).alias("licences"))


def licence_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: places and labels of the plain phrases, all labels that count, and the greatest weight as a score."""
    plain = F.filter("licences", lambda d: d["plain"])
    counting = F.filter("licences", lambda d: d["counts"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    starts = F.transform(plain, lambda d: d["first_word"].cast("long"))
    weight = F.array_max(F.transform(F.col("licences"), lambda d: d["weight"]))
    return found.select(id_column, "n_words", F.size(plain).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(plain).alias("base_labels"), labels(counting).alias("labels"),
                        (F.coalesce(weight, F.lit(0)) / 100.0).cast("double").alias("score"))
