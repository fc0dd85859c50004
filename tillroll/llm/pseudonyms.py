"""Replaces personal data in texts by pseudonyms of the same format.

A keyed Feistel network permutes each value within its format: digits stay digits, letters stay
letters, a valid card number stays valid and a date stays a date. The same value becomes the same
pseudonym in every document, so records stay linked, and nobody without the key can tell who they
are about. Everything is column expressions; texts without a digit or ``@`` are passed on at once.

| found | what is kept |
|---|---|
| e-mail addresses | length, dots, the last part of the domain |
| IPv4 addresses | four numbers from 0 to 255 |
| dates, ``2021-03-28``, ``28.03.2021`` or ``03/28/2021`` | order and separators; a real date from 1900 to 2099 |
| phone numbers with ``+``, or like ``(743) 555-3824`` | spaces, brackets and dashes |
| numbers of 13 to 19 digits | groups, and whether the check digit (Luhn) is right |
| social security numbers | dashes |
| keys, tokens and passwords | length and kinds of characters |
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_DAY, _MONTH, _YEAR = r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])", r"(?:19|20)\d\d"
# In order: where several fit at one place, the first one counts.
PATTERNS = {
    # A run of such characters is tried once, from its start, and never in parts: long ones stay cheap.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<=\b(?:password|passwd|secret|api_key)=)[^\s\"']+|\bAKIA[0-9A-Z]{16}\b|\b[0-9a-f]{32,64}\b|\b[0-9A-F]{32,64}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "date": rf"(?<![\d-]){_YEAR}([-/.]){_MONTH}\1{_DAY}(?![\d-])",
    "day_first": rf"(?<![\d.]){_DAY}([-/.]){_MONTH}\2{_YEAR}(?!\d)",
    "month_first": rf"(?<![\d.]){_MONTH}([-/.]){_DAY}\3{_YEAR}(?!\d)",
    "phone": r"\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?!\d)",
    # Four years in a row are no card number.
    "number": r"(?<!\d)(?!(?:(?:19|20)\d\d[ -]){3}(?:19|20)\d\d(?!\d))\d(?:[ -]?\d){12,18}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "national_phone": r"(?:\(\d{3}\) ?|(?<!\d)(?<!\d[ .-])\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
}
ANY = "|".join(PATTERNS.values())
# Days after the twelfth, as month and day: only these tell that the month comes first.
_LATE_DAYS = [f"{d:%m%d}" for d in (date(2001, 1, 1) + timedelta(i) for i in range(365)) if d.day > 12]


def _shift(text: Column, digest: Column) -> Column:
    """Moves every ASCII letter and digit along its own alphabet, by two hex digits of the digest each."""
    def one(c: Column, i: Column, known: Column) -> Column:
        by = F.conv(F.substring(known, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(c)
        moved = code
        for first, last in ((48, 57), (65, 90), (97, 122)):
            moved = F.when(code.between(first, last), first + (code - first + by) % (last - first + 1)).otherwise(moved)
        return F.when(code < 128, F.chr(moved)).otherwise(c)

    # The array of one binds the digest, which would be worked out again for every character.
    return F.get(F.transform(F.array(digest), lambda known: F.array_join(
        F.transform(F.split(text, ""), lambda c, i: one(c, i, known)), "")), 0)


def permute(value: Column, key: str, kind: str) -> Column:
    """A keyed one-to-one map among the texts with letters and digits in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right"))

    def turn(state: Column, i: Column) -> Column:
        def digest(other: Column) -> Column:
            return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other).cast("binary"), 256)
        left, right = state["left"], state["right"]
        return F.when(i % 2 == 0, F.struct(_shift(left, digest(right)).alias("left"), right.alias("right"))) \
            .otherwise(F.struct(left.alias("left"), _shift(right, digest(left)).alias("right")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["left"], s["right"]))


def _numbers(first: Column, second: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Permutes a pair of numbers below ``sizes``: an array of the two."""
    def by(other: Column, i: Column) -> Column:
        h = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other.cast("string")).cast("binary"), 256)
        return F.conv(F.substring(h, 1, 12), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.array((s[0] + by(s[1], i)) % sizes[0], s[1])) \
            .otherwise(F.array(s[0], (s[1] + by(s[0], i)) % sizes[1]))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.array(first.cast("long"), second.cast("long")), turn)


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that a check digit is to follow."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, F.expr("0") + (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")).otherwise(d.cast("int"))),
        F.lit(0), lambda a, d: a + d)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order."""
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1)))
        .otherwise(c)), "")


def _number(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = permute(payload, key, "number")
    off = F.substring(digits, -1, 1).cast("int") + _luhn_sum(payload)
    return _refill(value, F.concat(new, F.pmod(off - _luhn_sum(new), F.lit(10)).cast("string")))


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = _numbers(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "ip")
    return F.array_join(F.flatten(F.transform(new, lambda n: F.array(F.floor(n / 256), n % 256))), ".")


# Where year, month and day start in a date, by the order it is written in, and its first separator.
_ORDERS = {"date": (1, 6, 9, 5), "day_first": (7, 4, 1, 3), "month_first": (7, 1, 4, 3)}


def _date(value: Column, key: str, order: str) -> Column:
    """The pseudonym of a date, the same in every order; 29 February moves among leap years.

    Days after the twelfth stay after the twelfth, so a date that shows its order still does.
    """
    starts = _ORDERS[order]
    year_text, month, day = (F.substring(value, at, 4 if i == 0 else 2) for i, at in enumerate(starts[:3]))
    year, mark = year_text.cast("int"), F.substring(value, starts[3], 1)
    late = F.split(F.lit(" ".join(_LATE_DAYS)), " ")
    late_new = _numbers(year - 1900, F.array_position(late, F.concat(month, day)) - 1, (200, len(_LATE_DAYS)), key, "late date")
    early_new = _numbers(year - 1900, (month.cast("int") - 1) * 12 + day.cast("int") - 1, (200, 144), key, "date")
    leap = 1904 + 4 * _numbers(F.floor((year - 1904) / 4), F.lit(0), (49, 1), key, "leap")[0]

    def written(some_year: Column, some_month: Column, some_day: Column) -> Column:
        parts = sorted(zip(starts, (some_year.cast("string"), some_month, some_day)), key=lambda p: p[0])
        (_, a), (_, b), (_, c) = parts
        return F.concat(a, mark, b, mark, c)

    def early(new: Column) -> Column:
        return written(1900 + new[0], F.lpad((F.floor(new[1] / 12) + 1).cast("string"), 2, "0"), F.lpad((new[1] % 12 + 1).cast("string"), 2, "0"))

    def moved(new: Column) -> Column:
        place = F.get(late, new[1].cast("int"))
        return written(1900 + new[0], F.substring(place, 1, 2), F.substring(place, 3, 2))

    in_leap_year = (month == "02") & (day == "29") & (year % 4 == 0) & (year != 1900)
    return F.when(day <= "12", _once(early_new, early)).when(F.array_contains(late, F.concat(month, day)), _once(late_new, moved)) \
        .when(in_leap_year, written(leap, month, day)).otherwise(value)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _email(value: Column, key: str) -> Column:
    """Permuted without regard to capital letters, which then return to their places; the last part stays."""
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    kept = F.substring(value, F.lit(1), F.length(value) - F.length(ending))
    letters = F.zip_with(F.split(permute(F.lower(kept), key, "email"), ""), F.split(kept, ""),
                         lambda new, old: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(letters, ""), ending)


def _digits(value: Column, key: str) -> Column:
    """Permutes the digits alone, so brackets and dashes make no difference."""
    return _refill(value, permute(F.regexp_replace(value, "[^0-9]", ""), key, "digits"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that a pattern found."""
    def is_a(kind: str) -> Column:
        return value.rlike("^(?:" + PATTERNS[kind].replace(r"\2", r"\1").replace(r"\3", r"\1") + ")$")

    return F.when(value.contains("@") & is_a("email"), _email(value, key)).when(is_a("ip"), _ip(value, key)) \
        .when(is_a("date"), _date(value, key, "date")).when(is_a("day_first"), _date(value, key, "day_first")) \
        .when(is_a("month_first"), _date(value, key, "month_first")).when(is_a("number"), _number(value, key)) \
        .when(is_a("phone") | is_a("ssn") | is_a("national_phone"), _digits(value, key)).otherwise(permute(value, key, "other"))


def pseudonymise(documents: DataFrame, key: str, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """The documents with personal data replaced in their texts, and how many values were replaced.

    All rows and columns stay; an input column named like the count is replaced. Null texts stay
    null with a count of 0. Long texts are searched from end to end. What looks like a date but
    isn't one (30 February) stays. Equal values get one pseudonym however they are written: dates in any
    order, phone numbers with or without brackets and dashes, addresses in capitals. Numbers with a wrong
    check digit are replaced too, since a mistyped card number still tells whose it is. Values of one text never depend on another's, so no row moves.
    The key is part of the query's plan: keep plans out of shared logs, or have Spark redact them
    (``spark.sql.redaction.string.regex``).
    """
    if not key:
        raise ValueError("a secret key is needed to make pseudonyms")
    text = F.col(f"`{text_column}`").cast("string")
    found = F.when(text.rlike("[0-9@=]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    between = F.split(text, ANY, -1)
    new = F.array_join(F.zip_with(between, F.transform("_found", lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    others = [c for c in documents.columns if c != count_column]
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"), found.alias("_found"), text.alias(text_column))
    changed = F.when(F.coalesce(F.size("_found"), F.lit(0)) > 0, new).otherwise(text)
    return marked.select(*[changed.alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in others],
                         F.greatest(F.coalesce(F.size("_found"), F.lit(0)), F.lit(0)).alias(count_column))
