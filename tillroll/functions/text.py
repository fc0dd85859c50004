"""Text expressions used by the cleaning jobs.

Every function maps Columns to a Column and compiles to built-in Spark expressions, so cleaning
stays inside whole-stage code generation. Character classes that the sources' rules define in
Unicode terms (digits, white space) use Unicode categories rather than ASCII shortcuts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode decimal digit, the meaning of "digit" in the sources' rules.
UNICODE_DIGIT = r"\p{Nd}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; null for null text.

    ``\\z`` is used instead of ``$`` because Java's ``$`` also accepts a final line break.
    """
    return _col(c).rlike(f"^(?:{pattern})\\z")


def keep_matching(c: Column | str, pattern: str) -> Column:
    """The value when it matches ``pattern`` in full, else null."""
    c = _col(c)
    return F.when(full_match(c, pattern), c)


def keep_allowed(c: Column | str, values: Iterable[str]) -> Column:
    """The value when it is exactly one of ``values`` (case-sensitive), else null."""
    c = _col(c)
    return F.when(c.isin(list(values)), c)


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the whole text is one of ``tokens`` (such as ``NULL``), else the value."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def remap_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replaces whole values found in ``mapping`` and keeps every other value."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def canonicalize_contains(c: Column | str, labels: Iterable[str]) -> Column:
    """Exact labels stay; otherwise the first label the text contains; otherwise null."""
    c = _col(c)
    labels = list(labels)
    out = F.when(c.isin(labels), c)
    for label in labels:
        out = out.when(c.contains(label), F.lit(label))
    return out


def count_tokens(c: Column | str) -> Column:
    """Number of white-space separated tokens, with Unicode white space."""
    return F.regexp_count(_col(c), F.lit(r"(?U)\S+"))


def null_single_token(c: Column | str) -> Column:
    """Null for text made of exactly one token; empty text and longer text survive."""
    c = _col(c)
    return F.when(count_tokens(c) != 1, c)


def remove_pattern(c: Column | str, pattern: str) -> Column:
    """Deletes every match of ``pattern``."""
    return F.regexp_replace(_col(c), pattern, "")


def keep_digits(c: Column | str) -> Column:
    """Keeps only the digits of the text."""
    return remove_pattern(c, f"[^{UNICODE_DIGIT}]+")


def remove_digits(c: Column | str) -> Column:
    """Deletes every digit."""
    return remove_pattern(c, f"{UNICODE_DIGIT}+")


def remove_ascii_letters(c: Column | str) -> Column:
    """Deletes every ASCII letter."""
    return remove_pattern(c, "[a-zA-Z]+")


def normalize_phone(c: Column | str, country_prefix: str = "44", replacement: str = "0",
                    anywhere: bool = True) -> Column:
    """Digits only, then the country prefix becomes the trunk prefix.

    With ``anywhere`` (the sources' rule) every non-overlapping occurrence of the prefix,
    scanned left to right, is replaced, wherever it stands; otherwise only a leading one.
    """
    digits = keep_digits(c)
    if anywhere:
        return F.replace(digits, F.lit(country_prefix), F.lit(replacement))
    return F.regexp_replace(digits, f"^{country_prefix}", replacement)


def normalize_user_address(c: Column | str) -> Column:
    """Newlines become spaces, Unicode upper case (``ß`` becomes ``SS``), then ``/`` is removed."""
    one_line = F.translate(_col(c), "\n", " ")
    return F.translate(F.upper(one_line), "/", "")


def normalize_store_address(c: Column | str) -> Column:
    """Newlines become spaces, commas are removed, Unicode upper case; one-token text is null."""
    text = F.upper(F.translate(F.translate(_col(c), "\n", " "), ",", ""))
    return null_single_token(text)


def split_part(c: Column | str, sep_pattern: str, i: int) -> Column:
    """The i-th (0-based) part of the text split at ``sep_pattern``; null when absent."""
    return F.get(F.split(_col(c), sep_pattern, -1), i)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Trims any of ``chars`` from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def bounded_text(c: Column | str, n: int) -> Column:
    """Text cut to its first ``n`` characters, as a bounded text column stores it; no padding."""
    return F.substring(_col(c).cast("string"), 1, n)
