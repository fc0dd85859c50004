"""Date and time expressions: strict and multi-form date parsing, clock times, sale instants.

Parsing extracts the parts with an anchored pattern and builds the value with
``try_make_timestamp_ntz``, so impossible dates such as 30 February give null instead of
rolling over, and nothing depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import _col, full_match

# English month names, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


@dataclass(frozen=True)
class DateForm:
    """A date layout: an anchored pattern with three groups and which group holds which part.

    ``month_name`` says the month group is an English month name in any case.
    """

    pattern: str
    year: int
    month: int
    day: int
    month_name: bool = False


ISO_DASH = DateForm(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3)
ISO_SLASH = DateForm(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3)
DAY_MONTHNAME_YEAR = DateForm(r"([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", 3, 2, 1, True)
YEAR_MONTHNAME_DAY = DateForm(r"([0-9]{4}) ([A-Za-z]+) ([0-9]{1,2})", 1, 2, 3, True)
MONTHNAME_YEAR_DAY = DateForm(r"([A-Za-z]+) ([0-9]{4}) ([0-9]{1,2})", 2, 1, 3, True)

# Forms tried in order for payment dates; the first form that yields a real date wins.
PAYMENT_DATE_FORMS = (ISO_DASH, ISO_SLASH, DAY_MONTHNAME_YEAR, YEAR_MONTHNAME_DAY, MONTHNAME_YEAR_DAY)


def _month_number(name: Column) -> Column:
    """1-12 for an English month name in any case, else 0."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.array_position(names, F.lower(name)).cast("int")


def make_date(year: Column, month: Column, day: Column) -> Column:
    """The date of these parts, or null when they do not form a real date."""
    ts = F.try_make_timestamp_ntz(years=year, months=month, days=day,
                                  hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return ts.cast("date")


def parse_date_form(c: Column | str, form: DateForm) -> Column:
    """Date of the whole text read in ``form``; null when it does not fit or is impossible."""
    c = _col(c)
    anchored = f"^{form.pattern}$"

    def part(i: int) -> Column:
        return F.regexp_extract(c, anchored, i)

    year = part(form.year).try_cast("int")
    month = _month_number(part(form.month)) if form.month_name else part(form.month).try_cast("int")
    day = part(form.day).try_cast("int")
    fits = full_match(c, form.pattern)
    return F.when(fits, make_date(year, month, day))


def parse_ymd(c: Column | str) -> Column:
    """Year-month-day with a four-digit year and one- or two-digit month and day; else null."""
    return parse_date_form(c, ISO_DASH)


def parse_date_forms(c: Column | str, forms: Sequence[DateForm] = PAYMENT_DATE_FORMS) -> Column:
    """Date by the first form that fits the whole text and gives a real date; else null."""
    return F.coalesce(*[parse_date_form(c, f) for f in forms])


# H:M:S with one- or two-digit parts, hour 0-23, minute and second 0-59.
CLOCK_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"


def parse_clock_time(c: Column | str) -> Column:
    """``H:M:S`` with one- or two-digit parts in range, written back as ``HH:mm:ss``; else null.

    The range check is part of the pattern, so each part is read once, only to pad it.
    """
    c = _col(c)
    parts = F.split(c, ":", 3)
    padded = F.concat_ws(":", *[F.lpad(F.get(parts, i), 2, "0") for i in range(3)])
    return F.when(full_match(c, CLOCK_TIME), padded)


def clock_hour(time_text: Column | str) -> Column:
    """Hour of an ``HH:mm:ss`` clock time."""
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def assemble_timestamp(year: Column | str, month: Column | str, day: Column | str,
                       time_text: Column | str) -> Column:
    """Zone-free instant of a date's parts and an ``HH:mm:ss`` time; null when not a real instant."""
    t = _col(time_text)
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    s = F.substring(t, 7, 2).try_cast("int")
    return F.try_make_timestamp_ntz(years=_col(year), months=_col(month), days=_col(day),
                                    hours=h, mins=m, secs=s.cast("decimal(16,6)"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def expiry_month_end(expiry: Column | str, century: int = 2000) -> Column:
    """Last day of the month an ``MM/yy`` card expiry names; null unless month is 01-12."""
    e = _col(expiry)
    pattern = r"^(0[1-9]|1[0-2])/([0-9]{2})$"
    month = F.regexp_extract(e, pattern, 1).try_cast("int")
    year = F.regexp_extract(e, pattern, 2).try_cast("int") + F.lit(century)
    first = make_date(year, month, F.lit(1))
    return F.when(e.rlike(r"^(?:0[1-9]|1[0-2])/[0-9]{2}\z"), F.last_day(first))
