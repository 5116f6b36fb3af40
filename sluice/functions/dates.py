"""Mixed-format date, time and integer parsing as native column expressions.

Every pattern is checked by shape first and by calendar second (month range and days
in the month, by integer arithmetic rather than a formatter), so a value either becomes
a canonical string or null; nothing here can fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import ARABIC_INDIC_DIGITS, fold_digits

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


@dataclass(frozen=True)
class DatePattern:
    """A date shape: a full-match regex and the positions (1-based) of year, month and
    day among the text's runs of digits and letters.

    ``century`` is prefixed to a two-digit year; ``month_names`` makes the month an
    English abbreviation instead of a number; ``compact`` reads an 8-digit run as
    year, month and day.
    """

    name: str
    regex: str
    year: int
    month: int
    day: int
    century: str = ""
    month_names: bool = False
    compact: bool = False


_MON = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_TOKEN = r"[0-9]+|[A-Za-z]+"

# Tried in this order; the first that reads the text as a real calendar date wins.
DEFAULT_DATE_PATTERNS: tuple[DatePattern, ...] = (
    DatePattern("Y-M-D", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", 1, 2, 3),
    DatePattern("YYYYMMDD", r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", 1, 1, 1, compact=True),
    DatePattern("Y/M/D", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", 1, 2, 3),
    DatePattern("M/D/Y", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 1, 2),
    DatePattern("D/M/Y", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 2, 1),
    DatePattern("M/D/YY", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", 3, 1, 2, century="20"),
    DatePattern("D/M/YY", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", 3, 2, 1, century="20"),
    DatePattern("DDMonYY", r"^([0-9]{1,2})" + _MON + r"([0-9]{2})\z", 3, 2, 1, century="20", month_names=True),
)


def _month_number(name: Column) -> Column:
    expr = None
    for i, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = F.when(name == abbreviation, F.lit(i)) if expr is None else expr.when(name == abbreviation, F.lit(i))
    return expr


def days_in_month(year: Column, month: Column) -> Column:
    """Days of a month in the proleptic Gregorian calendar (integer arithmetic only)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _candidate(text: Column, tokens: Column, p: DatePattern) -> Column:
    """``yyyy-MM-dd`` when the text has the pattern's shape and its parts form a real
    calendar date, else null."""

    def part(i: int) -> Column:
        return F.get(tokens, i - 1)

    if p.compact:
        whole = F.get(tokens, 0)
        year, month, day = (F.substring(whole, start, size) for start, size in ((1, 4), (5, 2), (7, 2)))
    else:
        year, month, day = part(p.year), part(p.month), part(p.day)
    year = F.concat(F.lit(p.century), year).try_cast("int")
    month = _month_number(month) if p.month_names else month.try_cast("int")
    day = day.try_cast("int")
    real = (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(text.rlike(p.regex), F.when(real, F.format_string("%04d-%02d-%02d", year, month, day)))


def date_text(c: Column) -> Column:
    """The part of a date field that is parsed: digits folded, trimmed, up to the first space."""
    return F.substring_index(F.trim(fold_digits(c)), " ", 1)


def parse_date_text(text: Column, patterns: Sequence[DatePattern] = DEFAULT_DATE_PATTERNS) -> Column:
    """Canonical ``yyyy-MM-dd`` from already prepared text (see ``date_text``).

    The text's runs of digits and letters are extracted once and bound, with the text,
    through a one-element ``transform``; the patterns are then tried in order and read
    their parts from the bound runs instead of re-running a regular expression for
    every reference.
    """
    bound = F.struct(text.alias("text"), F.regexp_extract_all(text, F.lit(_TOKEN), 0).alias("tokens"))
    return F.transform(
        F.array(bound), lambda b: F.coalesce(*[_candidate(b["text"], b["tokens"], p) for p in patterns])
    )[0]


def normalize_date(c: Column, patterns: Sequence[DatePattern] = DEFAULT_DATE_PATTERNS) -> Column:
    """Mixed-format date text to ``yyyy-MM-dd``; null when no pattern gives a real date."""
    return parse_date_text(date_text(c), patterns)


def return_date_gate(c: Column) -> Column:
    """Only slash-written dates or dates with an Arabic-Indic zero are read as return dates."""
    return c.contains("/") | c.contains(ARABIC_INDIC_DIGITS[0])


def normalize_return_date(c: Column, gated: bool = True) -> Column:
    """``normalize_date`` behind the return-date gate (or without it when ``gated`` is False)."""
    parsed = normalize_date(c)
    return F.when(return_date_gate(c), parsed) if gated else parsed


_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def normalize_time(c: Column) -> Column:
    """Exactly ``H:M:S`` after digit folding, within a 24-hour day, to ``HH:mm:ss``."""
    folded = fold_digits(c)
    # Once the shape matched, the parts are the pieces between the colons.
    parts = F.split(folded, ":", -1)
    h, m, s = (F.get(parts, i).try_cast("int") for i in range(3))
    valid = folded.rlike(_TIME) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s))


def to_int(c: Column) -> Column:
    """An optional '-' and ASCII digits, after trimming spaces, as a 32-bit integer."""
    t = F.trim(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))
