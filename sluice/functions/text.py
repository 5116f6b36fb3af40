"""Text column functions: null markers, digit folding, numerals, casing, providers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that read as missing: the default missing-value markers of common
# delimited-file readers (pandas 1.x), plus the empty string.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Arabic-Indic digits U+0660..U+0669 and extended Arabic-Indic (Persian) digits
# U+06F0..U+06F9, each followed by the ASCII digits of the same values.
ARABIC_INDIC_DIGITS = "".join(chr(0x0660 + i) for i in range(10))
PERSIAN_DIGITS = "".join(chr(0x06F0 + i) for i in range(10))
ASCII_DIGITS = "0123456789"


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value unchanged."""
    return F.when(~c.isin(list(tokens)), c)


def fold_digits(c: Column) -> Column:
    """Replace Arabic-Indic and Persian digits by ASCII digits; length never changes."""
    return F.translate(c, ARABIC_INDIC_DIGITS + PERSIAN_DIGITS, ASCII_DIGITS * 2)


def is_numeric(c: Column) -> Column:
    """True when the value is non-empty and every character is a Unicode number (category N)."""
    return c.rlike(r"^\p{N}+\z")


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of the single character ``ch``, as INT."""
    if len(ch) != 1:
        raise ValueError("count_char counts one character")
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def lower_text(c: Column) -> Column:
    """Lower-case by Unicode rules; spaces and punctuation are kept."""
    return F.lower(c)


def upper_text(c: Column) -> Column:
    """Upper-case by Unicode rules; nulls stay null."""
    return F.upper(c)


def email_provider(c: Column) -> Column:
    """Text after the last '@'; the whole value without '@'; empty when it ends in '@'."""
    return F.substring_index(c, "@", -1)


def html_escape(c: Column) -> Column:
    """Escape the five HTML special characters, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
