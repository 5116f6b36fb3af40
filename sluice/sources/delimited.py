"""Headerless tab-separated exports read line by line with a declared positional layout.

A line is split inside the JVM (a plain one-character split, or a quote-aware regular
expression for lines holding a double quote), so the scan stays a narrow stage and
files stay splittable: a record is one line. A field that begins with a double quote
runs to its closing quote: tabs inside it do not split, the two quotes are removed and a
doubled quote stands for one. Text behind the closing quote belongs to the field too.
Records that run over several lines are read by ``sluice.sources.multiline``.

Line verdicts:

- ``blank``: empty or only spaces; ignored.
- ``dropped``: more fields than the layout; skipped.
- ``padded``: fewer fields; missing positions are null.
- ``kept``: exactly as wide as the layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import NULL_TOKENS, null_tokens

ORDER_WIDTH = 29

# Output name of each used position of the order export, as published. The other
# positions are empty in the export or repeat the departure date.
ORDER_LAYOUT: Mapping[int, str] = {
    0: "departure_date",
    1: "country_code",
    3: "lanaguage_code",
    5: "flight_code",
    8: "destination_route",
    10: "departure_loc_code",
    12: "origin_loc_code",
    14: "ticket_class",
    16: "no_pax",
    18: "ticket_type",
    21: "departure_time",
    23: "return_date",
    25: "has_promo",
    26: "country_name",
    27: "acquisition_type",
    28: "acquisition_source",
}

BLANK, DROPPED, PADDED, KEPT = "blank", "dropped", "padded", "kept"

# Possessive runs: a long quoted field takes no stack and is never tried twice.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _escaped(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("the separator is one character")
    return "\\t" if sep == "\t" else "\\" + sep if sep in r"\.^$|?*+()[]{}" else sep


def _field_regex(sep: str) -> str:
    s = _escaped(sep)
    return f"{s}({_QUOTED}[^{s}]*+|[^{s}]*+)"


def ends_open(line: Column, sep: str = "\t") -> Column:
    """Whether a line ends inside a quoted field: some fields, then a quote that nothing closes."""
    s = _escaped(sep)
    return line.rlike(f'^(?:(?:{_QUOTED}[^{s}]*+|(?!")[^{s}]*+){s})*+"[^"]*+(?:""[^"]*+)*+\\z')


def _unquoted(field: Column) -> Column:
    quoted = F.regexp_extract(field, f"^{_QUOTED}", 0)
    inside = F.replace(F.substring(quoted, 2, F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted != "", F.concat(inside, F.substring(field, F.length(quoted) + 1, F.length(field)))).otherwise(field)


def split_fields(line: Column, sep: str = "\t") -> Column:
    """The fields of a line as ARRAY<STRING>, quote-aware, enclosing quotes removed.

    Lines without a double quote take the plain single-character split; only lines
    holding a quote pay for the quote-aware regular expression.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_regex(sep)), 1)
    plain = F.split(line, _escaped(sep), -1)
    return F.when(line.contains('"'), F.transform(quoted, _unquoted)).otherwise(plain)


def field_count(line: Column, sep: str = "\t") -> Column:
    """Number of fields of a line (quote-aware), as INT, without building the fields for
    lines that hold no double quote."""
    plain = F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit(""))) + 1
    return F.when(line.contains('"'), F.size(split_fields(line, sep))).otherwise(plain).cast("int")


def is_blank(line: Column) -> Column:
    """Empty or only spaces."""
    return F.trim(line) == ""


def verdict(line: Column, n_fields: Column, width: int = ORDER_WIDTH) -> Column:
    return (
        F.when(is_blank(line), BLANK)
        .when(n_fields > width, DROPPED)
        .when(n_fields < width, PADDED)
        .otherwise(KEPT)
    )


def line_verdicts(
    lines: DataFrame, width: int = ORDER_WIDTH, line_col: str = "line", keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """One row per line: ``keep`` columns, ``n_fields`` and ``verdict``."""
    counted = lines.select(*keep, F.col(line_col).alias("_line"), field_count(F.col(line_col)).alias("n_fields"))
    return counted.select(*keep, "n_fields", verdict(F.col("_line"), F.col("n_fields"), width).alias("verdict"))


def field_name(i: int) -> str:
    return f"c{i}"


def read_delimited(
    lines: DataFrame,
    width: int = ORDER_WIDTH,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id",),
    tokens: Iterable[str] = NULL_TOKENS,
    sep: str = "\t",
) -> DataFrame:
    """Positional text fields ``c0 .. c<width-1>`` of the usable lines.

    Blank and over-wide lines are skipped, short lines padded with nulls, and fields
    equal to a null marker read as null. Other text is kept exactly, untrimmed.
    """
    tokens = list(tokens)
    line = F.col(line_col)
    usable = lines.where(~is_blank(line) & (field_count(line, sep) <= width))
    split = usable.select(*keep, split_fields(line, sep).alias("_f"))
    return split.select(
        *keep, *[null_tokens(F.get(F.col("_f"), i), tokens).alias(field_name(i)) for i in range(width)]
    )


def apply_layout(fields: DataFrame, layout: Mapping[int, str] = ORDER_LAYOUT, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Name positional fields by a position -> name layout, in position order."""
    return fields.select(*keep, *[F.col(field_name(i)).alias(name) for i, name in sorted(layout.items())])
