"""HTML tables of fetched pages as rows of cell texts.

Parsing runs in Python workers over Arrow batches (``mapInPandas``) with the standard
library's tolerant tokenizer; only the key columns and the page text cross into
Python, and one page is parsed at a time, so memory stays bounded by the largest page.

Cell text: nested markup removed and pieces joined without separator, entities decoded,
white-space runs collapsed to one space, trimmed; empty text is null. A cell with
``colspan`` k fills k columns, at most 1,000 as in browsers. A cell missing its closing
tag ends at the next cell or row. The header is the first row when it is made of ``th``
cells; body rows are rows holding at least one ``td`` cell.

``extract_html_tables`` reads rows as they are written. ``html_table_grids`` lays a table
out as it is seen, with cells that span rows repeated in each of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sluice.tables import ship_package

# Output rows, and cells in them, handed back to Spark at a time, so memory does not grow with the batch.
ROWS_PER_CHUNK = 4096
CELLS_PER_CHUNK = 1 << 18

# Browsers read larger spans as these.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534


class Cell(NamedTuple):
    kind: str
    text: str | None
    columns: int = 1
    rows: int = 1


class Row(NamedTuple):
    """A row as written, and the part of the table it stands in: ``thead``, ``tbody`` or ``tfoot``."""

    part: str
    cells: list[Cell]

    def texts(self) -> list[str | None]:
        return [cell.text for cell in self.cells for _ in range(cell.columns)]

    def only_headers(self) -> bool:
        return all(cell.kind == "th" for cell in self.cells)

    def holds_data(self) -> bool:
        return any(cell.kind == "td" for cell in self.cells)


def _span(value: str | None, most: int) -> int:
    """A span as written, between 1 and ``most``; 1 where it is missing or no whole number."""
    digits = (value or "").strip()
    if len(digits) > 18 and digits.isdecimal():
        return most
    try:
        return min(max(int(digits), 1), most)
    except ValueError:
        return 1


class _Table:
    __slots__ = ("rows", "row", "cell", "part")

    def __init__(self) -> None:
        self.rows: list[Row] = []
        self.row: Row | None = None
        self.cell: tuple[str, list[str], int, int] | None = None
        self.part = "tbody"

    def open_row(self) -> None:
        self.row = Row(self.part, [])

    def close_cell(self) -> None:
        if self.cell is None:
            return
        kind, parts, *spans = self.cell
        text = " ".join("".join(parts).split()) or None
        if self.row is None:
            self.open_row()
        self.row.cells.append(Cell(kind, text, *spans))
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


class TableParser(HTMLParser):
    """Collects every ``<table>`` of a document, in order of their opening tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._open: list[_Table] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self._open.append(t)
            return
        if not self._open:
            return
        t = self._open[-1]
        if tag == "tr":
            t.close_row()
            t.open_row()
        elif tag in ("td", "th"):
            t.close_cell()
            if t.row is None:
                t.open_row()
            spans = dict(attrs)
            t.cell = (tag, [], _span(spans.get("colspan"), MOST_COLUMNS), _span(spans.get("rowspan"), MOST_ROWS))
        elif tag in ("thead", "tbody", "tfoot"):
            t.part = tag

    def handle_endtag(self, tag: str) -> None:
        if not self._open:
            return
        t = self._open[-1]
        if tag == "table":
            t.close_row()
            self._open.pop()
        elif tag == "tr":
            t.close_row()
        elif tag in ("td", "th"):
            t.close_cell()
        elif tag in ("thead", "tfoot"):
            t.part = "tbody"

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1].cell is not None:
            self._open[-1].cell[1].append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers read ``<![x[`` as a comment; the standard parser raises an error.
        return self.parse_bogus_comment(i)

    def finish(self) -> list[_Table]:
        self.close()
        while self._open:
            self._open.pop().close_row()
        return self.tables


HEADER_TH, HEADER_FIRST_ROW = "th", "first_row"


def parse_tables(html: str, header_rule: str = HEADER_TH) -> list[tuple[list[str | None] | None, list[list[str | None]]]]:
    """``(header, body_rows)`` per table of a document.

    With ``header_rule="th"`` the header is the first row when it is made of ``th``
    cells (else null) and body rows are all rows holding a ``td`` cell. With
    ``"first_row"`` the first row is the header whatever its cells, and body rows are
    the later rows holding a ``td`` cell.
    """
    if header_rule not in (HEADER_TH, HEADER_FIRST_ROW):
        raise ValueError(f"unknown header rule {header_rule!r}")
    out = []
    for rows in _written_tables(html):
        header = None
        if header_rule == HEADER_FIRST_ROW:
            header = rows[0].texts() if rows else None
            candidates = rows[1:]
        else:
            if rows and rows[0].cells and rows[0].only_headers():
                header = rows[0].texts()
            candidates = rows
        out.append((header, [row.texts() for row in candidates if row.holds_data()]))
    return out


def _written_tables(html: str) -> list[list[Row]]:
    parser = TableParser()
    parser.feed(html)
    return [table.rows for table in parser.finish()]


def lay_out(rows: Iterable[Row]) -> Iterator[list[str | None]]:
    """The lines of one part of a table, with every cell in all places it spans.

    Texts that reach down from earlier lines keep their columns: each stands before the
    first own cell that would start at its column or right of it, the others at the end.
    Cells that span more rows than there are make lines of their own.
    """
    rows = iter(rows)
    reaching: list[tuple[int, str | None, int]] = []
    while (row := next(rows, None)) is not None or reaching:
        line: list[str | None] = []
        below: list[tuple[int, str | None, int]] = []

        def place(column: int, text: str | None, left: int) -> None:
            line.append(text)
            if left > 1:
                below.append((column, text, left - 1))

        waiting = deque(reaching)
        for cell in row.cells if row else ():
            while waiting and waiting[0][0] <= len(line):
                place(*waiting.popleft())
            for _ in range(cell.columns):
                place(len(line), cell.text, cell.rows)
        for held in waiting:
            place(*held)
        yield line
        reaching = below


def table_grids(html: str) -> Iterator[tuple[int, int, list[str | None]]]:
    """``(table, line, texts)`` of every table of a document, its head first and its foot last.

    Where no row stands in a ``thead``, the first rows that hold nothing but ``th`` cells are
    the head. No cell reaches from one part into the next.
    """
    for number, rows in enumerate(_written_tables(html)):
        parts = {part: [row for row in rows if row.part == part] for part in ("thead", "tbody", "tfoot")}
        if not parts["thead"]:
            body = parts["tbody"]
            top = next((i for i, row in enumerate(body) if not row.only_headers()), len(body))
            parts["thead"], parts["tbody"] = body[:top], body[top:]
        lines = (line for part in parts.values() for line in lay_out(part))
        yield from ((number, i, line) for i, line in enumerate(lines))


def _rows_of_pages(
    pages: DataFrame, html_col: str, keep: Sequence[str], fields: Sequence[StructField], read: Callable[[str], Iterable[tuple]]
) -> DataFrame:
    """``keep`` and what ``read`` makes of each page; the last field holds the cells of a row."""
    ship_package(pages.sparkSession)
    schema = StructType([*(pages.schema[k] for k in keep), *fields])
    columns = schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            cells = 0
            for *key, html in batch.itertuples(index=False, name=None):
                for row in read(html) if isinstance(html, str) else ():
                    out.append((*key, *row))
                    cells += len(row[-1])
                    if len(out) >= ROWS_PER_CHUNK or cells >= CELLS_PER_CHUNK:
                        yield pd.DataFrame(out, columns=columns)
                        out, cells = [], 0
            if out:
                yield pd.DataFrame(out, columns=columns)

    return pages.select(*keep, F.col(html_col).alias("_html")).mapInPandas(run, schema)


def extract_html_tables(
    pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id",), header_rule: str = HEADER_TH
) -> DataFrame:
    """One row per body row of every table of every page: ``keep`` columns, ``table_idx``,
    ``row_pos``, ``header`` and ``cells``. Pages without tables give no rows."""
    fields = [
        StructField("table_idx", IntegerType(), False),
        StructField("row_pos", IntegerType(), False),
        StructField("header", ArrayType(StringType()), True),
        StructField("cells", ArrayType(StringType()), True),
    ]

    def read(html: str) -> Iterator[tuple]:
        for number, (header, body) in enumerate(parse_tables(html, header_rule)):
            yield from ((number, i, header, cells) for i, cells in enumerate(body))

    return _rows_of_pages(pages, html_col, keep, fields, read)


def html_table_grids(pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per line of every table as it is seen: ``keep`` columns, ``table_idx``,
    ``grid_row`` and ``cells`` (see ``table_grids``). Pages without tables give no rows."""
    fields = [
        StructField("table_idx", IntegerType(), False),
        StructField("grid_row", IntegerType(), False),
        StructField("cells", ArrayType(StringType()), True),
    ]
    return _rows_of_pages(pages, html_col, keep, fields, table_grids)


# Header text of each bank list column (nested label spans joined) and its output name.
BANK_COLUMNS: Mapping[str, str] = {
    "Bank NameBank": "bank_nm",
    "CityCity": "city",
    "StateSt": "state",
    "Closing DateClosing": "close_dt",
    "CertCert": "cert",
}


def cells_by_header(rows: DataFrame, columns: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Read each named column from ``cells`` at the position of its header text."""
    out = list(keep)
    for header_text, name in columns.items():
        pos = F.array_position(F.col("header"), header_text)
        out.append(F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))).alias(name))
    return rows.select(*out)


def bank_rows(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Failed-bank rows from the first table of each page, columns found by the text of
    the table's first row."""
    tables = extract_html_tables(pages, keep=keep, header_rule=HEADER_FIRST_ROW).where(F.col("table_idx") == 0)
    return cells_by_header(tables, BANK_COLUMNS, [*keep, "row_pos"])
