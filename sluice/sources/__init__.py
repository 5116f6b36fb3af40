"""Readers that turn raw inputs into typed DataFrames."""

from sluice.sources.delimited import (
    ORDER_LAYOUT,
    ORDER_WIDTH,
    apply_layout,
    line_verdicts,
    read_delimited,
    split_fields,
)
from sluice.sources.fetch import fetch_urls, http_fetcher
from sluice.sources.html_tables import bank_rows, extract_html_tables, parse_tables
from sluice.sources.records import read_records
from sluice.sources.responses import (
    USER_FIELDS,
    classify_responses,
    decode_user_records,
    land_user_records,
    quarantined_responses,
    with_outcome,
)

__all__ = [
    "ORDER_LAYOUT",
    "ORDER_WIDTH",
    "USER_FIELDS",
    "apply_layout",
    "bank_rows",
    "classify_responses",
    "decode_user_records",
    "extract_html_tables",
    "fetch_urls",
    "http_fetcher",
    "land_user_records",
    "line_verdicts",
    "parse_tables",
    "quarantined_responses",
    "read_delimited",
    "read_records",
    "split_fields",
    "with_outcome",
]
