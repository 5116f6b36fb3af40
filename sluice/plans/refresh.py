"""One run from requested URLs to published reports.

Answers are landed once, failed fetches included, and every report is built from that
landed copy: the bank report's HTML pages, the provider counts and the profile export.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.plans.banks import bank_report, bank_report_pages, publish_report_pages
from sluice.plans.fetches import fetch_targets
from sluice.plans.users import land_classified, publish_user_reports
from sluice.sources.fetch import by_source, land_fetches
from sluice.sources.html_tables import bank_rows
from sluice.sources.responses import EMPTY, MISSING, OK, with_outcome
from sluice.tables import checkpoint_dir

BANK_LIST, USER_API = "bank_list", "user_api"


def refresh_reports(
    requests: DataFrame,
    out_dir: str,
    fetch: Callable[[DataFrame], DataFrame] = fetch_targets,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Fetch ``requests`` (``target_id, source, url``) and rebuild all reports below ``out_dir``.

    ``fetch`` turns requests into one answer row each, as ``fetch_targets`` does. Returns
    ``target_id, source, outcome, records`` per request: a page or response without a body
    is ``missing``, and ``records`` counts the bank rows or user records that it gave.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    answers = land_fetches(fetch(requests.where(F.col("source").isin(BANK_LIST, USER_API))), os.path.join(out_dir, "answers"))

    pages = by_source(answers, BANK_LIST).select(F.col("target_id").alias("page_id"), F.col("body").alias("html"))
    rows = bank_rows(pages).checkpoint()
    publish_report_pages(bank_report_pages(bank_report(rows, as_of)), os.path.join(out_dir, "bank_report"))

    responses = by_source(answers, USER_API).select(F.col("target_id").alias("response_id"), "status", "body", "fetched_at")
    classified = with_outcome(responses).checkpoint()
    records = land_classified(classified, os.path.join(out_dir, "user_records"), os.path.join(out_dir, "quarantine"))
    publish_user_reports(records, out_dir, as_of)

    found = rows.select(F.col("page_id").alias("target_id")).union(records.select("response_id"))
    counts = found.groupBy("target_id").agg(F.count(F.lit(1)).alias("records"))
    outcomes = pages.select(F.col("page_id").alias("target_id"), F.lit(BANK_LIST).alias("source"), F.when(F.col("html").isNull(), MISSING).alias("outcome"))
    outcomes = outcomes.union(classified.select("response_id", F.lit(USER_API), "outcome"))
    return outcomes.join(counts, "target_id", "left").select(
        "target_id",
        "source",
        F.coalesce("outcome", F.when(F.col("records") > 0, OK).otherwise(EMPTY)).alias("outcome"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )
