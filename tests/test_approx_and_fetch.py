"""Approximate reports within their stated bounds, and run-time fetching without network."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from sluice.plans import orders, users
from sluice.sources.fetch import FetchResult, fetch_urls


def test_approx_distinct_users_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    est = {r.email_provider: r.users_estimate for r in users.approx_distinct_users_per_provider_job(spark, tables).collect()}
    exact = {r.email_provider: r.users for r in users.distinct_users_per_provider_job(spark, tables).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_approx_pax_quantiles_rank_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cleaned = orders.clean_orders_job(spark, tables).where(F.col("no_pax").isNotNull())
    groups = {}
    for r in cleaned.select("country_code", "no_pax").collect():
        groups.setdefault(r.country_code, []).append(r.no_pax)
    got = {r.country_code: r for r in orders.approx_pax_quantiles(orders.clean_orders_job(spark, tables)).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, value in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_flight_codes_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cleaned = orders.clean_orders_job(spark, tables)
    n = cleaned.count()
    exact = {r.flight_code: r["count"] for r in cleaned.where(F.col("flight_code").isNotNull()).groupBy("flight_code").count().collect()}
    got = {r.flight_code: r.bookings_estimate for r in orders.approx_top_flight_codes(cleaned).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert exact[code] >= 0.005 * n
        assert abs(est - exact[code]) <= 0.005 * n


def test_fetch_urls_file_scheme_and_failures(spark, tmp_path):
    page = tmp_path / "page.html"
    page.write_text("<html>ok</html>", encoding="utf-8")
    targets = spark.createDataFrame(
        [(1, f"  FILE://{page}"), (2, "not a url"), (3, f"file://{tmp_path}/missing.html"), (4, None)],
        "target_id long, url string",
    )
    assert "malformed" in fetch_urls(targets).where("target_id = 1").first().error  # files only on request
    got = {r.target_id: r for r in fetch_urls(targets, schemes=("http", "https", "file")).collect()}
    assert got[1].body == "<html>ok</html>" and got[1].error is None
    assert got[2].body is None and "malformed" in got[2].error
    assert got[3].body is None and got[3].error
    assert got[4].error and got[4].fetched_at is not None


def test_fetch_urls_injected_fetcher(spark):
    def fake(url: str) -> FetchResult:
        # Stands in for a remote service in this test.
        if url.endswith("boom"):
            raise RuntimeError("boom")
        return FetchResult(200, "body:" + url, None)

    targets = spark.createDataFrame([(1, "https://h.example/a"), (2, "https://h.example/boom")], "target_id long, url string")
    got = {r.target_id: r for r in fetch_urls(targets, fetcher=fake).collect()}
    assert (got[1].status, got[1].body) == (200, "body:https://h.example/a")
    assert got[2].status is None and "boom" in got[2].error
