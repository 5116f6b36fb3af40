"""Fetching with retries: every target lands once, and no host gets more requests than allowed."""

from __future__ import annotations

import os
import time

import pytest

from sluice.sources.fetch import FetchResult
from sluice.streaming.fetching import fetch_batch, polite_fetch, read_fetched, start_fetching, target_stream
from sluice.tables import stream_session

SCHEMA = "target_id long, source string, url string"


def counting_fetcher(folder, failures):
    """Leaves one file per request with its begin and end; a URL fails as often as ``failures`` says."""

    def fetch(url):
        host, name = url.split("/")[2:]
        begin = time.time()
        time.sleep(0.05)
        earlier = sum(f.startswith(f"{host} {name} ") for f in os.listdir(folder))
        with open(os.path.join(folder, f"{host} {name} {begin} {time.time()}"), "w"):
            pass
        if earlier < failures.get(name, 0):
            return FetchResult(None, None, "timed out")
        return FetchResult(200, f"body of {name}", None)

    return fetch


def most_open(folder, host):
    spans = [tuple(map(float, f.split()[2:])) for f in os.listdir(folder) if f.startswith(host + " ")]
    return max(sum(a <= begin < b for a, b in spans) for begin, _ in spans)


def test_brief_failures_cost_no_page_and_hosts_are_not_overrun(spark, tmp_path):
    source, table, requests = (str(tmp_path / name) for name in ("in", "answers", "requests"))
    os.mkdir(requests)
    targets = [(i, "bank_list", f"http://{'big' if i % 4 else 'small'}.test/p{i}") for i in range(24)]
    targets += [(90, "bank_list", "not a url"), (91, "bank_list", None)]
    spark.createDataFrame(targets, SCHEMA).write.parquet(source)
    fetch = polite_fetch(counting_fetcher(requests, {"p1": 2, "p2": 4, "p3": 9}), most_open=2, tasks=8)
    for _ in range(2):  # the second start finds nothing to do
        stream = target_stream(stream_session(spark), source)
        start_fetching(stream, table, str(tmp_path / "checkpoint"), fetch, most_attempts=4, pause=0.01).awaitTermination()
    found = {r.target_id: (r.outcome, r.attempts, r.body) for r in read_fetched(spark, table).collect()}
    want = {i: ("ok", 1, f"body of p{i}") for i in range(24)}
    want |= {1: ("ok", 3, "body of p1"), 2: ("failed", 4, None), 3: ("failed", 4, None), 90: ("failed", 4, None), 91: ("failed", 4, None)}
    assert found == want and read_fetched(spark, table).count() == len(targets)
    assert most_open(requests, "big.test") <= 2 and most_open(requests, "small.test") <= 2
    assert len(os.listdir(requests)) == 21 + 3 + 4 + 4


def test_stop_between_attempts_repeats_none(spark, tmp_path):
    targets = spark.createDataFrame([(i, "bank_list", f"http://x.test/{i}") for i in range(3)], SCHEMA)
    made = []

    def answer(requests, attempt):
        if attempt == 3 and 3 not in made:
            made.append(3)
            raise KeyboardInterrupt  # stopped before the third attempt was written
        made.append(attempt)
        body = f"case when target_id < {attempt - 1} then 'page' end as body"
        return requests.selectExpr("*", body, "cast(null as string) as error")

    folder = str(tmp_path / "answers/batch=0")
    with pytest.raises(KeyboardInterrupt):
        fetch_batch(targets, folder, answer, pause=0.0)
    fetch_batch(targets, folder, answer, pause=0.0)
    assert made == [1, 2, 3, 3, 4]
    found = sorted(map(tuple, read_fetched(spark, str(tmp_path / "answers")).collect()))
    assert found == [(0, "ok", 2, "page"), (1, "ok", 3, "page"), (2, "ok", 4, "page")]
