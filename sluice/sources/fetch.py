"""Fetch URLs at run time inside tasks and land status, body and error per request.

Each task fetches its partition's URLs with a bounded thread pool, a per-request
timeout. A failed or refused fetch becomes a row with an error
message; it never fails the job. The fetcher is injectable, so tests and other
transports need no network.

Fetching is not idempotent (a remote list may change between attempts, and a retried
task fetches again), so land the result once, with ``land_fetches``, and run every
later job from that landed copy.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from sluice.tables import ship_package

ALLOWED_SCHEMES = ("http", "https")


@dataclass(frozen=True)
class FetchResult:
    status: int | None
    body: str | None
    error: str | None


Fetcher = Callable[[str], FetchResult]


def normalize_url(url: str | None, schemes: tuple[str, ...] = ALLOWED_SCHEMES) -> str | None:
    """Trim surrounding spaces and lower-case the scheme; None when not a usable URL."""
    if url is None:
        return None
    url = url.strip()
    try:
        parts = urllib.parse.urlsplit(url)
    except ValueError:
        return None
    scheme = parts.scheme.lower()
    if scheme not in schemes or (scheme != "file" and not parts.netloc):
        return None
    return urllib.parse.urlunsplit((scheme, *parts[1:]))


#: Bytes of a body that are read at most by default.
MOST_BYTES = 64 << 20


def http_fetcher(timeout: float = 10.0, most_bytes: int = MOST_BYTES) -> Fetcher:
    """A fetcher over ``urllib``: GET with a timeout. An answer longer than ``most_bytes`` is an error without a body."""

    def fetch(url: str) -> FetchResult:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                data = resp.read(most_bytes + 1)
                status = getattr(resp, "status", None)
                if len(data) > most_bytes:
                    return FetchResult(status, None, f"body over {most_bytes} bytes")
                charset = resp.headers.get_content_charset() if resp.headers else None
                return FetchResult(status, data.decode(charset or "utf-8", errors="replace"), None)
        except urllib.error.HTTPError as e:
            body = None
            try:
                body = e.read(most_bytes).decode("utf-8", errors="replace")
            except Exception:
                body = None
            return FetchResult(e.code, body, f"HTTP {e.code}")
        except Exception as e:
            return FetchResult(None, None, f"{type(e).__name__}: {e}")

    return fetch


FETCH_SCHEMA_FIELDS = [
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
]


def fetch_urls(
    targets: DataFrame,
    url_col: str = "url",
    keep: tuple[str, ...] = ("target_id",),
    fetcher: Fetcher | None = None,
    concurrency: int = 8,
    schemes: tuple[str, ...] = ALLOWED_SCHEMES,
) -> DataFrame:
    """One row per target: ``keep`` columns, ``url``, ``status``, ``body``, ``error``,
    ``fetched_at``.

    Add ``file`` to ``schemes`` only for URL tables you trust: it lets them read files of
    the executors.
    """
    ship_package(targets.sparkSession)
    fetch = fetcher or http_fetcher()
    keep = tuple(k for k in keep if k != url_col)
    schema = StructType([*(targets.schema[k] for k in keep), StructField("url", StringType(), True), *FETCH_SCHEMA_FIELDS])

    def one(url: str | None) -> tuple:
        target = normalize_url(url, schemes)
        if target is None:
            result = FetchResult(None, None, "unsupported or malformed URL")
        else:
            try:
                result = fetch(target)
            except Exception as e:
                result = FetchResult(None, None, f"{type(e).__name__}: {e}")
        return result.status, result.body, result.error, dt.datetime.now(dt.timezone.utc)

    chunk = max(1, concurrency) * 4

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                # Yield a few requests' worth at a time: at most ``chunk`` bodies are held.
                for start in range(0, len(batch), chunk):
                    part = batch.iloc[start : start + chunk]
                    urls = part[url_col].tolist()
                    results = list(pool.map(one, urls))
                    out = part[list(keep)].copy()
                    out["url"] = urls
                    out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                    out["body"] = [r[1] for r in results]
                    out["error"] = [r[2] for r in results]
                    out["fetched_at"] = pd.to_datetime([r[3] for r in results], utc=True)
                    yield out

    return targets.select(*keep, url_col).mapInPandas(run, schema)


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched rows once as Parquet and return the landed copy."""
    fetched.write.mode("overwrite").parquet(path)
    return fetched.sparkSession.read.parquet(path)


def by_source(fetched: DataFrame, source: str) -> DataFrame:
    return fetched.where(F.col("source") == source)
