"""Fetching feeds and article pages, and the queue of pages still to fetch.

``fetch_urls`` turns a table of URLs into ``url, fetched_at, http_status,
body, error`` rows. URLs are de-duplicated and grouped by host, so each task
talks to few hosts and one connection per host serves its URLs; a failed
request is retried with a doubling pause. The transport is a plain function
``url -> (status, body)`` so that a deployment plugs in its HTTP client (with
its User-Agent, timeouts and proxies) and tests use local files.

``fetch_queue`` lists the links of new entries that have no successful page
yet, with the host to group them by and the attempts made so far.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pauses before the retries of a failed request, in seconds.
RETRY_PAUSES = (1, 2, 4)

# A host's URLs are spread over at most this many tasks, so one host that
# serves most feeds does not leave a single task fetching all of them.
HOST_SPLITS = 8

FETCHED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def host_of(url: F.Column) -> F.Column:
    """The lower-cased host of a URL, or null when it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)", 2), F.lit("")))


def file_transport(url: str) -> tuple[int, str]:
    """Read ``file://`` URLs from the local disk: 200 and the text, or 404."""
    path = urlsplit(url).path
    try:
        with open(path, encoding="utf-8") as f:
            return 200, f.read()
    except FileNotFoundError:
        return 404, None


def _fetch_one(url, transport, pauses, sleep):
    error = None
    for attempt in range(len(pauses) + 1):
        try:
            status, body = transport(url)
            if status < 500:
                return status, body, None
            error = f"status {status}"
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < len(pauses):
            sleep(pauses[attempt])
    return status, body, error


def _fetch_batches(transport, pauses, sleep):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                status, body, error = _fetch_one(url, transport, pauses, sleep)
                rows.append((url, pd.Timestamp.now(tz="UTC").tz_localize(None), status, body, error))
            out = pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return run


def fetch_urls(
    urls: DataFrame,
    transport: Callable[[str], tuple[int, str]] = file_transport,
    pauses=RETRY_PAUSES,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every distinct URL of ``urls`` (column ``url``) once.

    Rows are grouped by host (each host split over at most ``HOST_SPLITS``
    tasks) before the fetch so that a task's requests share connections. A
    request that raises or answers 5xx is retried after each pause in
    ``pauses``; the last answer is kept with the error text.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    salt = F.pmod(F.xxhash64("url"), F.lit(HOST_SPLITS))
    # An explicit task count: the rows are tiny but each costs a request, and
    # adaptive execution would merge a small shuffle into very few tasks.
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_host = (
        distinct.withColumn("_host", host_of(F.col("url")))
        .repartition(tasks, "_host", salt)
        .sortWithinPartitions("_host")
    )
    return by_host.select("url").mapInPandas(_fetch_batches(transport, pauses, sleep), FETCHED)


def fetch_queue(entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Links of new entries without a successful page, with what was tried.

    ``entries`` carries ``guid, timest, link, polled_at``; ``fetches`` is the
    fetch log. One row per link: its host, the number of post keys that need
    it, when it was first seen, the attempts so far, and the latest attempt's
    time and status.
    """
    ok = fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select(F.col("url").alias("link"))
    wanted = entries.where(F.col("link").isNotNull()).join(ok, "link", "left_anti")
    needs = wanted.groupBy("link").agg(
        F.count_distinct("guid", "timest").alias("n_posts"), F.min("polled_at").alias("first_seen")
    )
    tried = (
        fetches.dropDuplicates(["url", "fetched_at"])
        .groupBy(F.col("url").alias("link"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by(F.struct("fetched_at", "http_status"), F.col("fetched_at")).alias("last"),
        )
    )
    return needs.join(tried, "link", "left").select(
        F.col("link").alias("url"), host_of(F.col("link")).alias("host"), "n_posts", "first_seen",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.fetched_at").alias("last_attempt_at"), F.col("last.http_status").alias("last_status"),
    )
