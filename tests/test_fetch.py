"""Fetching URLs with an injected transport, and the queue of pages to fetch."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedloom import jobs, params
from feedloom.operators import ingest
from feedloom.sources import feeds, fetch
from feedloom.tables import read_table


def test_fetch_urls_reads_local_files_once_per_url(spark):
    folder = tempfile.mkdtemp(prefix="fetch-test-")
    # Made-up pages for the test.
    for name, text in (("a.html", "<article>A</article>"), ("b.xml", "<rss/>")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    urls = spark.createDataFrame(
        [(f"file://{folder}/a.html",), (f"file://{folder}/a.html",), (f"file://{folder}/b.xml",), (f"file://{folder}/gone",), (None,)],
        "url string",
    )
    got = {r.url: (r.http_status, r.body, r.error) for r in fetch.fetch_urls(urls, pauses=()).collect()}
    assert got == {
        f"file://{folder}/a.html": (200, "<article>A</article>", None),
        f"file://{folder}/b.xml": (200, "<rss/>", None),
        f"file://{folder}/gone": (404, None, None),
    }


def test_fetch_retries_with_doubling_pauses():
    calls, pauses = [], []

    def flaky(url):
        calls.append(url)
        if len(calls) < 3:
            raise OSError("connection reset")
        return 200, "ok"

    assert fetch._fetch_one("u", flaky, (1, 2, 4), pauses.append) == (200, "ok", None)
    assert pauses == [1, 2]
    calls.clear()
    pauses.clear()
    status, body, error = fetch._fetch_one("u", lambda u: (503, None), (1, 2, 4), pauses.append)
    assert (status, body, error, pauses) == (503, None, "status 503", [1, 2, 4])


def test_host_of(spark):
    rows = spark.createDataFrame([("https://User@Blog.Example:8080/x?y",), ("file:///tmp/a",), ("nope",)], "url string")
    assert [r.h for r in rows.select(fetch.host_of(rows.url).alias("h")).collect()] == ["blog.example", None, None]


def test_fetch_queue_matches_rule(spark, sf001):
    as_of, days = params.DEFAULT_AS_OF, 30
    parsed = feeds.parse_polls(read_table(spark, sf001, "feed_polls"))
    fresh_new = ingest.new_entries(parsed, read_table(spark, sf001, "post_store"), as_of, days).collect()
    fetches = read_table(spark, sf001, "article_fetches").collect()
    ok = {f.url for f in fetches if f.http_status == 200 and f.html is not None}
    want = {}
    for e in fresh_new:
        if e.link is not None and e.link not in ok:
            keys, first = want.get(e.link, (set(), e.polled_at))
            want[e.link] = (keys | {(e.guid, e.timest)}, min(first, e.polled_at))
    got = {r.url: r for r in jobs.fetch_queue(spark, sf001, as_of, days).collect()}
    assert set(got) == set(want) and want
    for url, (keys, first) in want.items():
        assert got[url].n_posts == len(keys) and got[url].first_seen == first
        tries = {(f.fetched_at, f.http_status) for f in fetches if f.url == url}
        assert got[url].attempts == len(tries)
        if tries:
            assert (got[url].last_attempt_at, got[url].last_status) == max(tries, key=lambda t: t[0])
    assert all(isinstance(r.first_seen, dt.datetime) for r in got.values())


def test_a_busy_host_is_split_over_several_tasks(spark):
    urls = spark.createDataFrame([(f"https://busy.example/{i}",) for i in range(200)], "url string")
    fetched = fetch.fetch_urls(urls, transport=lambda u: (200, "x"), pauses=())
    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_host" in plan and "xxhash64(url" in plan
    tasks = fetched.select(F.spark_partition_id().alias("p")).distinct().count()
    assert 1 < tasks <= fetch.HOST_SPLITS
    assert fetched.count() == 200
