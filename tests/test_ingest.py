"""The incremental core against direct Python versions of its rules."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom import jobs, params
from feedloom.operators import entries as E
from feedloom.operators import ingest
from feedloom.sources import feeds, registry
from feedloom.tables import read_table

AS_OF, DAYS = 1709251200, 7


def _valid_rows(spark, folder):
    parsed = feeds.parse_polls(read_table(spark, folder, "feed_polls"))
    return parsed, E.valid_entries(parsed).collect()


def test_new_entries_match_rule(spark, sf001):
    parsed, valid = _valid_rows(spark, sf001)
    store = read_table(spark, sf001, "post_store")
    cut = params.cutoff(AS_OF, DAYS)
    known = {r.guid for r in store.collect() if r.timest > 1 and r.timest > cut}
    want = {(r.poll_id, r.entry_pos) for r in valid if r.timest > cut and r.guid not in known}
    got = {(r.poll_id, r.entry_pos) for r in ingest.new_entries(parsed, store, AS_OF, DAYS).collect()}
    assert got == want and want


def test_visible_only_known_guids(spark):
    store = spark.createDataFrame(
        [("a", 100, "y"), ("b", 100, "n"), ("c", 100, None), ("d", 10, "y"), ("all", 0, "y")],
        "guid string, timest bigint, visible string",
    )
    visible = {r.guid for r in ingest.known_guids(store, 50 + 86400, 1).collect()}
    everything = {r.guid for r in ingest.known_guids(store, 50 + 86400, 1, visible_only=False).collect()}
    assert visible == {"a"} and everything == {"a", "b", "c"}


def test_last_write_wins_prefers_later_registry_line(spark):
    feeds_df = spark.createDataFrame([("early", "u1", 1), ("late", "u2", 9)], "blogsource string, url string, line_no bigint")
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [("g", 5, "late", 1, 0, at, "l"), ("g", 5, "early", 2, 3, dt.datetime(2024, 2, 1), "l"),
         ("g", 6, "gone", 3, 0, at, "l"), ("h", 5, "early", 1, 1, at, "l"), ("h", 5, "early", 1, 4, at, "l")],
        "guid string, timest bigint, blogsource string, poll_id bigint, entry_pos int, polled_at timestamp, link string",
    )
    got = {(r.guid, r.timest): (r.blogsource, r.entry_pos) for r in ingest.last_write_wins(rows, feeds_df).collect()}
    assert got == {("g", 5): ("late", 0), ("g", 6): ("gone", 0), ("h", 5): ("early", 4)}


def test_registry_rules(spark):
    lines = spark.createDataFrame(
        [(1, "a, http://x/1"), (2, ""), (3, "# comment"), (4, "  b ,\thttp://x/2?q=1,2 "), (5, "a, http://x/3"),
         (6, "all, http://x/all"), (7, "c, http://x/3"), (8, " , http://x/4")],
        "line_no bigint, line string",
    )
    got = {r.blogsource: (r.url, r.line_no) for r in registry.read_feed_registry(lines).collect()}
    assert got == {"a": ("http://x/3", 5), "b": ("http://x/2?q=1,2", 4), "c": ("http://x/3", 7)}
    conflicts = {(r.kind, r.value): r.members for r in registry.registry_conflicts(lines).collect()}
    assert conflicts == {("name", "a"): ["http://x/1", "http://x/3"], ("url", "http://x/3"): ["a", "c"]}


def test_ingest_twice_adds_nothing(spark, sf001):
    from feedloom.plans import ingest as plan
    from feedloom.session import run_dir

    inputs = jobs._inputs(spark, sf001)
    out = run_dir(spark, "test-ingest")
    first = plan.run_ingest(spark, inputs, out, AS_OF, DAYS).collect()
    second = plan.run_ingest(spark, inputs, out, AS_OF, DAYS, batch_id="again").collect()
    assert len(first) > 0 and second == []
    keys = [(r.guid, r.timest) for r in first]
    assert len(keys) == len(set(keys))
    stored = spark.read.parquet(f"{out}/posts")
    assert stored.count() == len(first)
    assert stored.where(F.col("tag").isNull() | F.col("fulltxt").isNull()).count() == 0


def stream_rule(spark, folder, days=1):
    """Polls one by one in first-arrival order, each an ingest at its poll time."""
    polls = read_table(spark, folder, "feed_polls").select("poll_id", "polled_at", "_metadata.row_index").collect()
    order, seen = [], set()
    for r in sorted(polls, key=lambda r: r.row_index):
        if r.poll_id not in seen:
            seen.add(r.poll_id)
            order.append(r.poll_id)
    parsed = feeds.parse_polls(read_table(spark, folder, "feed_polls"))
    valid = E.valid_entries(parsed).collect()
    fetches = read_table(spark, folder, "article_fetches").collect()
    pages = {f.url for f in fetches if f.http_status == 200 and f.html is not None}
    stored = {}
    for r in read_table(spark, folder, "post_store").collect():
        if r.timest > 1:
            stored[r.guid] = max(stored.get(r.guid, r.timest), r.timest)
    by_poll = {}
    for r in valid:
        by_poll.setdefault(r.poll_id, []).append(r)
    window = 86400 * params.lookback_days(days)
    added = set()
    for pid in order:
        batch = []
        for r in by_poll.get(pid, []):
            cut = int(r.polled_at.replace(tzinfo=dt.timezone.utc).timestamp()) - window
            if r.timest > cut and r.link in pages and not (r.guid in stored and stored[r.guid] > cut):
                batch.append((r.guid, r.timest))
        for g, t in batch:
            added.add((g, t))
        for g, t in batch:
            stored[g] = max(stored.get(g, t), t)
    return added


def test_stream_ingest_equals_sequential_rule(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = stream_rule(spark, sf001)
    got = [(r.guid, r.timest) for r in jobs.stream_ingest(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_replaying_a_batch_drives_every_sink_from_its_staged_posts(spark, sf001):
    from feedloom.plans import ingest as plan
    from feedloom.session import run_dir

    inputs = jobs._inputs(spark, sf001)
    out = run_dir(spark, "test-replay")
    first = sorted(map(tuple, plan.run_ingest(spark, inputs, out, AS_OF, DAYS, send_mail=True, batch_id="b1").collect()))
    report = sorted(map(tuple, spark.read.parquet(f"{out}/report/batch=b1").collect()))
    replay = sorted(map(tuple, plan.run_ingest(spark, inputs, out, AS_OF, DAYS, send_mail=True, batch_id="b1").collect()))
    assert first and replay == first
    assert spark.read.parquet(f"{out}/posts").count() == len(first)
    assert spark.read.parquet(f"{out}/outbox").count() == len(first)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/report/batch=b1").collect())) == report
    assert spark.read.json(f"{out}/search/batch=b1").count() == len({r[0] for r in first})


def test_registry_from_a_text_file(spark, tmp_path):
    (tmp_path / "feeds.txt").write_text("a, https://a.example/1\r\n\n# note\n b ,https://b.example/x,y\na,https://a.example/2")
    found = jobs.read_feed_registry(spark, "", file=str(tmp_path / "feeds.txt")).collect()
    assert sorted(map(tuple, found)) == [("a", "https://a.example/2", 5), ("b", "https://b.example/x,y", 4)]
