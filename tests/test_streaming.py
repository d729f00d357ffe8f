"""Streaming jobs against a direct replay of the polls in arrival order."""

import datetime as dt

from feedloom import jobs, params
from feedloom.operators import entries as E
from feedloom.sources import feeds
from feedloom.tables import read_table


def _arrival_order(spark, folder):
    polls = read_table(spark, folder, "feed_polls").select("poll_id", "polled_at", "_metadata.row_index").collect()
    order, seen = [], set()
    for r in sorted(polls, key=lambda r: r.row_index):
        if r.poll_id not in seen:
            seen.add(r.poll_id)
            order.append(r)
    return order


def _epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def test_stream_dedup_emits_first_sightings(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    window = 86400 * params.lookback_days(1)
    valid = E.valid_entries(feeds.parse_polls(read_table(spark, sf001, "feed_polls"))).collect()
    by_poll = {}
    for r in valid:
        by_poll.setdefault(r.poll_id, []).append(r)
    sighted, want = {}, set()
    for poll in _arrival_order(spark, sf001):
        at = _epoch(poll.polled_at)
        for r in sorted(by_poll.get(poll.poll_id, []), key=lambda r: r.entry_pos):
            if r.timest <= at - window:
                continue
            if r.guid in sighted and at - sighted[r.guid] <= window:
                continue
            sighted[r.guid] = at
            want.add((r.guid, r.poll_id, r.entry_pos))
    got = [(r.guid, r.poll_id, r.entry_pos) for r in jobs.stream_dedup(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_stream_counts_total_equals_added_rows(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    added = jobs.stream_ingest(spark, sf001).collect()
    counts = {r.blogsource: r.articlecount for r in jobs.stream_counts(spark, sf001).collect()}
    assert counts["all"] == len(added)
    assert sum(v for k, v in counts.items() if k != "all") == len(added)
