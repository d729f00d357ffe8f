"""Runs into one folder, feeds in unusual forms, and gaps between polls."""

import datetime as dt
import json

import pytest
from feedloom.operators import activity
from feedloom.sources import feeds
from feedloom.tables import FEED_POLLS, read_table


def poll(spark, body):
    row = (1, "s", "u", dt.datetime(2024, 3, 1), 200, body)
    return feeds.parse_polls(spark.createDataFrame([row], FEED_POLLS)).collect()


RSS = '<rss version="2.0" xmlns:c="http://purl.org/dc/elements/1.1/"><channel><item><guid>g</guid><c:creator>Ann</c:creator></item></channel></rss>'
ATOM = '<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:entry><a:id>g</a:id><a:author><a:name>Ann</a:name></a:author></a:entry></a:feed>'


@pytest.mark.parametrize("body", [RSS, ATOM, "﻿" + RSS, RSS + "\n<!-- end --> <?x y?>\n", RSS.replace("<guid>g", "<guid><![CDATA[g]]>")])
def test_feed_forms(spark, body):
    assert [(r.guid, r.author) for r in poll(spark, body) if r.entry_pos == 0] == [("g", "Ann")]


@pytest.mark.parametrize("body", [RSS + "junk", RSS + RSS, RSS + "<x/>junk"])
def test_trailing_content_is_not_well_formed(spark, body):
    assert [r.kind for r in poll(spark, body)] == [feeds.NOT_WELL_FORMED]


def test_feed_gaps(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(p, "s", u, day + dt.timedelta(days=t), g) for p, u, t, guids in [
        (1, "u", 0, "ab"), (2, "u", 1, "bc"), (3, "u", 2, "de"), (4, "u", 3, ["", None]), (5, "u", 4, "ef"), (6, "v", 1, "x"), (7, "u", 5, "abb")] for g in guids]
    entries = spark.createDataFrame(rows, "poll_id long, blogsource string, url string, polled_at timestamp, guid string")
    assert sorted((r.poll_id, r.prev_poll_id, r.entries) for r in activity.feed_gaps(entries).collect()) == [(3, 2, 2), (7, 5, 2)]
