"""Feed parsing: hand-written RSS and Atom documents with odd rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from feedloom.operators import entries as E
from feedloom.sources import feeds
from feedloom.tables import FEED_POLLS, read_table

# Made-up feed documents for the tests.
RSS = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel><title>t</title>
<item><title>  A &amp; "B" </title><link> https://x.example/a </link><guid isPermaLink="false">007</guid>
<pubDate>Tue, 02 Jan 2024 10:00:00 GMT</pubDate><dc:creator>Ann</dc:creator>
<category>x</category><category><![CDATA[ y ]]></category><category>x</category>
<description><![CDATA[<p>Hi</p> ]]></description></item>
<item><title></title><link>https://x.example/b</link><guid>g2</guid><pubDate>junk</pubDate>
<author>bob@x.example</author><description>&lt;b&gt;esc&lt;/b&gt;</description></item>
<item><link>https://x.example/c</link><guid>g3</guid><pubDate>02 Jan 2024 10:00 +0000</pubDate><description/></item>
</channel></rss>"""

ATOM = """<?xml version="1.0" encoding="utf-8"?>
<feed xmlns="http://www.w3.org/2005/Atom"><title>t</title>
<entry><title type="html">T1</title>
<link rel="replies" href="https://x.example/1#comments"/><link href="https://x.example/1"/>
<id>tag:x.example,2024:1</id><published>2024-01-02T10:00:00Z</published>
<author><name> Cy </name></author><category term="p"/><category term="q"/>
<content type="html">&lt;p&gt;body&lt;/p&gt;</content></entry>
<entry><title>T2</title><link rel="self" href="https://x.example/self"/><id>e2</id>
<updated>2024-01-02T12:00:00+02:00</updated><published>2020-01-01T00:00:00Z</published>
<summary>s</summary><content>c</content></entry>
</feed>"""

BROKEN = RSS.replace("<title>t</title>", "<title>t &nbsp;Beta</title>")
CUT = RSS[: len(RSS) // 2]
CHALLENGE = "<html><head><title>Just a moment</title></head><body>Checking&hellip;</body></html>"
WELL_FORMED_HTML = "<html><body>hi</body></html>"


def polls(spark):
    at = dt.datetime(2024, 1, 3)
    rows = [
        (1, "a", "u", at, 200, RSS), (1, "a", "u", at, 200, RSS), (2, "b", "u", at, 200, ATOM),
        (3, "a", "u", at, 200, BROKEN), (4, "a", "u", at, 200, CUT), (5, "c", "u", at, 200, CHALLENGE),
        (6, "c", "u", at, 200, WELL_FORMED_HTML), (7, "c", "u", at, 304, None), (8, "c", "u", at, 200, None),
    ]
    return spark.createDataFrame(rows, FEED_POLLS)


def test_rss_and_atom_fields(spark):
    parsed = feeds.parse_polls(polls(spark))
    got = {(r.poll_id, r.entry_pos): r for r in feeds.entries(parsed).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    a = got[(1, 0)]
    assert (a.guid, a.title, a.link, a.author, a.terms) == ("007", 'A & "B"', "https://x.example/a", "Ann", ["x", "y", "x"])
    assert a.description == "<p>Hi</p> " and a.updated == "Tue, 02 Jan 2024 10:00:00 GMT"
    b = got[(1, 1)]
    assert (b.title, b.author, b.terms, b.description) == ("", "bob@x.example", None, "<b>esc</b>")
    c = got[(1, 2)]
    assert (c.title, c.description, c.author) == (None, "", None)
    e1, e2 = got[(2, 0)], got[(2, 1)]
    assert (e1.link, e1.updated, e1.author, e1.terms, e1.description) == (
        "https://x.example/1", "2024-01-02T10:00:00Z", "Cy", ["p", "q"], "<p>body</p>")
    assert (e2.link, e2.updated, e2.description, e2.terms) == (None, "2024-01-02T12:00:00+02:00", "s", None)


def test_validation_and_bad_documents(spark):
    rows = {(r.poll_id, r.entry_pos): r.reject_reason for r in E.validate_entries(feeds.parse_polls(polls(spark))).collect()}
    assert rows == {
        (1, 0): None, (1, 1): "missing_time", (1, 2): "missing_title", (2, 0): None, (2, 1): "missing_link",
        (3, None): "bad_document", (4, None): "bad_document", (5, None): "bad_document",
        (6, None): "bad_document", (8, None): "bad_document",
    }


def test_entry_counts_match_documents(spark, sf001):
    """Every well-formed document gives as many rows as it has items or entries."""
    polls_df = read_table(spark, sf001, "feed_polls")
    parsed = feeds.parse_polls(polls_df)
    got = dict(feeds.entries(parsed).groupBy("poll_id").count().collect())
    docs = {r.poll_id: r for r in feeds.documents(parsed).collect()}
    for r in polls_df.dropDuplicates(["poll_id"]).collect():
        if r.http_status != 200:
            assert r.poll_id not in docs
            continue
        doc = docs[r.poll_id]
        n = len(re.findall(r"<item>|<entry>", r.body or ""))
        if doc.kind in (feeds.RSS, feeds.ATOM):
            assert got.get(r.poll_id, 0) == n == doc.n_entries
        else:
            assert r.poll_id not in got


def test_rss_only_and_atom_only(spark):
    parsed = feeds.parse_polls(polls(spark))
    assert {r.poll_id for r in feeds.entries(parsed, kinds=(feeds.RSS,)).collect()} == {1}
    assert {r.poll_id for r in feeds.entries(parsed, kinds=(feeds.ATOM,)).collect()} == {2}
    assert feeds.entries(parsed).where(F.col("poll_id") == 1).count() == 3


def test_spark_parse_equals_strict_parser(spark, data_dir):
    from strict_feed_parser import ATOM as REF_ATOM
    from strict_feed_parser import RSS as REF_RSS
    from strict_feed_parser import parse_document

    fields = ["guid", "updated", "link", "title", "description", "author", "terms"]
    for name in ("sf0.01", "odd"):
        table = read_table(spark, f"{data_dir}/{name}", "feed_polls")
        parsed = feeds.parse_polls(table)
        got_kind = {r.poll_id: r.kind for r in feeds.documents(parsed).collect()}
        got = {(r.poll_id, r.entry_pos): [r[f] for f in fields] for r in feeds.entries(parsed).collect()}
        want_kind, want = {}, {}
        for p in table.where(F.col("http_status") == 200).dropDuplicates(["poll_id"]).collect():
            kind, items = parse_document(p.body)
            want_kind[p.poll_id] = kind
            for pos, e in enumerate(items):
                want[(p.poll_id, pos)] = [e[f] for f in fields]
        assert set(got_kind) == set(want_kind)
        for pid, kind in want_kind.items():
            feed_kinds = (REF_RSS, REF_ATOM)
            assert got_kind[pid] == kind or (kind not in feed_kinds and got_kind[pid] not in feed_kinds), pid
        assert got == want


def test_first_author_wins(spark):
    from strict_feed_parser import parse_document

    # Made-up documents whose entries name several authors.
    rss = ('<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel>'
           '<item><guid>a</guid><dc:creator>Ann</dc:creator><dc:creator>Bo</dc:creator><author>x@y</author></item>'
           '<item><guid>b</guid><author>first@y</author><author>second@y</author></item></channel></rss>')
    atom = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>c</id>'
            '<author><name>Cy</name></author><author><name>Di</name></author></entry></feed>')
    at = dt.datetime(2024, 1, 3)
    df = spark.createDataFrame([(1, "s", "u", at, 200, rss), (2, "s", "u", at, 200, atom)], FEED_POLLS)
    got = {r.guid: r.author for r in feeds.entries(feeds.parse_polls(df)).collect()}
    want = {e["guid"]: e["author"] for doc in (rss, atom) for e in parse_document(doc)[1]}
    assert got == want == {"a": "Ann", "b": "first@y", "c": "Cy"}


def _parse_bodies(spark, bodies):
    rows = [(i, "s", "u", None, 200, body) for i, body in enumerate(bodies)]
    return feeds.parse_polls(spark.createDataFrame(rows, FEED_POLLS))


def test_long_white_space_and_many_comments_parse(spark):
    # Made up: documents that a hostile or broken server may send.
    item = "<item><guid>1</guid>{}<title>a</title></item>"
    gaps = ["\n" * 1_000_000, " " * 1_000_000, "<!-- x -->\n" * 50_000]
    bodies = [f"{before}<rss><channel>{item.format(inside)}</channel></rss>{after}" for gap in gaps for before, inside, after in ((gap, "", ""), ("", gap, ""), ("", "", gap))]
    found = _parse_bodies(spark, bodies).where("entry_pos is not null").select("poll_id", "kind", "guid", "title").collect()
    assert sorted(map(tuple, found)) == [(i, "rss", "1", "a") for i in range(9)]


def test_declared_entities_and_names_by_case(spark):
    bodies = [
        '<!DOCTYPE rss [<!ENTITY co "Acme &amp; Co"> <!ENTITY x "y">]><rss><channel><item><title>&x;&lt;&co;</title><description><![CDATA[&x; <Title>]]></description></item></channel></rss>',
        "<!DOCTYPE rss [<!ENTITY x 'y'>]><rss><channel><item><title>&x;&lt;</title><description><![CDATA[&x; <Title>]]></description></item></channel></rss>",
        "<rss><channel><item><Title>other</Title><title>own</title><TITLE>third</TITLE><description><![CDATA[<Title>]]></description></item></channel></rss>",
        f'<!DOCTYPE rss [<!ENTITY x "{"y" * 1000}">]><rss><channel><item><title>&x;</title></item></channel></rss>',
    ]
    found = {r.poll_id: (r.kind, r.title, r.description) for r in _parse_bodies(spark, bodies).where("entry_pos is not null or kind = 'not_well_formed'").collect()}
    assert found == {0: ("rss", "y<Acme & Co", "&x; <Title>"), 1: ("rss", "y<", "&x; <Title>"), 2: ("rss", "own", "<Title>"), 3: ("not_well_formed", None, None)}
