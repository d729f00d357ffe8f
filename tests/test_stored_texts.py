"""Search, migration and page revisions against direct rules. All texts are made up."""

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from feedloom import jobs
from feedloom.functions.text import printed_bytes
from feedloom.operators import search
from feedloom.operators.revisions import page_revisions
from feedloom.plans.migrate import migrate_posts
from feedloom.tables import ARTICLE_FETCHES, ENTITY_LEXICON, POST_STORE


def best(documents, query, k):
    """Every document scored directly."""
    texts = {i: [w.lower() for w in re.findall(r"[^\W_]+", f"{t or ''} {d or ''}")] for i, t, d, _ in documents}
    mean = sum(map(len, texts.values())) / len(texts)
    scores = {}
    for word in {w.lower() for w in re.findall(r"[^\W_]+", query)}:
        n = sum(word in words for words in texts.values())
        for i, words in texts.items():
            f = words.count(word)
            if f:
                scores[i] = scores.get(i, 0) + math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
    return [(i, round(s, 9)) for i, s in sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]]


def test_search_against_direct_scores(spark, tmp_path):
    documents = [(f"d{i:02}", f"Common word{i % 7} café", f"word{i % 3} " * (i % 4) + "common", None) for i in range(40)]
    documents += [("x1", "CAFE Été", None, "l"), ("x2", None, None, "l"), ("x3", "", "été, 2024! été_x", "l"), ("B", "same text", "", "l"), ("a", "Same", "TEXT", "l")]
    search.build_index(spark.createDataFrame(documents, "objectID string, title string, description string, link string"), f"{tmp_path}/index")
    queries = ["common", "Café word1 WORD2", "été 2024", "text same", "nowhere", "!?", "common"]
    found = search.search(spark, f"{tmp_path}/index", queries, 6).collect()
    for query in set(queries):
        rows = sorted((r.rank, r.objectID, round(r.score, 9)) for r in found if r["query"] == query)
        assert [r[1:] for r in rows] == best(documents, query, 6), query
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))


def test_search_without_posts(spark, tmp_path):
    search.build_index(spark.createDataFrame([], "objectID string, title string, description string, link string"), f"{tmp_path}/index")
    assert search.search(spark, f"{tmp_path}/index").count() == 0


def test_printed_bytes(spark):
    cases = {
        r"b'caf\xc3\xa9'": "café", r"""b"it's \"so\" \\n" """.strip(): 'it\'s "so" \\n', r"b'a\n\r\t\'\\x41'": "a\n\r\t'\\x41", "b''": "", "b'" + r"\xF0\x9f\x98\x80 " * 9000 + "'": "😀 " * 9000,
        # Not literals, or not UTF-8: they stay.
        r"b'\xc3'": None, r"b'\xed\xa0\x80'": None, r"b'\xc0\x80'": None, r"b'\x4'": None, r"b'\q'": None, "b'é'": None, "b'a'b'": None, "b'a\n'": None,
        "b'a\"": None, " b'a'": None, "b'a' ": None, "b'": None, "B'a'": None, "": None, "plain": None, "b'a'\n": None,
    }
    rows = spark.createDataFrame([(x,) for x in cases], "x string").select("x", printed_bytes(F.col("x")).alias("y")).collect()
    assert {r.x: r.y for r in rows} == {x: x if y is None else y for x, y in cases.items()}
    assert spark.range(1).select(printed_bytes(F.lit(None).cast("string"))).first()[0] is None
    once = spark.createDataFrame([(r"b'b\'a\''",)], "x string").select(printed_bytes(F.col("x"))).first()[0]
    assert once == "b'a'"


def test_migrated_table(spark, tmp_path):
    def row(**values):
        return tuple(values.get(f.name) for f in POST_STORE)

    store = spark.createDataFrame([
        row(guid="a", timest=5, title="t", fulltxt=r"b'Caf\xc3\xa9 Acme opens'", tag="old", visible="n"), row(guid="a", timest=90000, title="Acme", fulltxt=None),
        row(guid="b", timest=1, fulltxt="plain"), row(guid="all", timest=0, articlecount=7), row(guid="src", timest=0)], POST_STORE)
    lexicon = spark.createDataFrame([("Café Acme", "ORGANIZATION"), ("Acme", "PERSON")], ENTITY_LEXICON)
    found = migrate_posts(store, lexicon, f"{tmp_path}/out")
    assert sorted((r.guid, r.timest, r.fulltxt, r.tag, r.lower_tag, r.visible) for r in found.collect()) == [
        ("a", 5, "Café Acme opens", "Café Acme", "café acme", "n"), ("a", 90000, None, "Acme", "acme", None), ("b", 1, "plain", "none", "none", None)]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/counts").collect())) == [("all", 7), ("src", None)]


def test_migrated_tags_follow_the_decoded_text(spark, sf001):
    posts = jobs.migrate_posts(spark, sf001)
    assert posts.count() == jobs.scan_posts(spark, sf001).count()
    assert posts.where(F.col("fulltxt").startswith("b'")).isEmpty()


def test_page_revisions(spark):
    def page(url, day, text, status=200, footer="f"):
        html = None if text is None else f"<html><article><p>{text}</p></article><footer>{footer}</footer></html>"
        return (url, dt.datetime(2024, 3, day), status, "text/html", html)

    rows = [page("u", 1, "one"), page("u", 2, "one", footer="g"), page("u", 3, "<b>one</b>"), page("u", 4, "two"), page("u", 4, "two"), page("u", 5, "lost", 503), page("u", 6, None),
            page("u", 7, "one"), page("v", 1, "one"), page("w", 2, "a &amp; b"), page("w", 3, "a & b"), page("W", 4, "c")]
    plain = [("d", dt.datetime(2024, 3, i), 200, None, "<div>some words</div>") for i in (1, 2)]
    found = page_revisions(spark.createDataFrame(rows + plain, ARTICLE_FETCHES)).collect()
    assert sorted((r.url, r.fetched_at.day, r.prev_fetched_at.day, r.prev_method, r.method) for r in found) == [("u", 4, 3, "article", "article"), ("u", 7, 4, "article", "article")]


def test_words_are_counted_within_their_document(spark):
    import collections

    texts = ["b a b  B, c a b", "", None, "été ete ÉTÉ", "x"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", search._counted(search.words(F.col("text"))).alias("words"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    for r in found.collect():
        assert {w.word: w.f for w in r.words} == collections.Counter((r.text or "").lower().replace(",", "").split())
        assert len({w.word for w in r.words}) == len(r.words)
