"""Decontamination against a word-by-word search of every window."""

import hashlib
import re

import pytest

from feedloom.llm.contamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lower)


def expected(docs, items, window=13):
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


ITEM = "Which of the seven rivers named here runs north before it meets the old sea wall at dawn"
ITEMS = [(1, ITEM), (2, ITEM.upper()), (3, "short item"), (4, None), (5, "!!"), (None, "nameless little item"), (6, "the the the the the")]
DOCS = [
    (1, f"Intro words. {ITEM}? And more."), (2, ITEM), (2, ITEM), (3, None), (4, ""), (5, "... !"),
    (6, " ".join(ITEM.split()[:12])), (7, "x " * 3000 + ITEM + " y" * 10), (8, "a SHORT, item; here"),
    (9, "nameless little item"), (None, "short item"), (10, "the " * 9), (11, "é short itemé"), (12, "short"), (13, "item"),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_small_rows(spark, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as n_hit", "2 as item_id").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate(docs, items, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == expected(DOCS, ITEMS)


def test_whole_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = sorted(map(tuple, decontaminate(docs, items).collect()), key=str)
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert any(r[-1] for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in decontaminate(docs, items.limit(0)).collect()} == {0}
