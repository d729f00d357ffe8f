"""Similarity groups against all pairs of sets."""

import random
import re

import pytest

from feedloom.llm import shingle_join as J


def expected(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if sets[i] and doc_id is not None:
            smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted(((d, len(sets[i]), smallest.get(find(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str)


def made_up_rows():
    rng = random.Random(4)

    def text(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    passage, rows = text(60), []
    for _ in range(30):  # unrelated texts around one shared passage
        rows.append(text(40) + passage + text(40))
    for n in (12, 40, 150):
        base = text(n)
        for _ in range(25):  # copies with single words changed, so some are similar only through others
            copy = list(base)
            for _ in range(rng.randrange(1 + n // 30)):
                copy[rng.randrange(n)] = f"x{rng.randrange(99)}"
            rows.append(copy)
    out = [(i, " ".join(t)) for i, t in enumerate(rows)]
    return out + [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one TWO"), (205, "one two three four five"), (206, "one"),
                  (3, out[3][1]), (207, out[5][1].upper()), (None, out[40][1]), (208, "a " * 5000), (209, "a a a a a"), (210, "a a a é")]


@pytest.mark.parametrize("rounds", [0, 1, 2])
def test_small_rows(spark, monkeypatch, rounds):
    monkeypatch.setattr(J, "STAR_ROUNDS", rounds)  # without hubs, the last search must find every link
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node").repartition(3)
    assert sorted(map(tuple, J.link_documents(docs).collect()), key=str) == expected(rows)


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert sorted(map(tuple, J.link_documents(docs).collect()), key=str) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert J.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
