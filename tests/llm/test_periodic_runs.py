"""Periodic runs against a search by definition. The texts are made up."""

import hashlib
import random
import re

import numpy as np

from feedloom.llm.periodic_runs import find_runs, run_digests, scan_lags, surviving_segments


def by_definition(words):
    """Every maximal stretch with a smallest period, by trying all periods everywhere."""
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                runs.setdefault((start, i + q - start), q)
    return sorted((s, n, q) for (s, n), q in runs.items())


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a b " * 12, "A a " * 12, "é à\v" * 30, "x " * 5000]
    for letters in (1, 2, 3, 40):
        for _ in range(60):
            words = []
            while len(words) < rng.randrange(10, 200):
                block = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(1, 20))]
                words += (block * rng.randrange(1, 9))[: rng.randrange(1, 90)]
            texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_against_definition(spark):
    rows = [(i % 200, text) for i, text in enumerate(made_up_texts())] + [(None, "b " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as runs", "1 as collapsed").repartition(3)
    found = find_runs(docs)
    seen = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    expected, digests = [], []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_definition(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(words), runs, collapsed))
        s, n, q = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests.append((doc_id, len(runs), s, n, q, runs and 1000 * n // q or None, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed))))
    assert seen == sorted(expected, key=str)
    assert sorted(map(tuple, run_digests(found).collect()), key=str) == sorted(digests, key=str)


def test_rare_words_leave_nothing_of_plain_text():
    words = np.random.default_rng(1).integers(0, 2000, 5000).astype(np.uint64)
    starts, _ = surviving_segments(words, np.zeros(5000, np.int64))
    assert not len(starts)


def test_long_runs_take_few_steps():
    words = np.tile(np.arange(7, dtype=np.uint64) + 1, 20_000)
    assert scan_lags(np.r_[words, words[:3]]) == [(0, 140_003, 7)]


def test_empty_table(spark):
    assert run_digests(find_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
