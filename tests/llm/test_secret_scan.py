"""Secret scans. All keys and passwords here are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from feedloom.llm import secret_scan as S


@pytest.fixture(scope="module")
def model():
    return S.train(*S.made_up_findings())


def expected(text):
    """The known forms as plain patterns of any length, with short matches dropped afterwards."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [s for *_, s in sorted(found)]


TEXTS = [
    None, "", "no secret here", "é PassWord = \"hunter2hunter\" and token: abc", "token=token=abcdef secret: x, api_key='k9k9k9'",
    "AKIA" + "B7" * 9, "AKIA" + "B7" * 4, "0123456789abcdef" * 2 + "é" + "ab" * 11, "TOKEN = " + "ab12" * 10, "word " * 30000 + "passwd=qwerty1",
]


def test_known_forms(spark, model):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, TEXTS[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as spans").repartition(3)
    found = S.scan_secrets(docs, model).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        want = expected(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("model")] == want
    assert S.scan_secrets(docs.limit(0), model).count() == 0


def test_network_on_unseen_findings(model):
    examples, labels = S.made_up_findings(1000, seed=99)
    said, labels = model.probabilities(examples) >= model.threshold, np.array(labels) == 1
    assert said[labels].mean() > 0.95
    assert said[~labels].mean() < 0.05


def test_network_adds_spans(spark, model):
    key = "q7Zp0XvL2mNw8RtY4sBd6KjH1cFg3"
    text = f"the bearer {key} is private, the-long-quiet-river-of-2019 is not"
    assert S.scan_texts([text], model) == [[(11, 11 + len(key), "model")]]
    docs = spark.createDataFrame([(1, text, 5), (2, None, 6)], "doc_id long, text string, n int")
    rows = sorted(S.redact_secrets(docs, model).collect())
    assert rows[0].text == text.replace(key, S.PLACEHOLDER)
    assert (rows[1].text, rows[1].n) == (None, 6)


def test_overlapping_spans_are_redacted_once():
    text = "token=" + "ab12" * 8
    spans = S.known_spans(text)
    assert len(spans) == 2
    assert S.redact(text, sorted(spans)) == S.PLACEHOLDER


def test_long_runs_are_read_whole(model):
    key = "q7Zp0XvL2mNw8RtY4sBd6KjH1cFg3"
    path = f"/v1/projects/some-name/{key}/artifacts/latest/build-output"
    assert S.scan_texts([f"see {path} there"], model) == [[(4, 4 + len(path), "model")]]
    access, commit = "AKIA" + "B7" * 9, "0123456789abcdef" * 2
    for known in (access, commit):
        text = f"see {known}/{key} there"
        assert key not in S.redact(text, S.scan_texts([text], model)[0])


def test_keys_of_letters_are_found_and_long_words_are_not(spark, sf001, model):
    key = "QkZpXvLmNwRtYsBdKjHcFgTeUaWoIxPq"
    text = f"The private key {key} was sent."
    assert S.scan_texts([text], model) == [[(16, 48, "model")]]
    words = [w for r in spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").collect() for w in re.findall(r"\b[^\W\d_]{16,}\b", r.text)]
    words += ["Donaudampfschifffahrtsgesellschaft", "internationalization", "uncharacteristically"]
    marked = [w for w, spans in zip(words, S.scan_texts([f"it said {w} there" for w in words], model), strict=True) if spans]
    assert len(words) > 50 and len(marked) <= len(words) // 50
