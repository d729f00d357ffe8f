"""Counts after edits against encoding the edited text from scratch."""

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import token_counts as C

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def counts():
    with open(FILE) as f:
        return C.TokenCounts(f.read())


def whole_count(text):
    with open(FILE, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return len(tiktoken.Encoding("test", pat_str=C.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text))


texts = st.text(st.sampled_from("ab é'sl1 \n\t.,!re"), max_size=80)


@settings(max_examples=400, deadline=None)
@given(texts, st.lists(st.tuples(st.integers(0, 80), st.integers(0, 30), texts), max_size=4))
def test_any_edits(counts, text, edits):
    old, C.LEAF_CHARS = C.LEAF_CHARS, 6
    try:
        tree = C.SumTree(C.read_leaves(text, counts))
        for start, removed, inserted in edits:
            start = min(start, len(text))
            removed = min(removed, len(text) - start)
            text, _ = tree.edit(text, start, removed, inserted, counts)
            fresh = C.read_leaves(text, counts)
            assert tree.tokens[1] == sum(n for _, n in fresh)
            assert tree.chars[1] == len(text)
    finally:
        C.LEAF_CHARS = old


def test_rows(spark):
    long = "The quick brown fox isn't here. " * 3000
    rows = [(1, long, [(50, 5, "slow"), (90000, 0, "é\n\n  x"), (50, 1, None)]), (2, None, None), (3, "", [(0, 0, "new text")]), (3, "abc", []),
            (None, "abc def", [(5, 99, "z"), None, (1, 99, "y")]), (4, None, [(3, 3, "from nothing")])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {C.EDITS}").selectExpr("*", "1 as n_tokens", "2 as n_encoded").repartition(2)
    found = C.apply_edits(C.count_tokens(docs, FILE), FILE).collect()
    assert sorted((r.text or "")[:9] for r in found) == sorted(["The quick", "", "new text", "abc", "ayz", "from noth"])
    for r in found:
        assert r.n_tokens == whole_count(r.text or "") == sum(x.tokens for x in r.leaves)
        assert sum(x.chars for x in r.leaves) == len(r.text or "")
    assert max(r.n_encoded for r in found) < 2000
    assert C.count_tokens(docs.limit(0), FILE).count() == 0


def test_long_insertions_get_leaves_of_their_own(counts):
    text = "Some words to begin with. " * 100
    tree = C.SumTree(C.read_leaves(text, counts))
    text, first = tree.edit(text, 1000, 5, "more of these words " * 10_000, counts)
    text, second = tree.edit(text, 90_000, 0, "x", counts)
    assert first >= 200_000 and second < 2000
    assert tree.tokens[1] == whole_count(text)
