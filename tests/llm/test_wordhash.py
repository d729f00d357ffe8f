"""Word hashes: equal to hashing each text alone, and small beside the texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from feedloom.llm import wordhash as W

ODD = ["One two", None, "", " \n", "éà 漢字 x", "a" * 50, "one TWO  three", "one"]


def test_slices_change_nothing(monkeypatch):
    whole = W.words(pa.array(ODD), W.NON_SPACE)
    monkeypatch.setattr(W, "SLICE_BYTES", 3)
    monkeypatch.setattr(W.slices, "__defaults__", (3,))
    cut = W.words(pa.array(ODD), W.NON_SPACE)
    assert cut.first.tolist() == whole.first.tolist() == [0, 2, 2, 2, 2, 5, 6, 9, 10]
    assert cut.hashes.tolist() == whole.hashes.tolist()
    assert whole.hashes[0] == whole.hashes[6] and whole.hashes[1] == whole.hashes[7]


def test_case_counts_if_asked():
    exact = W.words(pa.array(ODD), W.NON_SPACE, fold_case=False)
    assert exact.hashes[0] != exact.hashes[6] and exact.hashes[6] == exact.hashes[9]


def test_temporary_arrays_are_small():
    texts = pa.array(["lorem ipsum dolor sit amet " * 200] * 10_000)  # 54 MB
    W.words(texts.slice(0, 10), W.NON_SPACE)
    tracemalloc.start()
    found = W.words(texts, W.NON_SPACE)
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # Hashes are held once in pieces and once joined; the rest is one slice's work.
    assert most < 2 * found.hashes.nbytes + 80e6
    assert np.array_equal(found.counts(), np.full(10_000, 1000))
