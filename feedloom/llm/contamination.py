"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document that
holds a window holds all of the window's shingles, so it is enough to look for
one of them, and the rarest one in the documents gives the fewest candidates
(the prefix of a set join at containment 1 has one token). Each match fixes
where the window would have to lie; it must fit into the document, and its
words are then compared one by one.

The benchmark is indexed in blocks of bounded size, each sent to all tasks;
every document is held against every block and never leaves its task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import ALPHANUMERIC, Words, shingles, small_batches, words

# Bytes of benchmark text indexed, and so broadcast, at a time.
BLOCK_BYTES = 16 << 20
SHINGLE_WORDS = 4


@dataclass
class WindowIndex:
    """Distinct windows of one block of items and the shingle to look each up by."""

    hashes: np.ndarray  # the words of all items
    start: np.ndarray  # first word of each window in ``hashes``
    length: np.ndarray  # words in each window
    item: np.ndarray  # (window, item) pairs sorted by window
    item_first: np.ndarray
    names: list  # item ids as strings, None where an item has no id
    keys: dict  # shingle length -> sorted keys, first posting, window, offset of the shingle in it


def _windows(ids: list, texts: pa.Array, size: int) -> WindowIndex:
    """Distinct windows of the items; the shingle keys are chosen later."""
    found = words(texts, ALPHANUMERIC)
    n = found.counts()
    length = np.minimum(n, size)
    per_item = np.where(n > 0, n - length + 1, 0)
    item = np.repeat(np.arange(len(n)), per_item)
    start = found.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    length = length[item]
    identity = np.zeros(len(item), np.uint64)
    for k in np.unique(length):
        identity[length == k] = shingles(found.hashes, int(k))[start[length == k]] + np.uint64(k)
    _, first, window = np.unique(identity, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([window, item]), axis=1) if len(item) else np.zeros((2, 0), np.int64)
    return WindowIndex(found.hashes, start[first], length[first], pairs[1],
                       np.searchsorted(pairs[0], np.arange(len(first) + 1)),
                       [None if i is None else str(i) for i in ids], {})


def _candidates_of(index: WindowIndex) -> dict:
    """Every shingle of every window by shingle length: key, window, offset."""
    out = {}
    for k in np.unique(np.minimum(index.length, SHINGLE_WORDS)):
        w = np.flatnonzero(np.minimum(index.length, SHINGLE_WORDS) == k)
        per = index.length[w] - k + 1
        window = np.repeat(w, per)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(per) - per, per)
        out[int(k)] = (shingles(index.hashes, int(k))[index.start[window] + offset], window, offset)
    return out


class _Lookup:
    """Positions of a long hash array that hold one of a few sorted keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        good = self.keys[key] == hashes[at]
        return at[good], key[good]


def _shingle_counts(documents: DataFrame, text: str, keys: dict) -> dict:
    """How often each of the given shingles occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        lookups = {k: _Lookup(v) for k, v in shared.value.items()}
        totals = {k: np.zeros(len(v), np.int64) for k, v in shared.value.items()}
        for batch in small_batches(batches, 0):
            found = words(batch.column(0), ALPHANUMERIC)
            for k, lookup in lookups.items():
                totals[k] += np.bincount(lookup.find(shingles(found.hashes, k))[1], minlength=len(lookup.keys))
        for k, total in totals.items():
            hit = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hit), k)), pa.array(hit), pa.array(total[hit])], ["k", "key", "n"])

    rows = (
        documents.select(text).mapInArrow(count, "k long, key long, n long")
        .groupBy("k", "key").agg(F.sum("n").alias("n")).toPandas()
    )
    totals = {k: np.zeros(len(v), np.int64) for k, v in keys.items()}
    for k, part in rows.groupby("k"):
        totals[int(k)][part["key"].to_numpy()] = part["n"].to_numpy()
    return totals


def build_index(documents: DataFrame, text: str, ids: list, texts: pa.Array, window: int) -> WindowIndex:
    """Index a block of items by the rarest shingle of each window."""
    index = _windows(ids, texts, window)
    every = _candidates_of(index)
    keys = {k: np.unique(v[0]) for k, v in every.items()}
    counts = _shingle_counts(documents, text, keys) if keys else {}
    for k, (key, win, offset) in every.items():
        rarity = counts[k][np.searchsorted(keys[k], key)]
        order = np.lexsort((offset, key, rarity, win))
        rarest = order[np.unique(win[order], return_index=True)[1]]
        rarest = rarest[np.argsort(key[rarest], kind="stable")]
        chosen, first = np.unique(key[rarest], return_index=True)
        index.keys[k] = (chosen, np.append(first, len(rarest)), win[rarest], offset[rarest])
    return index


def find_windows(found: Words, index: WindowIndex, lookups: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of windows in a batch: document, first word, window."""
    out = [np.zeros((3, 0), np.int64)]
    for k, (_, first, window, offset) in index.keys.items():
        at, key = lookups[k].find(shingles(found.hashes, k))
        per = first[key + 1] - first[key]
        posting = np.repeat(first[key], per) + np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
        win = window[posting]
        start = np.repeat(at, per) - offset[posting]
        doc = np.searchsorted(found.first, np.repeat(at, per), "right") - 1
        fits = (start >= found.first[doc]) & (start + index.length[win] <= found.first[doc + 1])
        win, start, doc = win[fits], start[fits], doc[fits]
        for j in range(int(index.length[win].max(initial=0))):
            inside = j < index.length[win]
            step = np.where(inside, j, 0)
            same = index.hashes[index.start[win] + step] == found.hashes[start + step]
            win, start, doc = win[same], start[same], doc[same]
        out.append(np.stack([doc, start, win]))
    doc, start, win = np.concatenate(out, axis=1)
    return doc, start, win


def _matches(found: Words, index: WindowIndex, lookups: dict) -> tuple[list, list]:
    """Per document: hit word positions and names of the items found."""
    doc, start, win = find_windows(found, index, lookups)
    change = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + index.length[win], -1)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    cut = np.searchsorted(hit, found.first)
    positions = {d: hit[cut[d] : cut[d + 1]] - found.first[d] for d in np.unique(doc)}
    items: dict = {}
    for d, w in np.unique(np.stack([doc, win]), axis=1).T if len(doc) else ():
        items.setdefault(d, set()).update(
            index.names[i] for i in index.item[index.item_first[w] : index.item_first[w + 1]])
    return positions, items


def _verdict(n_words: int, n_hit: int, items: set, percent: int) -> tuple:
    named = sorted(i for i in items if i is not None)
    digest = hashlib.sha256(",".join(named).encode()).hexdigest()
    return n_words, n_hit, len(named), digest, n_hit > 0 and 100 * n_hit >= percent * n_words


_RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def decontaminate(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13, percent: int = 5,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the benchmark passages in every document.

    Returns one row per document: its id, ``n_words``, ``n_hit`` (words inside
    a benchmark window), ``n_items`` (items with a window in it),
    ``items_sha256`` (of their sorted ids, comma-joined) and ``contaminated``
    (at least ``percent`` of the words are hit). An item shorter than the
    window is one window. Null and empty texts have no words and are never
    contaminated, nor do such items match. Items without an id count as hits
    but are not named; items that share an id count once. Repeated documents
    each give a row. Other columns are not carried.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("length(text) > 0")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    shared = []
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow()
        index = build_index(documents, "text", part.column("id").to_pylist(), part.column("text").combine_chunks(), window)
        shared.append(spark.sparkContext.broadcast(index))
    key = documents.schema["doc_id"].dataType

    if blocks == 1:
        def judge(batches):
            index = shared[0].value
            lookups = {k: _Lookup(v[0]) for k, v in index.keys.items()}
            for batch in small_batches(batches, 1):
                found = words(batch.column(1), ALPHANUMERIC)
                positions, names = _matches(found, index, lookups)
                rows = [_verdict(int(n), len(positions.get(d, ())), names.get(d, set()), percent)
                        for d, n in enumerate(found.counts())]
                yield _batch(batch.column(0), rows)

        return documents.mapInArrow(judge, T.StructType([T.StructField("doc_id", key)] + T._parse_datatype_string(_RESULT).fields))
    return _merged(documents, shared, key, percent)


def _batch(ids: pa.Array, rows: list) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                      ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def _merged(documents: DataFrame, shared: list, key: T.DataType, percent: int) -> DataFrame:
    """Hold the documents against one block after another and merge the findings.

    Rows with equal id and text have equal findings, so they are merged into
    one and repeated at the end.
    """
    documents = documents.withColumn("same", F.xxhash64("text"))
    schema = T.StructType([T.StructField("doc_id", key)] + T._parse_datatype_string(
        "same long, n_words long, hits binary, items array<string>").fields)

    def against(block):
        def search(batches):
            index = block.value
            lookups = {k: _Lookup(v[0]) for k, v in index.keys.items()}
            for batch in small_batches(batches, 1):
                found = words(batch.column(1), ALPHANUMERIC)
                positions, names = _matches(found, index, lookups)
                n = range(batch.num_rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(2), pa.array(found.counts()),
                    pa.array([positions[d].tobytes() if d in positions else None for d in n], pa.binary()),
                    pa.array([list(names.get(d, ())) for d in n], pa.list_(pa.string())),
                ], schema.names)
        return search

    found = [documents.mapInArrow(against(b), schema) for b in shared]
    together = found[0]
    for part in found[1:]:
        together = together.unionByName(part)

    def judge(batches):
        for batch in batches:
            rows = []
            for n, hits, items in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                hit = np.unique(np.concatenate([np.frombuffer(h, np.int64) for h in hits] or [np.zeros(0)]))
                rows.append(_verdict(n, len(hit), {i for part in items for i in part}, percent))
            ids = batch.column(0)
            copies = np.repeat(np.arange(batch.num_rows), batch.column(4).to_numpy())
            yield _batch(ids.take(pa.array(copies)), [rows[i] for i in copies])

    return together.groupBy("doc_id", "same", "n_words").agg(
        F.collect_set("hits").alias("hits"), F.collect_set("items").alias("items"),
        (F.count(F.lit(1)) / len(shared)).cast("long").alias("copies"),
    ).select("doc_id", "n_words", "hits", "items", "copies").mapInArrow(
        judge, T.StructType([T.StructField("doc_id", key)] + T._parse_datatype_string(_RESULT).fields))
