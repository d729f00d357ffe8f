"""Periodic runs of words: passages that repeat the same words over and over.

A run is a stretch of words in which words ``q`` apart are identical, for the
smallest such ``q``, and which is long against it. Every word of a run occurs
in it several times. So a word that is rare in a text belongs to no run and
splits the text there. In the pieces more words are rare, and they are split in
turn until nothing changes; short pieces go. Few texts have any piece left.

What is left is searched lag by lag. A run that holds at least three periods
repeats a whole block that starts at a multiple of the lag, so comparing the
hashes of such neighbouring blocks finds it: n / q comparisons for lag q.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import NON_SPACE, hash_spans, small_batches, utf8, word_spans

LEAST_WORDS, LEAST_PERIODS = 24, 3
_BASE = 0x9E3779B97F4A7C15


def surviving_segments(words: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that may hold runs, of the words of several texts.

    ``text`` numbers the text of each word. In a stretch that is returned, every
    word occurs at least ``least_periods`` times.
    """
    at = np.arange(len(words))
    _, word = np.unique(words, return_inverse=True)
    segment = text.astype(np.int64)
    done: list[np.ndarray] = []
    while len(at):
        key = segment * (int(word.max()) + 1) + word
        order = np.argsort(key, kind="stable")
        new = np.r_[True, np.diff(key[order]) != 0]
        counts = np.diff(np.r_[np.flatnonzero(new), len(key)])
        frequent = np.empty(len(key), bool)
        frequent[order] = np.repeat(counts >= least_periods, counts)
        # Segments without a rare word are final; the others are split there.
        starts = np.flatnonzero(np.r_[True, np.diff(segment) != 0])
        stable = np.repeat(np.logical_and.reduceat(frequent, starts), np.diff(np.r_[starts, len(at)]))
        done.append(at[stable])
        left = frequent & ~stable
        at, word, old = at[left], word[left], segment[left]
        if len(at):
            cut = np.r_[True, (np.diff(at) != 1) | (np.diff(old) != 0)]
            segment = np.cumsum(cut) - 1
            long = np.bincount(segment)[segment] >= least_words
            at, word, segment = at[long], word[long], segment[long]
    at = np.sort(np.concatenate(done)) if done else at
    if not len(at):
        return at, at
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(text[at]) != 0)])
    starts, ends = at[first], at[np.r_[first[1:], len(at)] - 1] + 1
    long = ends - starts >= least_words
    return starts[long], ends[long]


def scan_lags(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in one stretch of words, by start and then period."""
    n, runs = len(words), {}
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(words * powers[:n], dtype=np.uint64)]
    # The run that covers each word and ends last: its end and its period.
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    for q in range(1, n // least_periods + 1):
        blocks = np.diff(sums[::q])
        same = np.flatnonzero(blocks[:-1] * powers[q] == blocks[1:]) * q
        # Blocks inside a known run repeat at every multiple of its period.
        same = same[(run_end[same] < same + 2 * q) | (q % run_period[same] != 0)]
        at = 0
        while at < len(same):
            # Words from start to end equal those q later, and those around don't.
            start, end = _first_change(words, int(same[at]), q, -1), _first_change(words, int(same[at]), q, 1)
            stop = end + q
            if stop - start >= max(least_words, least_periods * q) and (start, stop) not in runs:
                runs[start, stop] = q  # lags come in order, so this is the smallest
                longer = np.flatnonzero(run_end[start:stop] < stop) + start
                run_end[longer], run_period[longer] = stop, q
            at = max(at + 1, int(np.searchsorted(same, end)))
    return sorted((start, stop - start, q) for (start, stop), q in runs.items())


def _first_change(words: np.ndarray, i: int, q: int, way: int) -> int:
    """How far from ``i`` words equal those ``q`` later, looking at twice as many each time."""
    step = 64
    while True:
        if way > 0:
            hi = min(len(words) - q, i + step)
            differ = np.flatnonzero(words[i:hi] != words[i + q : hi + q])
            if len(differ):
                return i + int(differ[0])
            if hi == len(words) - q:
                return hi
            i = hi
        else:
            lo = max(0, i - step)
            differ = np.flatnonzero(words[lo:i] != words[lo + q : i + q])
            if len(differ):
                return lo + int(differ[-1]) + 1
            if lo == 0:
                return 0
            i = lo
        step *= 2


def find_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all periodic runs of every whole text and write each text without their repeats.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (``start,
    length, period`` in words, by start and then period) and ``collapsed``, the
    words that are in no run or in the first period of every run that holds
    them, joined by one space. A run has at least 24 words and three periods,
    and no neighbouring word continues it. Null and empty texts have no words
    and no runs, and ``collapsed`` is empty. Repeated rows each give a row.
    Other columns are not carried.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fields = T._parse_datatype_string("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").fields
    schema = T.StructType([documents.schema["doc_id"], *fields])
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches):
        for batch in small_batches(batches, 1):
            data, at = utf8(batch.column(1))
            starts, ends = word_spans(data, at, NON_SPACE)
            first = np.searchsorted(starts, at)
            hashes = hash_spans(data, starts, ends, fold_case=False)
            found: list[list] = [[] for _ in range(batch.num_rows)]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            for a, b in zip(*surviving_segments(hashes, owner), strict=True):
                doc = int(owner[a])
                found[doc] += [(int(a - first[doc]) + s, n, q) for s, n, q in scan_lags(hashes[a:b])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(first), pa.int64()),
                pa.array([[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs in found], run_type),
                _kept_words(data, starts, ends, first, found)], schema.names)

    return documents.mapInArrow(search, schema)


def _kept_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, found: list) -> pa.Array:
    """Of each text, the words that no run repeats, joined by one space."""
    repeated = np.zeros(len(starts) + 1, np.int64)
    for begin, runs in zip(first.tolist(), found, strict=False):
        for start, length, period in runs:
            repeated[begin + start + period] += 1
            repeated[begin + start + length] -= 1
    keep = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    cut = np.searchsorted(keep, first)
    starts, size = starts[keep], ends[keep] - starts[keep] + 1
    # Each word is copied with the byte after it, which becomes the space; the last of a text has none.
    size[cut[1:][np.diff(cut) > 0] - 1] -= 1
    place = np.r_[0, np.cumsum(size)]
    source = np.arange(place[-1]) + np.repeat(starts - place[:-1], size)
    out = data[np.minimum(source, len(data) - 1)] if len(data) else data
    out[~NON_SPACE[out]] = 32
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(place[cut].astype(np.int32)), pa.py_buffer(out))


def run_digests(found: DataFrame) -> DataFrame:
    """``doc_id, n_runs``, the run with the most repeats, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is 1,000 times the run's length over its period, rounded
    down. Of equal ones the earliest counts, then the one with the smallest
    period. Documents without a run have nulls there.
    """
    def before(a, b):
        exponent = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(exponent != 0, F.signum(exponent)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    best = F.try_element_at(F.array_sort("runs", before), F.lit(1))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
