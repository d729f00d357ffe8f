"""Quality rules for documents: fixed limits, then boosted trees over statistics of the text.

Every text is read once and turned into a few numbers: its length, how much of
it is symbols, capitals or digits, and how much repeats. Two limits on these
always hold. The rest is judged by gradient-boosted trees that are trained here
in numpy on labelled documents. For some numbers more can only be worse, such
as the share of repeated text; the trees are built so that the score never
rises with them, whatever the labels happen to show.

The trees are complete binary trees in flat arrays, so all documents of a batch
go down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import NON_SPACE, hash_spans, mix, shingles, small_batches, utf8, word_spans
from feedloom.session import run_dir

LEAST_WORDS, MOST_REPEATED = 20, 30  # words; percent of words in repeated windows
WINDOW = 8
PER_LABEL = 5000  # labelled documents of each kind that the trees learn from at most

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks", "n_echoes", "n_distinct"]
# What the trees see, and the sign that a rise may have on the score; 0 is any.
FEATURES = {
    "words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1, "words_per_line": 0,
    "capital_share": -1, "digit_share": -1, "marks_per_word": 0, "echo_share": -1, "distinct_share": 0,
}


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS = _bytes("#*$%&|<>"), _bytes(".,;:!?")
_CAPITALS, _DIGITS, _NEWLINE = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("\n")
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # one for each character of UTF-8
_WORD_CHARS = NON_SPACE & _FIRST_BYTES


def _by_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags each text has."""
    return np.diff(np.r_[0, np.cumsum(flags)][at])


def _copies(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of their text, and which any other."""
    key = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = np.r_[False, key[order][1:] == key[order][:-1]]
    later, either = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order] = same
    either[order] = same | np.r_[same[1:], False]
    return later, either


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text; null and empty texts have zeros."""
    data, at = utf8(texts)
    n = len(at) - 1
    starts, ends = word_spans(data, at, NON_SPACE)
    first = np.searchsorted(starts, at)
    owner = np.repeat(np.arange(n), np.diff(first))
    words = hash_spans(data, starts, ends, fold_case=False)

    windows = shingles(words, WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    repeated = inside[_copies(windows[inside], owner[inside])[1]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + WINDOW, -1)

    newlines = np.flatnonzero(_NEWLINE[data])
    line_starts, line_ends = np.sort(np.r_[at[:-1], newlines + 1]), np.sort(np.r_[newlines, at[1:]])
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(at, line_starts, "right") - 1
    lines = hash_spans(data, line_starts, line_ends, fold_case=False)

    def per_text(which):
        return np.bincount(which, minlength=n)[:n]

    echoes = np.r_[False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])] if len(words) else np.zeros(0, bool)
    columns = [
        np.diff(first), _by_text(_WORD_CHARS[data], at), _by_text(_SYMBOLS[data], at), per_text(line_owner[_copies(lines, line_owner)[0]]),
        per_text(owner[np.cumsum(change[:-1]) > 0]), per_text(line_owner), *(_by_text(table[data], at) for table in (_CAPITALS, _DIGITS, _MARKS)),
        per_text(owner[echoes]), per_text(owner[~_copies(words, owner)[0]]),
    ]
    return np.stack(columns, 1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of ``FEATURES`` from rows of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64), strict=True))
    words, lines, chars = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        c["n_words"], c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_words"] / lines,
        c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / words, c["n_echoes"] / words, c["n_distinct"] / words], 1)


@dataclass
class Trees:
    """Complete binary trees: node ``i`` has children ``2 i + 1`` and ``2 i + 2``; the last level holds what each adds to the log odds."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # a larger value goes to the second child
    leaves: np.ndarray  # trees x leaves
    start: float = 0.0
    threshold: float = 0.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is of good quality."""
        odds, every, inner = np.full(len(rows), self.start), np.arange(len(rows)), self.feature.shape[1]
        for feature, cut, leaves in zip(self.feature, self.cut, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            odds += leaves[node - inner]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _grow(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, signs: list[int], depth: int, bins: int, rate: float, least: int) -> tuple:
    """One tree for the given derivatives of the loss, over features cut into bins.

    A split on a feature with a sign is taken only if its sides are in order,
    and what grows on either side stays on its side of their middle.
    """
    inner = 2**depth - 1
    feature, cut, leaves = np.zeros(inner, np.int64), np.full(inner, bins), np.zeros(inner + 1)
    node, bounds = np.zeros(len(codes), np.int64), {0: (-np.inf, np.inf)}
    for i in range(2 * inner + 1):
        rows, (low, high) = np.flatnonzero(node == i), bounds[i]
        g, h = slope[rows], curve[rows]
        if i >= inner:
            leaves[i - inner] = rate * np.clip(-g.sum() / (h.sum() + 1), low, high)
            continue
        best, middle = 1e-6, None
        for j, sign in enumerate(signs):
            sums = [np.cumsum(np.bincount(codes[rows, j], w, bins)) for w in (g, h, np.ones(len(rows)))]
            (g1, h1, n1), (g2, h2, n2) = [s[:-1] for s in sums], [s[-1] - s[:-1] for s in sums]
            v1, v2 = np.clip(-g1 / (h1 + 1), low, high), np.clip(-g2 / (h2 + 1), low, high)
            whole = np.clip(-g.sum() / (h.sum() + 1), low, high)
            # How much the loss falls with these values instead of one for all.
            gain = -(g1 * v1 + (h1 + 1) * v1**2 / 2 + g2 * v2 + (h2 + 1) * v2**2 / 2) + g.sum() * whole + (h.sum() + 1) * whole**2 / 2
            gain[(np.minimum(n1, n2) < least) | (sign * (v2 - v1) < 0)] = -np.inf
            b = int(gain.argmax())
            if gain[b] > best:
                best, feature[i], cut[i], middle = gain[b], j, b, (v1[b] + v2[b]) / 2
        left, right = 2 * i + 1, 2 * i + 2
        bounds[left] = bounds[right] = (low, high)
        sign = signs[feature[i]] if middle is not None else 0
        if sign:
            below, above = (low, middle), (middle, high)
            bounds[left], bounds[right] = (below, above) if sign > 0 else (above, below)
        node[rows] = np.where(codes[rows, feature[i]] > cut[i], right, left)
    return feature, cut, leaves, leaves[node - inner]


def train(rows: np.ndarray, good: np.ndarray, signs: list[int] | None = None, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2,
          least: int = 5, lost: float = 0.001, strictest: float = 0.5) -> Trees:
    """Boost trees on labelled rows, and set the threshold on a held-out fifth.

    The threshold rejects at most the share ``lost`` of the good rows there, and
    is never above ``strictest``. With labels of one kind only, nothing is
    learned and nothing rejected.
    """
    signs, good = list(FEATURES.values()) if signs is None else signs, good.astype(float)
    if not 0 < good.sum() < len(good):
        return Trees(np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)))
    order = np.random.default_rng(3).permutation(len(rows))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows[used].T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows[used].T, strict=True)], 1)
    share = np.clip(good[used].mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds, grown = np.full(len(used), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        feature, cut, leaves, step = _grow(codes, p - good[used], p * (1 - p), signs, depth, bins, rate, least)
        odds += step
        values = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut, strict=True)]
        grown.append((feature, np.array(values), leaves))
    model = Trees(*(np.stack(part) for part in zip(*grown, strict=True)), start)
    found = np.sort(model.scores(rows[held][good[held] == 1]))
    model.threshold = min(strictest, float(found[int(lost * len(found))])) if len(found) else 0.0
    return model


def _counted(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document."""
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def count(batches):
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in text_counts(batch.column(1)).T)], schema.names)

    return documents.mapInArrow(count, schema)


def _learned(counted: DataFrame, labels: DataFrame, per_label: int) -> Trees:
    """Trees from at most ``per_label`` documents of each kind, those whose ids have the smallest hashes."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = [known.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for kind in (False, True)]
    # At most twice per_label ids are sent to all tasks.
    rows = counted.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return train(features(rows[COUNTS].to_numpy(np.int64).reshape(-1, len(COUNTS))), rows["good"].to_numpy(bool))


def judge_documents(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality",
                    per_label: int = PER_LABEL) -> DataFrame:
    """Decide for every whole text whether it is good enough to keep.

    ``labels`` says of some documents whether their ``quality`` is good (not 0)
    or bad (0). Returns one row per document: ``doc_id``, the counts, ``score``
    (the trees' probability of good quality), ``base_failed`` (fewer than 20
    words, or over 30 percent of them in windows of eight words that occur
    again) and ``kept``. Null and empty texts have no words and fail. Rows with
    a null label or id aren't learned from; a document labelled twice counts as
    bad if one label says so. Without labels of both kinds only the limits
    decide. Repeated rows each give a row. Other columns are not carried.
    """
    folder = run_dir(documents.sparkSession, "quality")
    _counted(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).write.parquet(f"{folder}/counts")
    counted = documents.sparkSession.read.parquet(f"{folder}/counts")
    known = labels.where(F.col(quality).isNotNull()).select(F.col(doc_id).alias("doc_id"), (F.col(quality) != 0).alias("good"))
    shared = documents.sparkSession.sparkContext.broadcast(_learned(counted, known, per_label))

    def score(batches):
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in COUNTS], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(features(rows)))], [*batch.schema.names, "score"])

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scored = counted.mapInArrow(score, T.StructType([*counted.schema.fields, T.StructField("score", T.DoubleType())]))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= shared.value.threshold))
