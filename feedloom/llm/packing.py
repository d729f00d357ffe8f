"""Packing of documents into sequences of a fixed number of tokens.

Documents are tokenized and only those longer than a sequence are cut. How
many pieces there are of each length is all that the packing has to know: a
configuration is a set of lengths that fit into one sequence together, and a
linear program asks how often to use each configuration. It is solved on the
length histogram by multiplicative weights: every length has a price, a
knapsack table finds the configurations worth most, and the prices of the
lengths that are packed late rise, until the solution is close to a lower bound
that the prices prove. It is rounded down and the pieces left over are packed
best-fit. The histogram has at most one row per length, whatever the
size of the corpus; pieces get their places from their rank within their length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import small_batches
from feedloom.session import run_dir

SEPARATOR_ID = 0
CACHED_WORDS = 1_000_000


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all others follow from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, encoded once each.

    For a byte-level tokenizer that lower-cases, drops white space and splits
    letters from punctuation. Words of letters, alone or before punctuation,
    go straight to its merges; all others take its whole way.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.characters = _byte_characters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = word.rstrip(".,;:!?")
        lower = letters.lower()
        if not lower.isalpha() or "Σ" in letters or not is_normalized("NFC", letters):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif lower != word:
            ids = self[lower] + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        else:
            text = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            ids = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # the tokenizer cuts these out before it splits words
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenize(documents: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each ended by the separator.

    ``task`` and ``rank`` count the pieces of each length within a task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    fields = "piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids binary" * with_ids
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(fields).fields])

    def cut(batches):
        words, task, seen = WordIds(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in small_batches(batches, 1):
            rows, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(words.encode(text.as_py() or "") + SEPARATOR_ID.to_bytes(4, "little"))
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append(row)
                    out.append((piece, at // 4, n, zlib.crc32(part), task, seen[n], *([bytes(part)] if with_ids else ())))
                    seen[n] += 1
            columns = zip(*out, strict=True) if out else [[] for _ in schema.names[1:]]
            types = [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=False))], schema.names)

    return documents.mapInArrow(cut, schema)


def best_values(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The value of the best configuration for every capacity, by dynamic programming."""
    value = np.zeros(capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(1, capacity + 1):
        n = fitting[c]
        value[c] = max(value[c - 1], (value[c - lengths[:n]] + prices[:n]).max(initial=0))
    return value


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int, value: np.ndarray | None = None,
                       left: np.ndarray | None = None) -> dict[int, int]:
    """The lengths (index and number) of most value that fit together; of equals the longest.

    ``value`` is the table of ``best_values``. With ``left``, only lengths of
    which something is left are taken, none more often than it is left.
    """
    value = best_values(lengths, prices, capacity) if value is None else value
    left = np.full(len(lengths), capacity, float) if left is None else left.copy()
    out: dict[int, int] = defaultdict(int)
    while n := int(np.searchsorted(lengths, capacity, "right")):
        worth = np.where(left[:n] > 0, prices[:n] + value[capacity - lengths[:n]], -1)
        best = n - 1 - int(worth[::-1].argmax())
        if left[best] <= 0:
            break
        out[best] += 1
        left[best] = left[best] - 1 if left[best] >= 2 else 0
        capacity -= int(lengths[best])
    return dict(out)


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 0.002, rounds: int = 200,
                         step: float = 0.5) -> tuple[list[tuple[dict[int, int], float]], float]:
    """Fractional use of configurations that packs every length as often as it occurs, and a lower bound.

    No packing has fewer sequences than the bound, which any prices give: the
    worth of all pieces over that of the best configuration. Every round packs
    all pieces by the prices, and the prices of lengths that come after as many
    sequences as the bound rise. It ends when there is less than one sequence
    more than ``gap`` above the bound. ``rounds`` only ends it for histograms whose bound stays
    below what can be reached; the best round counts then.
    """
    prices, bound, best, fewest = lengths / capacity, 0.0, [], np.inf
    for i in range(rounds if len(lengths) else 0):
        value = best_values(lengths, prices, capacity)
        bound = max(bound, float(counts @ prices / value[-1]))
        left, used = counts.astype(float), []
        while left.any():
            held = best_configuration(lengths, prices, capacity, value, left)
            index, number = np.array(list(held)), np.array(list(held.values()))
            times = (left[index] / number).min()
            left[index] -= times * number
            left[left < 1e-9] = 0
            used.append((held, times))
        total = sum(times for _, times in used)
        if total < fewest:
            best, fewest = used, total
        if fewest < bound * (1 + gap) + 1:
            break
        late, room = np.zeros(len(lengths)), bound
        for held, times in sorted(used, key=lambda u: -sum(prices[j] * k for j, k in u[0].items())):
            for j, k in held.items():
                late[j] += k * min(times, max(0.0, times - room))
            room -= times
        prices = prices * (1 + step / (1 + i) ** 0.5) ** (late / counts)
    return best, bound


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing on the histogram: equal sequences are filled together."""
    space: dict[int, list] = defaultdict(list)
    free = np.zeros(capacity + 1, bool)
    for i in range(len(lengths) - 1, -1, -1):
        size, left = int(lengths[i]), int(counts[i])
        while left:
            room = size + int(free[size:].argmax())
            if free[room]:
                held, times = space[room].pop()
                free[room] = bool(space[room])
                n = min(times, left)
                if times > n:
                    space[room].append((held, times - n))
                    free[room] = True
                placed = [(held | {i: held.get(i, 0) + 1}, n, room - size)]
                left -= n
            else:
                per = capacity // size
                placed = [({i: per}, left // per, capacity - per * size), ({i: left % per}, int(left % per > 0), capacity - left % per * size)]
                left = 0
            for held, n, rest in placed:
                if n:
                    space[rest].append((held, n))
                    free[rest] = True
    return [x for group in space.values() for x in group]


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations and how many sequences follow each; all pieces are packed exactly once."""
    left, plan = counts.copy(), []
    for held, times in solve_configurations(lengths, counts, capacity)[0]:
        n = min([int(times + 1e-9), *(int(left[i] // k) for i, k in held.items())])
        if n:
            plan.append((held, n))
            for i, k in held.items():
                left[i] -= n * k
    return plan + best_fit(lengths, left, capacity)


def _places(lengths: np.ndarray, plan: list) -> dict[int, np.ndarray]:
    """By length: first rank, first sequence, pieces per sequence and first offset, in rank order."""
    out, sequence, taken = defaultdict(list), 0, defaultdict(int)
    for held, times in plan:
        offset = 0
        for i, k in sorted(held.items()):
            out[int(lengths[i])].append((taken[i], sequence, k, offset))
            taken[i] += times * k
            offset += k * int(lengths[i])
        sequence += times
    return {size: np.array(rows).T for size, rows in out.items()}


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` of its ids,
    ``sequence_id`` and ``offset`` in that sequence; with ``with_ids`` also the
    ids as 32-bit little-endian bytes. Every document ends with the separator
    id, so null and empty texts are one piece of length 1. Repeated rows are
    packed each. Other columns are not carried.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    folder = run_dir(spark, "packing")
    # Written once, so that ranks stay as they are if a task is repeated.
    tokenize(documents, tokenizer_file, capacity, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = per_task.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    places = spark.sparkContext.broadcast(_places(lengths, plan_sequences(lengths, counts, capacity)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("rank"), *["ids"] * with_ids)
    schema = T.StructType([*ranked.schema.fields[:5], *T._parse_datatype_string("sequence_id long, offset long").fields,
                           *ranked.schema.fields[6:]])

    def place(batches):
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                size = int(length[rows[0]])
                first, base, per, at = places.value[size]
                k = np.searchsorted(first, rank[rows], "right") - 1
                within = rank[rows] - first[k]
                sequence[rows] = base[k] + within // per[k]
                offset[rows] = at[k] + within % per[k] * size
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset), *batch.columns[6:]], schema.names)

    return ranked.mapInArrow(place, schema)
