"""Similarity join of documents on word shingles with adaptive prefixes.

Two documents whose sets of shingles overlap by at least a given Jaccard
similarity share a shingle among the first few of each, in any order that all
documents use. The order here puts rare shingles first. A document whose first
shingles are frequent would meet many candidates, so its prefix is lengthened
until the expected cost stops falling, and a pair must then share as many
shingles more before it is compared.

How frequent a shingle is comes from a table of counts over all documents, in
which several shingles share a slot. Its size is fixed, and it only decides the
order, never whether a pair is found.

Equal sets are one node from the start. Groups of near copies are first
connected through a few hubs each, those with the fewest shingles of their own,
so that their members are not compared with one another; what remains are pairs
between groups, and all of those are examined. A document that differs from a
large group in too many shingles that nobody else has is told apart by their
number alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import NON_SPACE, mix, shingles, slices, small_batches, words
from feedloom.session import run_dir

WORDS = 5
PERCENT = 80
LONGEST = 4  # shared shingles asked for at most
SLOTS = 1 << 20  # slots of the table of shingle counts
CHUNK = 1 << 14  # slots summed in one piece
COMPARING = 20  # cost of comparing a pair against that of meeting it in a list
STAR_ROUNDS = 1
REMEMBERED = 1_000_000  # sets that a task remembers so as to skip copies
SENT_IDS = 1_000_000  # document ids sent to all tasks at most; more are joined by a shuffle


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for lo, hi in slices(texts):
        found = words(texts.slice(lo, hi - lo), NON_SPACE)
        hashes = shingles(found.hashes, size)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            yield np.unique(hashes[a : b - size + 1]) if b - a >= size else shingles(found.hashes[a:b], b - a) if b > a else hashes[:0]


def _signature(shingle_set: np.ndarray) -> int:
    """A 64-bit hash of a set, never 0 unless it is empty."""
    if not len(shingle_set):
        return 0
    return int(mix(np.array([mix(shingle_set).sum() + np.uint64(len(shingle_set))], np.uint64)).view(np.int64)[0]) or 1


def prefix(shingle_set: np.ndarray, percent: int, levels: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The shingles to look for partners by, how many a partner must share, and the last one's place in the order.

    With n shingles and required overlap o, similar documents share k of their
    first n - o + k; of two documents with different k, the smaller holds.
    """
    n = len(shingle_set)
    least = n - -(-percent * n // 100) + 1
    level = levels[shingle_set % np.uint64(SLOTS)]
    order = np.argsort(level, kind="stable")[: least + LONGEST - 1]
    met = np.cumsum(np.exp2(level[order] / 4) - 1)[least - 1 :]
    best = int((met * (1 + COMPARING / np.arange(1, len(met) + 1))).argmin())
    chosen = order[: least + best]
    return shingle_set[chosen], best + 1, int(level[chosen[-1]]) << 56 | int(shingle_set[chosen[-1]]) >> 8


def _members(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, node`` of every document, and rows with ``chunk, counts`` of each task's shingle counts."""
    fields = T._parse_datatype_string("n_shingles long, node long, chunk int, counts binary").fields
    schema = T.StructType([documents.schema["doc_id"], *fields])

    def sign(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in small_batches(batches, 1):
            sets = list(shingle_sets(batch.column(1), size))
            if sets:
                total += np.bincount((np.concatenate(sets) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_signature(s) for s in sets], pa.int64()),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema.names)
            kind = batch.schema.field(0).type
        if total.any():
            parts = [zlib.compress(part.tobytes(), 1) for part in total.reshape(-1, CHUNK)]
            n = len(parts)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(parts, pa.binary())], schema.names)

    return documents.mapInArrow(sign, schema)


def _levels(counts: DataFrame) -> np.ndarray:
    """For each slot, four times the binary logarithm of how far its count is above the usual one."""
    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(zlib.decompress(part.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["chunk", "counts"])

    total = np.zeros((SLOTS // CHUNK, CHUNK), np.int64)
    for row in counts.repartition("chunk").mapInArrow(add, "chunk int, counts binary").collect():
        total[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return (4 * np.log2(1 + np.maximum(total.ravel() - np.median(total), 0))).clip(0, 127).astype(np.uint8)


def _prefixes(documents: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``node, n, asked, last, shingles`` of every document with shingles; copies within a task mostly once."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def emit(batches):
        seen: set[int] = set()
        for batch in small_batches(batches, 0):
            rows = []
            for s in shingle_sets(batch.column(0), size):
                node = _signature(s)
                if node and node not in seen:
                    seen.add(node)
                    first, asked, last = prefix(s, percent, shared.value)
                    rows.append((node, len(s), asked, last, first.view(np.int64)))
            if len(seen) > REMEMBERED:
                seen.clear()
            if rows:
                *columns, first = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, first)])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(first)))],
                    ["node", "n", "asked", "last", "shingles"])

    return documents.select("text").mapInArrow(emit, "node long, n long, asked long, last long, shingles array<long>")


def _lists(prefixes: DataFrame, percent: int, folder: str) -> DataFrame:
    """Every shingle that several prefixes hold, with each node that has it there.

    Up to where the shorter of two prefixes ends in the order, what both
    documents share is in both prefixes. So a document shares at most ``most``
    shingles with those whose prefix ends later: what others hold of its
    prefix, and what follows. Its partners there have at most ``largest``.
    """
    spark = prefixes.sparkSession
    rows = prefixes.select("node", F.posexplode("shingles").alias("place", "shingle")).repartition("shingle")
    several = rows.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo != hi").select("shingle")
    rows.join(several, "shingle").distinct().write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    held = shared.groupBy("node").agg(F.count(F.lit(1)).alias("held"))
    after = F.ceil(F.col("n") * percent / 100) - F.col("asked")
    sides = prefixes.select("node", "n", "asked", "last", after.alias("after")).distinct().join(held, "node").withColumn("most", F.col("held") + F.col("after"))
    largest = F.floor(F.col("most") * (100 + percent) / percent) - F.col("n")
    shared.join(sides.withColumn("largest", largest), "node").write.parquet(f"{folder}/lists")
    return spark.read.parquet(f"{folder}/lists")


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node, label`` of every node with an edge: the smallest node it is connected to.

    Each step takes the smallest label among a node and its neighbours and then
    follows labels to their own labels, so long chains shrink by half. Steps
    are written to ``folder``, which also cuts the lineage.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{step}")
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        step += 1
        lower.join(up, "label", "left").select("node", "old", F.least("label", "above").alias("label")).write.parquet(f"{folder}/{step}")
        if spark.read.parquet(f"{folder}/{step}").where("label != old").isEmpty():
            return spark.read.parquet(f"{folder}/{step}").select("node", "label")


def _similar(pairs: DataFrame, members: DataFrame, documents: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Of the pairs of nodes ``a, b``, those similar enough, compared by their whole sets."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members.join(involved, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/involved")
    involved = spark.read.parquet(f"{folder}/involved")
    # Few ids are sent to the texts, so that texts without a pair are not moved.
    involved = F.broadcast(involved) if involved.count() <= SENT_IDS else involved
    # A repeated id may come with another text; the node is hashed again below.
    documents.join(involved, "doc_id").select("node", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches):
        for batch in small_batches(batches, 2):
            keep = []
            columns = [batch.column(i) for i in range(4)]
            for a, b, x, y in zip(columns[0].to_pylist(), columns[1].to_pylist(), shingle_sets(columns[2], size), shingle_sets(columns[3], size), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared) and _signature(x) == a and _signature(y) == b)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").write.parquet(f"{folder}/similar")
    return spark.read.parquet(f"{folder}/similar")


def link_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` hundredths; a document with
    fewer words has its whole text as its one shingle. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    of its group. Null texts and texts without words have no shingles and are
    linked with nothing. Repeated rows each give a row. A row without an id is
    linked with equal sets only and never names a group. Other columns are not
    carried.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "shingle-join")
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    _members(documents, size).write.parquet(f"{folder}/members")
    written = spark.read.parquet(f"{folder}/members")
    members = written.where("chunk is null").select("doc_id", "n_shingles", "node")
    levels = _levels(written.where("chunk is not null").select("chunk", "counts"))
    _prefixes(documents, size, percent, levels).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    lists = _lists(prefixes, percent, folder)

    edges, labels, tried = None, None, None
    side = ["node", "label", "n", "asked", "last", "after", "largest", "place"]
    # Of a pair, a is the one whose prefix ends first.
    possible = "a.label != b.label and (a.last < b.last or (a.last = b.last and a.node < b.node)) and b.n <= a.largest and 100 * least(a.n, b.n) >= {0} * greatest(a.n, b.n)".format(percent)
    for turn in range(STAR_ROUNDS + 1):
        named = lists.withColumn("label", F.col("node")) if labels is None else lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        named = named.select("shingle", F.struct(*side).alias("a"), (F.col("n") - F.col("most")).alias("own"))
        if turn < STAR_ROUNDS:
            hubs = named.groupBy("shingle").agg(F.min_by("a", F.struct("own", F.xxhash64("a.node", F.lit(turn)))).alias("b"))
            either = named.select("shingle", "a").join(hubs, "shingle").where("a.node != b.node")
            swap = F.expr("a.last > b.last or (a.last = b.last and a.node > b.node)")
            met = either.select(
                F.col("a.node").alias("node"), F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"))
            counted = met.where(possible).groupBy("node", F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
            # Each node is compared with one hub, the one it shares most with; all other pairs are left to the end.
            nearest = counted.groupBy("node").agg(F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("pair"))
            pairs = nearest.select("pair.a", "pair.b").distinct()
        else:
            mixed = named.groupBy("shingle").agg(F.min("a.label").alias("lo"), F.max("a.label").alias("hi"), F.min("a.n").alias("smallest")).where("lo != hi")
            left = named.join(mixed.select("shingle", "smallest"), "shingle").where("a.largest >= smallest").select("shingle", "a")
            # Of what a similar pair shares, the first is so early in a that enough can follow.
            early = f"{percent} * (a.n + b.n) <= {100 + percent} * (a.n - a.place)"
            met = left.join(named.select("shingle", F.col("a").alias("b")), "shingle").where(f"{possible} and {early}")
            pairs = met.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
                *[F.first(c).alias(c.replace(".", "_")) for c in ("a.n", "b.n", "a.asked", "b.asked", "a.after")])
            sets = prefixes.groupBy("node").agg(F.first("shingles").alias("shingles"))
            for x in "ab":
                pairs = pairs.join(sets.toDF(x, f"{x}_first"), x)
            pairs = pairs.withColumn("shared", F.size(F.array_intersect("a_first", "b_first"))).where((F.col("shared") >= F.least("a_asked", "b_asked")) & (
                (F.col("shared") + F.col("a_after")) * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n")))).select("a", "b")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        found = _similar(pairs, members, documents, size, percent, f"{folder}/turn{turn}")
        compared = spark.read.parquet(f"{folder}/turn{turn}/pairs")
        tried = compared if tried is None else tried.union(compared)
        edges = found if edges is None else edges.union(found)
        if not found.isEmpty():
            labels = connected(edges, f"{folder}/labels{turn}")

    known_members = members.where("node != 0")
    group = F.col("node") if labels is None else F.coalesce("label", "node")
    grouped = known_members if labels is None else known_members.join(labels, "node", "left")
    grouped.select("doc_id", "n_shingles", group.alias("label")).write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    grouped.groupBy("label").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{folder}/names")
    return grouped.join(spark.read.parquet(f"{folder}/names"), "label").select("doc_id", "n_shingles", "component_id").unionByName(
        members.where("node = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
