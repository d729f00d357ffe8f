"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors are cut into blocks along their first coordinate, and each block is
packed into an R-tree: slabs along one coordinate after the other, until a leaf
is full (sort-tile-recursive packing). A box of the tree bounds every
coordinate, and so the inner product of any of its rows with an anchor, from
above and below. Boxes wait in a queue, the one with the largest upper bound
first. A box goes unread if it lies outside the wanted scores or strictly below
the worst row kept, so rows that tie are still seen.

Anchors and blocks meet in cells of bounded size, each one task's work at a
time. The number of cells grows with anchors times rows: where the boxes are no
help, as with vectors spread evenly in all directions, every anchor is compared
with every row.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import run_dir

LEAF, FAN = 256, 8  # rows in a leaf, boxes in a larger box
BLOCK_ROWS, TEAM = 32_768, 4_096  # rows and anchors that meet in one cell at most, roughly
SCALE = 256


@dataclass
class RTree:
    """Boxes from the root down; those of the last level are the leaves."""

    low: np.ndarray
    high: np.ndarray
    children: list[range]  # of an inner box its boxes, of a leaf its rows
    leaves_from: int
    order: np.ndarray  # the packed rows


def pack(rows: np.ndarray, leaf: int = LEAF, fan: int = FAN) -> RTree:
    """Sort-tile-recursive packing of points."""
    dims, parts, tiles = rows.shape[1], [(np.arange(len(rows)), 0)], []
    while parts:
        part, axis = parts.pop()
        leaves = -(-len(part) // leaf)
        if leaves <= 1:
            tiles.append(part)
            continue
        slabs = max(2, int(np.ceil(leaves ** (1 / max(1, dims - axis)))))
        size = -(-leaves // slabs) * leaf
        part = part[np.argsort(rows[part, axis % dims], kind="stable")]
        parts += [(part[lo : lo + size], axis + 1) for lo in range(0, len(part), size)][::-1]
    ends = np.cumsum([0, *map(len, tiles)])
    order = np.concatenate(tiles)
    levels = [(np.stack([rows[t].min(0) for t in tiles]), np.stack([rows[t].max(0) for t in tiles]), [range(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)])]
    while len(levels[0][0]) > 1:
        low, high, _ = levels[0]
        starts = range(0, len(low), fan)
        levels.insert(0, (np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), [range(i, min(i + fan, len(low))) for i in starts]))
    sizes = np.cumsum([0, *(len(level[0]) for level in levels)])
    children = [range(c.start + below, c.stop + below) for level, below in zip(levels[:-1], sizes[1:], strict=False) for c in level[2]]
    return RTree(np.concatenate([x[0] for x in levels]), np.concatenate([x[1] for x in levels]), children + levels[-1][2], len(children), order)


def search(tree: RTree, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, upper: np.ndarray, lower: np.ndarray,
           wanted: list[tuple[float, float]], k: int) -> list[list[tuple[float, int]]]:
    """For each range of wanted scores, the ``k`` best allowed rows in it as ``(score, -id)``.

    ``rows``, ``ids`` and ``allowed`` are in the order of the tree; ``upper``
    and ``lower`` bound the anchor's product with the rows of every box.
    """
    best: list[list[tuple[float, int]]] = [[] for _ in wanted]
    floors, tops = [low for low, _ in wanted], [high for _, high in wanted]
    queue = [(-upper[0], 0)]
    while queue:
        bound, box = heapq.heappop(queue)
        if -bound < min(floors):
            break
        if box < tree.leaves_from:
            for child in tree.children[box]:
                if any(upper[child] >= f and lower[child] <= t for f, t in zip(floors, tops, strict=True)):
                    heapq.heappush(queue, (-upper[child], child))
            continue
        here = slice(tree.children[box].start, tree.children[box].stop)
        scores = rows[here] @ anchor
        near = np.flatnonzero(allowed[here] & (scores >= min(floors)) & (scores <= max(tops)))
        for score, row in zip(scores[near].tolist(), ids[here][near].tolist(), strict=True):
            for i, heap in enumerate(best):
                if floors[i] <= score <= tops[i]:
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -row))
                    elif (score, -row) > heap[0]:
                        heapq.heapreplace(heap, (score, -row))
                    if len(heap) == k:
                        floors[i] = heap[0][0]
    return best


def _matrix(column: pa.ChunkedArray, size: int, scale: float) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64).reshape(-1, size) * scale)


def _cell(same_label: bool, k: int, scale: float, low: int, high: int):
    """Search one block for a team of anchors: their own label, or others within a share of each positive's score."""
    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and block.num_rows:
            size = len(block["vector"][0])
            rows, points = _matrix(block["vector"], size, scale), _matrix(anchors["vector"], size, scale)
            tree = pack(rows)
            rows, ids, labels = rows[tree.order], block["id"].to_numpy()[tree.order], block["label"].to_numpy()[tree.order]
            up, down = np.maximum(points, 0), np.minimum(points, 0)
            uppers, lowers = up @ tree.high.T + down @ tree.low.T, up @ tree.low.T + down @ tree.high.T
            positives = anchors["positives"].to_pylist()
            for i, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), strict=True)):
                if same_label:
                    allowed, wanted, names = (labels == label) & (ids != anchor), [(-np.inf, np.inf)], [(None, None)]
                else:
                    allowed, names = labels != label, [(p["id"], p["score"]) for p in positives[i]]
                    wanted = [(-(-low * s // 100), high * s // 100) for _, s in names]
                best = search(tree, rows, ids, allowed, points[i], uppers[i], lowers[i], wanted, k)
                found += [(anchor, *name, -row, int(score)) for name, heap in zip(names, best, strict=True) for score, row in heap]
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = SCALE,
                        block_rows: int = BLOCK_ROWS, team: int = TEAM) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. For each, the rows of
    other labels count that score from ``low`` to ``high`` percent of the
    positive, and the ``negatives`` highest are returned: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Ties go to the smaller id. A positive with a negative
    score has no such rows.

    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part. Vectors meet only those of their own
    number of dimensions. Of rows that repeat an id, the one with the smallest
    label and vector counts. Other columns are not carried.
    """
    spark, folder = embeddings.sparkSession, run_dir(embeddings.sparkSession, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # Slabs along the first coordinate; the id breaks ties, so that equal vectors are spread too.
    blocks = max(-(-rows.count() // block_rows), spark.sparkContext.defaultParallelism)
    slabs = rows.repartitionByRange(blocks, F.size("vector"), F.get("vector", F.lit(0)), "id")
    slabs.select("id", "label", "vector", F.size("vector").alias("size"), F.spark_partition_id().alias("block")).write.parquet(f"{folder}/blocks")
    slabs = spark.read.parquet(f"{folder}/blocks")
    anchors = rows.where("anchor").select("id", "label", "vector", F.size("vector").alias("size"))
    teams = max(1, -(-anchors.count() // team))
    anchors = anchors.withColumn("team", F.pmod(F.xxhash64("id"), F.lit(teams)))
    places = spark.read.parquet(f"{folder}/blocks").select("size", "block").distinct()
    crew = slabs.withColumn("team", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(teams - 1).cast("long"))))
    none = F.array().cast("array<struct<id: long, score: long>>")

    def meet(who: DataFrame, run) -> DataFrame:
        cells = who.join(places, "size").groupBy("size", "block", "team").cogroup(crew.groupBy("size", "block", "team"))
        return cells.applyInArrow(run, "anchor_id long, positive_id long, positive_score long, id long, score long")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = meet(anchors.withColumn("positives", none), _cell(True, positives, scale, low, high))
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")).write.parquet(f"{folder}/positives")
    paired = anchors.join(spark.read.parquet(f"{folder}/positives"), "id")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    hard = meet(paired, _cell(False, negatives, scale, low, high))
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
