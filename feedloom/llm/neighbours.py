"""Exact nearest neighbours by a block matrix join with 8-bit products.

Vectors are packed into blocks. Every query block meets every candidate block
in a tile, whose approximate cosines are one matrix product of 8-bit codes.
How far a code lies from its vector bounds the error, so a candidate whose upper
bound is under the k-th lower bound of its query cannot be among the nearest;
the few others are recomputed from the vectors in double precision. Heaps of k
per query merge the tiles, first in the task that computed them, then per query.

Tiles meet by an equality join on a lane: each candidate block has one lane and
each query block, of which there are few, is sent to all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import run_dir

CANDIDATES = 8192  # vectors in a candidate block
QUERIES = 1024  # vectors in a query block
LEVELS = 127
_BLOCK = "size int, ids binary, vectors binary, codes binary, scales binary"
_FOUND = "query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes of the unit vectors, and per row: scale, residual length and code length."""
    unit = vectors / _lengths(vectors)[:, None]
    scale = np.abs(unit).max(1) / LEVELS
    codes = np.rint(unit / scale[:, None])
    near = codes * scale[:, None]
    return codes.astype(np.int8), np.stack([scale, np.linalg.norm(unit - near, axis=1), np.linalg.norm(near, axis=1)], 1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Vector lengths without overflow, summed in the same order for equal vectors."""
    top = np.abs(vectors).max(1)
    return np.sqrt(((vectors / top[:, None]) ** 2).sum(1)) * top


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    return ((a / _lengths(a)[:, None]) * (b / _lengths(b)[:, None])).sum(1)


def near_pairs(queries: tuple, candidates: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, candidate row) that can be among the k nearest of the tile.

    Bounds hold since <q, c> - <q', c'> = <q - q', c> + <q', c - c'>.
    """
    (q_ids, q_codes, q_scales), (c_ids, c_codes, c_scales) = queries, candidates
    # Products of 8-bit codes are whole numbers; 32-bit floats hold their sums
    # exactly up to 1,040 dimensions, and the slack covers rounding beyond.
    product = q_codes.astype(np.float32) @ c_codes.astype(np.float32).T
    product *= q_scales[:, :1].astype(np.float32)
    product *= c_scales[:, 0].astype(np.float32)
    error = (q_scales[:, 1:2] + q_scales[:, 2:] * c_scales[:, 1] + 1e-5).astype(np.float32)
    np.copyto(product, -np.inf, where=q_ids[:, None] == c_ids)
    if len(c_ids) <= k:
        return np.nonzero(np.isfinite(product))
    least = np.partition(product - error, -k, axis=1)[:, -k, None]
    return np.nonzero((product + error >= least) & np.isfinite(product))


def _nearest(heaps: dict, k: int, query: int, score: float, vec_id: int) -> None:
    """Keep the k best of a query: larger score first, then smaller id."""
    heap, item = heaps.setdefault(query, []), (score, -vec_id)
    if len(heap) < k:
        heapq.heappush(heap, item)
    elif item > heap[0]:
        heapq.heapreplace(heap, item)


def _rows(heaps: dict) -> pa.RecordBatch:
    found = [(q, -i, s) for q, heap in heaps.items() for s, i in heap]
    columns = zip(*found, strict=True) if found else [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal size packed into blocks of about ``rows``, with their codes."""
    def pack(batches):
        held: dict[int, list] = {}

        def block(size):
            ids, parts = zip(*held.pop(size), strict=True)
            table = np.concatenate(parts)
            codes, scales = quantise(table.astype(np.float64))
            return pa.RecordBatch.from_arrays([
                pa.array([size], pa.int32()), *(pa.array([x.tobytes()]) for x in (np.concatenate(ids), table, codes, scales))],
                ["size", "ids", "vectors", "codes", "scales"])

        for batch in batches:
            ids, flat, sizes = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy(), batch.column(2).to_numpy()
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                table = flat[(ends[chosen] - size)[:, None] + np.arange(size)]
                for lo in range(0, len(chosen), rows):
                    held.setdefault(int(size), []).append((ids[chosen[lo : lo + rows]], table[lo : lo + rows]))
                    if sum(len(i) for i, _ in held[size]) >= rows:
                        yield block(int(size))
        for size in list(held):
            yield block(size)

    return vectors.select("id", "vector", F.size("vector").alias("n")).mapInArrow(pack, _BLOCK)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
                       candidate_rows: int = CANDIDATES, query_rows: int = QUERIES) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row, other than itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    of the original vectors; equal scores rank by smaller id. Rows without an
    id and vectors that are null, empty, all zero or hold a null or non-finite
    component take no part. Vectors are compared with those of their own
    number of dimensions. A query with fewer candidates has fewer rows. Of rows
    that repeat an id, the one with the smallest vector counts. Other columns
    are not carried.
    """
    spark, folder = embeddings.sparkSession, run_dir(embeddings.sparkSession, "neighbours")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("query")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    kind = np.float64 if isinstance(embeddings.schema[vector].dataType.elementType, T.DoubleType) else np.float32
    _blocks(rows, candidate_rows).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    lanes = max(1, candidates.count())
    candidates = candidates.select(F.pmod(F.xxhash64("ids"), F.lit(lanes)).alias("lane"), F.col("size"), *[F.col(c).alias("c_" + c) for c in ("ids", "vectors", "codes", "scales")])
    queries = _blocks(rows.where("query"), query_rows).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def unpack(row, size):
        ids, vectors, codes, scales = (x.as_buffer() for x in row)
        return (np.frombuffer(ids, np.int64), np.frombuffer(vectors, kind).reshape(-1, size),
                np.frombuffer(codes, np.int8).reshape(-1, size), np.frombuffer(scales, np.float64).reshape(-1, 3))

    def search(batches):
        heaps: dict = {}
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column(0)[i].as_py()
                q_ids, q_vectors, *q = unpack([batch.column(c)[i] for c in range(1, 5)], size)
                c_ids, c_vectors, *c = unpack([batch.column(c)[i] for c in range(5, 9)], size)
                for lo in range(0, len(c_ids), 4096):
                    part = slice(lo, lo + 4096)
                    query, near = near_pairs((q_ids, *q), (c_ids[part], c[0][part], c[1][part]), k)
                    scores = cosines(q_vectors[query].astype(np.float64), c_vectors[part][near].astype(np.float64))
                    for a, b, s in zip(q_ids[query].tolist(), c_ids[part][near].tolist(), scores.tolist(), strict=True):
                        _nearest(heaps, k, a, s, b)
            if len(heaps) > 100_000:
                yield _rows(heaps)
                heaps = {}
        yield _rows(heaps)

    def merge(batches):
        heaps: dict = {}
        for batch in batches:
            for q, i, s in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _nearest(heaps, k, q, s, i)
        yield _rows(heaps)

    tiles = queries.join(candidates, ["lane", "size"]).select(
        "size", "ids", "vectors", "codes", "scales", "c_ids", "c_vectors", "c_codes", "c_scales")
    found = tiles.mapInArrow(search, _FOUND)
    best = found.repartition("query_id").mapInArrow(merge, _FOUND)
    order = F.sort_array(F.collect_list(F.struct(-F.col("score"), "vec_id", "score")))
    ranked = best.groupBy("query_id").agg(order.alias("best"))
    return ranked.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
