"""Neighbour search against all cosines in double precision."""

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm.neighbours import near_pairs, nearest_neighbours, quantise


def expected(rows, k, every):
    rows = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q, a in rows.items():
        if q % every == 0:
            found = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in rows.items() if i != q and len(b) == len(a)]
            out[q] = sorted((round(s, 9), i) for s, i in found)[:k]
    return {q: v for q, v in out.items() if v}


def got(found):
    out = {}
    for r in sorted(found.collect()):
        out.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)]
    rows += [(60 + i, rows[3][1]) for i in range(9)]  # ties
    rows += [(100, None), (101, []), (102, [0.0] * 6), (103, [1.0, None, 1.0]), (104, [float("nan")] * 6), (106, [float("inf")] * 6),
             (None, rows[0][1]), (110, [1.0, 2.0]), (111, [2.0, 1.0]), (115, [1.0, 2.0, 3.0]), (5, rows[5][1]), (120, [1e300] * 6), (125, [1e-300] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as score").repartition(3)
    want = expected([r for r in rows if r[0] not in (120, 125)] + [(120, [1.0] * 6), (125, [1.0] * 6)], 5, 5)
    for sizes in ({}, {"candidate_rows": 7, "query_rows": 3}):
        assert got(nearest_neighbours(table, F.col("vec_id") % 5 == 0, **sizes)) == want
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_whole_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    want = expected([(r.vec_id, r.embedding) for r in table.collect()], 5, 50)
    assert got(nearest_neighbours(table, F.col("vec_id") % 50 == 0, candidate_rows=100)) == want


def test_bounds_drop_most_pairs():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(20, 64)), rng.normal(size=(4000, 64))
    query, near = near_pairs((np.arange(20), *quantise(a)), (np.arange(100, 4100), *quantise(b)), 5)
    assert 100 <= len(query) < 400
