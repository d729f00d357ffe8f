"""Hard negatives against all pairs. The vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import hard_negatives as H

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


def by_all_pairs(rows, is_anchor):
    points = {}
    for vec_id, vector, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[2] is None, r[2], str(r[1]))):
        if None not in (vec_id, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            points.setdefault(vec_id, (label, np.floor(256 * np.array(vector, np.float32).astype(float))))
    out = []
    for a, (label, point) in points.items():
        if is_anchor(a):
            scores = sorted((-int(point @ v), i, lab) for i, (lab, v) in points.items() if i != a and len(v) == len(point))
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                hard = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 6).round(1).tolist(), int(rng.integers(3)), "x") for i in range(400)]
    rows += [(400 + i, rows[20][1], i % 2, "x") for i in range(60)]  # equal vectors tie
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.0] * 6, [1.0, 2.0]]
    rows += [(500 + 10 * i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(600, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), (610, [2.0, 1.0], 1, "x"), (611, [1.5, 1.0], 2, "x"), rows[10], rows[10]]


@pytest.mark.parametrize("leaf", [4, 256])
def test_small_rows(spark, monkeypatch, leaf):
    monkeypatch.setattr(H.pack, "__defaults__", (leaf, 3))
    rows = made_up_rows()
    found = H.mine_hard_negatives(spark.createDataFrame(rows, COLUMNS).repartition(3), F.col("vec_id") % 10 == 0, block_rows=90, team=20)
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, lambda i: i % 10 == 0)


def test_boxes_hold_their_rows_and_far_boxes_stay_unread():
    rng = np.random.default_rng(6)
    rows = np.concatenate([rng.normal(c, 1, (500, 3)) for c in ((50, 0, 0), (-50, 0, 0), (0, 50, 0))])
    tree = H.pack(rows, leaf=50)
    assert sorted(tree.order.tolist()) == list(range(1500))
    packed = rows[tree.order]
    for box in range(tree.leaves_from, len(tree.children)):
        part = packed[tree.children[box].start : tree.children[box].stop]
        assert 0 < len(part) <= 50 and (part >= tree.low[box]).all() and (part <= tree.high[box]).all()
    anchor = np.array([1.0, 0, 0])
    packed = packed.copy()
    packed[packed[:, 0] < 40] = np.nan  # would be counted if read
    found = H.search(tree, packed, tree.order, np.ones(1500, bool), anchor, tree.high @ anchor, tree.low @ anchor, [(-np.inf, np.inf)], 3)
    assert sorted(-i for _, i in found[0]) == sorted(np.argsort(-rows[:, 0])[:3].tolist())


def test_odd_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    found = H.mine_hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_pairs([(r.vec_id, r.embedding, r.label) for r in table.collect()], lambda i: i % 50 == 0)


def test_empty_table(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
