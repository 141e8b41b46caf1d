"""Hard negatives against brute force over all made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hirescope.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, part int"


def usable(row) -> bool:
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[2])


def brute_force(vectors: list[tuple], anchors: list[tuple]) -> list[tuple]:
    points = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in filter(usable, vectors)]
    rows = []
    for anchor, own, v, *_ in filter(usable, anchors):
        point = [math.floor(256 * x) for x in v]
        scored = sorted((-sum(a * b for a, b in zip(point, q)), i, label) for i, label, q in points if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and -80 * score <= -100 * s[0] <= -100 * score][:5]
            rows += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(rows)


def made_up_vectors(seed: int, size: int, width: int, scale: float = 1.0) -> list[tuple]:
    """Clusters of different sizes around few centres, with many exact copies of one vector."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, scale / 8) for _ in range(width)] for _ in range(3)]
    rows = []
    for k in range(size):
        centre = centres[pick.choice([0, 0, 1, 2])]
        # Steps of 1/256 are exact in single precision, as the table stores them.
        vector = [round(256 * (c + pick.gauss(0, scale / 16))) / 256 for c in centre]
        rows.append((k, pick.randrange(3), centre if k % 5 == 0 else vector, 1, 1))
    return [(i, label, [round(256 * x) / 256 for x in v], a, b) for i, label, v, a, b in rows]


@pytest.mark.parametrize(("width", "scale", "tree"), [(64, 1.0, 4096), (3, 1.0, 100), (5, 5000.0, 200)])
def test_negatives_equal_brute_force(spark, monkeypatch, width, scale, tree):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree)
    rows = made_up_vectors(width, 700, width, scale)
    nan, inf = float("nan"), float("inf")
    rows += [(900, None, [0.5] * width, 1, 1), (1000, 1, None, 1, 1), (1100, 1, [nan] * width, 1, 1)]
    rows += [(1200, 1, [inf] + [0.0] * (width - 1), 1, 1), (1300, 2, [None] * width, 1, 1), rows[7]]
    anchors = [r for r in rows if r[0] % 50 == 0]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA))
    expected = brute_force(rows, anchors)
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == expected


def test_boxes_that_cannot_win_stay_closed():
    points = np.random.default_rng(1).integers(1, 1000, (64 * 100, 1)).astype(np.int32)
    points.sort(axis=0)
    best = points[::-1][:5, 0].tolist()
    tree = hard_negatives.BoxTree(np.arange(len(points)), np.zeros(len(points), np.int64), points)
    # Whoever opened these boxes now would find better vectors than their bounds allow.
    points[: -64 * 4] = 5000
    query = {"ids": [-1], "labels": [0], "low": [-hard_negatives.ANY], "high": [hard_negatives.ANY], "points": [[1]]}
    found = [(np.zeros(0, np.int64),) * 2]
    tree.search({c: np.array(x) for c, x in query.items()}, True, 5, found)
    assert found[0][0].tolist() == best


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(0, 1, [0.5], 1, 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(one, one).count() == 0
