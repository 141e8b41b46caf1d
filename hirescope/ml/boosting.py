"""Gradient-boosted regression trees whose cost follows the features that rows have.

Each round grows one small tree on what the trees before it got wrong. Rows are packed into
arrays once. For each level of a tree, every task sums the errors of its rows by node and
feature, only for features that a row has. Only these sums, as long as there are features,
reach the driver, where every feature is tried as a split.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.ml.forest import LEAF, MAX_CUTS, Rows, TreesModel, best_splits, new_trees, numeric_cuts, split_nodes

# The functions below travel to the Python workers with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After this many rounds, what their trees predict is stored with the rows.
STORED_ROUNDS = 10
# Codes of a numeric feature.
CODES = MAX_CUTS + 1


def _pack(batches: Iterator[pa.RecordBatch], cuts: list[list[float]]) -> Iterator[pa.RecordBatch]:
    """The rows of a task as one block: their features, and how far each label is from its prediction, so far 0.

    Indicators are in the order of features, so the rows that have one of them lie together.
    """
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or table.num_rows == 0:
        return
    rows = Rows.read(table.column("features").combine_chunks(), cuts)
    order = np.argsort(rows.feature, kind="stable")
    row, feature = rows.row[order].astype(np.int32), rows.feature[order].astype(np.int32)
    yield pa.RecordBatch.from_pydict({"block": [pickle.dumps((rows.size, rows.codes, row, feature, table.column("label").to_numpy()))]})


def _reached(rows: Rows, tree: dict[str, np.ndarray]) -> np.ndarray:
    """The node of ``tree`` that each row reaches. Only rows that have the feature of a split are looked up."""
    at = np.zeros(rows.size, np.int32)
    # A node is numbered after the one it was split from.
    for node in np.flatnonzero(tree["cut"] != LEAF):
        feature = tree["feature"][node]
        if feature < len(rows.codes):
            right = rows.codes[feature] > tree["cut"][node]
        else:
            right = np.zeros(rows.size, bool)
            right[rows.row[slice(*np.searchsorted(rows.feature, np.array([feature, feature + 1], np.int32)))]] = True
        at = np.where(at == node, tree["left"][node].astype(np.int32) + right, at)
    return at


def _stored(block: tuple, trees: list[dict[str, np.ndarray]]) -> tuple:
    """``block`` with the predictions of ``trees`` taken off its errors."""
    *features, error = block
    rows, predicted = Rows(*features), np.zeros(len(error))
    for tree in trees:
        predicted += tree["value"][_reached(rows, tree)]
    return *features, error - predicted


def _sum_errors(
    block: tuple, trees: list[dict[str, np.ndarray]], tree: dict[str, np.ndarray], first: int, nodes: int, width: int
) -> np.ndarray:
    """The number of rows and their summed errors, by node of ``tree``, ``nodes`` from ``first`` on, and by cell of its features.

    ``trees`` are those before it that aren't stored in ``block`` yet.
    """
    *features, error = _stored(block, trees)
    rows = Rows(*features)
    reached = _reached(rows, tree)
    # Rows that came to rest before this level go to one more node, which is left out.
    at = np.where(reached >= first, reached - first, nodes).astype(np.int64)
    indicators = 1 + len(rows.codes) * CODES
    sums = np.zeros((2, nodes + 1, width))

    def add(start: int, end: int, at: np.ndarray, code: np.ndarray | int, error: np.ndarray) -> None:
        cell, size = at * (end - start) + code, (nodes + 1) * (end - start)
        for k, weights in enumerate((None, error)):
            sums[k, :, start:end] = np.bincount(cell, weights, size).reshape(nodes + 1, -1)

    add(0, 1, at, 0, error)
    for k, codes in enumerate(rows.codes):
        add(1 + k * CODES, 1 + (k + 1) * CODES, at, codes, error)
    if width > indicators:
        add(indicators, width, at[rows.row], rows.feature - len(rows.codes), error[rows.row])
    return sums[:, :-1]


class BoostedModel(TreesModel):
    """Fitted boosted trees: predicts the sum of its trees' predictions."""

    @staticmethod
    def joined(value: np.ndarray, reached: np.ndarray) -> np.ndarray:
        return value[reached].sum(axis=0)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gains of all trees."""
        trees = self.arrays()
        total = np.bincount(trees["feature"], trees["gain"], minlength=self.numFeatures)
        return DenseVector(total / (total.sum() or 1.0))


def _grow_tree(
    blocks: RDD, trees: list[dict[str, np.ndarray]], depth: int, n_numeric: int, width: int, min_leaf: int
) -> dict[str, np.ndarray]:
    """A tree of the errors that ``trees`` leave in ``blocks``."""
    tree = new_trees(1)
    node = np.zeros(1, int)
    for level in range(depth):

        def sum_errors(block, tree=tree, node=node):
            return _sum_errors(block, trees, tree, node[0], len(node), width)

        n, total = sum(blocks.map(sum_errors).collect())
        slot, column = np.nonzero(n)
        found = best_splits(slot, column, n[slot, column], total[slot, column], n_numeric, min_leaf)
        if level == 0:
            tree["value"][node] = found["total"] / found["n"]
        gains = found["gain"] > 0
        if not gains.any():
            break
        tree, node, _ = split_nodes(tree, node[found["slot"][gains]], {c: x[gains] for c, x in found.items()})
    return tree


def _joined(trees: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """All ``trees`` numbered together, the roots first."""
    out, n = [], len(trees)
    for number, tree in enumerate(trees):
        place = np.append(number, n + np.arange(len(tree["left"]) - 1))
        n += len(place) - 1
        out.append(tree | {"tree": np.full(len(place), number), "left": place[tree["left"]]})
    return {name: np.concatenate([t[name][:1] for t in out] + [t[name][1:] for t in out]) for name in out[0]}


def grow_boosting(
    rows: DataFrame, label: str, numeric: list[str], n_features: int, n_trees: int, depth: int, min_leaf: int, rate: float
) -> BoostedModel:
    """Fit ``n_trees`` boosted trees for squared error on ``rows`` (``label``, ``features``), trying every feature at every split.

    ``features`` starts with the columns ``numeric``; all others are 0 or 1. The first tree
    counts in full. Each later one follows the slope of the squared error, twice the error,
    by ``rate``. Rows laid out the same way give the same trees.
    """
    cuts = numeric_cuts(rows, numeric)
    # Sums around the mean lose less to rounding.
    middle = rows.agg(F.avg(label)).first()[0] or 0.0
    width = 1 + len(cuts) * MAX_CUTS + n_features
    data = rows.select((F.col(label) - middle).alias("label"), F.unwrap_udt("features").alias("features"))
    packed = data.mapInArrow(lambda batches: _pack(batches, cuts), "block binary")
    blocks = packed.rdd.map(lambda r: pickle.loads(r.block)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [blocks]
    trees, recent = [], []
    try:
        for number in range(n_trees):
            if len(recent) == STORED_ROUNDS:

                def store(block, done=recent):
                    return _stored(block, done)

                blocks, recent = blocks.map(store).persist(StorageLevel.MEMORY_AND_DISK), []
                held.append(blocks)
            tree = _grow_tree(blocks, recent, depth, len(cuts), width, min_leaf)
            slope = 2.0 if number else 1.0
            tree["value"] *= slope * rate if number else 1.0
            tree["gain"] *= slope**2
            trees.append(tree)
            if len(held) > 1 and not recent:
                held.pop(0).unpersist()
            recent = [*recent, tree]
    finally:
        for kept in held:
            kept.unpersist()
    trees[0]["value"] += middle
    values = {name: x.tolist() for name, x in _joined(trees).items()}
    return BoostedModel()._set(size=n_features, depth=depth, cuts=cuts, trees=values)
