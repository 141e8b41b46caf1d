"""A random forest regressor whose cost follows the features that rows have, not all there are.

Most features are indicators: a posting has one location out of thousands. Trees are
grown one level at a time over all rows. Each task sums the salaries of its rows by tree
node and feature, only for features that a row has; the rest of a node is its total less
that sum. The sums are then grouped by tree, where every feature is tried as a split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below travel to the Python workers with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numeric features are cut at up to this many places.
MAX_CUTS = 31
# No cut: every value stays on the left, which leads a leaf to itself.
LEAF = 255
# Rows looked up together, rows summed together, and nodes of a tree whose sums are grouped together.
BLOCK_ROWS, SUM_ROWS, PART_NODES = 2048, 16_384, 64
SUMS = "tree int, part int, task int, cells binary, n binary, total binary"
SPLITS = (
    "tree int, slot int, feature int, cut int, gain double, n double, total double, right_n double, right_total double"
)


@dataclass
class Rows:
    """Feature vectors as cut numbers: ``codes`` of the numeric features, then the indicators that each row has."""

    size: int
    codes: np.ndarray
    row: np.ndarray
    feature: np.ndarray

    @classmethod
    def read(cls, vectors: pa.StructArray, cuts: list[list[float]]) -> Rows:
        _, _, indices, values = vectors.flatten()
        size = len(vectors)
        lengths = values.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(size), lengths)
        feature = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        sparse = indices.is_valid().to_numpy(zero_copy_only=False)
        feature[sparse[row]] = indices.flatten().to_numpy()
        value = values.flatten().to_numpy()
        codes = np.zeros((len(cuts), size), np.uint8)
        for k, places in enumerate(cuts):
            x = np.zeros(size)
            x[row[feature == k]] = value[feature == k]
            codes[k] = np.searchsorted(places, x)
        has = (feature >= len(cuts)) & (value != 0)
        return cls(size, codes, row[has], feature[has])

    def nodes(self, trees: dict[str, np.ndarray], roots: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row reaches after ``depth`` steps from each of ``roots``."""
        used, column = np.unique(trees["feature"], return_inverse=True)
        places = np.full(max(used[-1], self.feature.max(initial=0)) + 1, -1)
        places[used] = np.arange(len(used))
        place = places[self.feature]
        row, place = self.row[place >= 0], place[place >= 0]
        column, cut, left = column.astype(np.int32), trees["cut"].astype(np.uint8), trees["left"].astype(np.int32)
        reached = np.empty((len(roots), self.size), np.int32)
        for start in range(0, self.size, BLOCK_ROWS):
            end = min(start + BLOCK_ROWS, self.size)
            code = np.zeros((end - start, len(used)), np.uint8)
            a, b = np.searchsorted(row, [start, end])
            code[row[a:b] - start, place[a:b]] = 1
            for k in np.flatnonzero(used < len(self.codes)):
                code[:, k] = self.codes[used[k], start:end]
            flat, first = code.ravel(), np.arange(end - start, dtype=np.int32) * len(used)
            node = np.repeat(roots.astype(np.int32)[:, None], end - start, axis=1)
            for _ in range(depth):
                node = left[node] + (flat[first + column[node]] > cut[node])
            reached[:, start:end] = node
        return reached


def _draw_table() -> np.ndarray:
    """How often a row is drawn, for each of 65,536 equally likely cases: Poisson counts."""
    below = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8]))
    return np.searchsorted(below, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def _draws(seq: np.ndarray, tree: int, seed: int, table: np.ndarray) -> np.ndarray:
    """How often ``tree`` draws each row, looked up in ``table`` by ``seq`` only."""
    x = seq.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 1_000_003 + tree + 1)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return table[(x >> np.uint64(48)).astype(np.int64)]


def _sum_cells(
    batches: Iterator[pa.RecordBatch], cuts, trees, slot, n_trees, depth, seed, width, task
) -> Iterator[pa.RecordBatch]:
    """Rows drawn and their label sums for each tree, open node and feature value.

    A cell is a node's slot times ``width`` plus a column: 0 for all rows of the node, then
    the codes of the numeric features, then the indicators.
    """
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or table.num_rows == 0:
        return
    rows = Rows.read(table.column("features").combine_chunks(), cuts)
    seq, label = table.column("seq").to_numpy(), table.column("label").to_numpy()
    every = np.arange(rows.size)
    starts = 1 + np.arange(len(cuts)) * (MAX_CUTS + 1)
    columns = [np.zeros(rows.size, np.int64), *(s + c.astype(np.int64) for s, c in zip(starts, rows.codes))]
    row = np.concatenate([*(every for _ in columns), rows.row])
    column = np.concatenate([*columns, rows.feature + (1 + len(cuts) * MAX_CUTS)])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # Columns with more rows than a tree may have nodes are summed in full tables, the others in order of nodes.
    often = np.bincount(column, minlength=width) > 1 << depth
    places, full, common = np.cumsum(often) - 1, np.flatnonzero(often), often[column]
    blocks = []
    for start in range(0, rows.size if len(full) else 0, SUM_ROWS):
        # A block is small enough for a processor's cache.
        mine = np.flatnonzero(common & (row >= start) & (row < start + SUM_ROWS))
        mine = mine[np.argsort(row[mine], kind="stable")]
        blocks.append((slice(start, start + SUM_ROWS), row[mine] - start, places[column[mine]]))
    row, column = row[~common], column[~common]
    reached, table = rows.nodes(trees, np.arange(n_trees), depth), _draw_table()
    for tree in range(n_trees):
        at = slot[reached[tree]].astype(np.int64)
        n = np.where(at >= 0, _draws(seq, tree, seed, table), 0)
        if not n.any():
            continue
        at, total = np.maximum(at, 0), n * label
        slots = int(at.max()) + 1
        found = []
        if blocks:
            counts, totals = np.zeros((2, slots * len(full)))
            for block, of, place in blocks:
                cell = (at[block] * len(full))[of] + place
                counts += np.bincount(cell, n[block][of], len(counts))
                totals += np.bincount(cell, total[block][of], len(counts))
            cells = np.flatnonzero(counts)
            found.append((cells // len(full) * width + full[cells % len(full)], counts[cells], totals[cells]))
        r = np.flatnonzero(n[row])
        if len(r):
            r, of = row[r], column[r]
            # Columns are in order, so ordering the few slots brings equal cells together.
            order = np.argsort(at[r].astype(np.min_scalar_type(slots)), kind="stable")
            r, cell = r[order], (at[r] * width + of)[order]
            starts = np.diff(cell, prepend=-1) != 0
            place = np.cumsum(starts) - 1
            found.append((cell[starts], np.bincount(place, n[r]), np.bincount(place, total[r])))
        parts = np.arange(0, slots, PART_NODES)
        out = []
        for cells, *sums in found:
            edges = np.searchsorted(cells, [*(parts * width), slots * width])
            out += [
                (tree, p, task, *(x[a:b].tobytes() for x in (cells, *sums)))
                for p, (a, b) in enumerate(zip(edges, edges[1:]))
                if b > a
            ]
        kinds = [pa.int32()] * 3 + [pa.binary()] * 3
        names = ["tree", "part", "task", "cells", "n", "total"]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)


def _best_splits(sums: pa.Table, n_numeric: int, width: int, min_leaf: int) -> pa.Table:
    """The best split of each node in one group of sums; its gain is 0 if no split helps."""
    sums = sums.sort_by("task")
    cells, n, total = (
        np.frombuffer(b"".join(sums.column(c).to_pylist()), kind) for c, kind in (("cells", np.int64), ("n", float), ("total", float))
    )
    first = cells.min() // width * width
    if cells.max() - first < 4 * len(cells):
        at = cells - first
        n, total = np.bincount(at, n), np.bincount(at, total)
        at = np.flatnonzero(n)
        cells, n, total = at + first, n[at], total[at]
    else:
        cells, at = np.unique(cells, return_inverse=True)
        n, total = np.bincount(at, n), np.bincount(at, total)
    found = best_splits(*np.divmod(cells, width), n, total, n_numeric, min_leaf)
    tree = np.full(len(found["slot"]), sums.column("tree")[0].as_py(), np.int32)
    return pa.table({"tree": tree} | found)


def best_splits(
    slot: np.ndarray, column: np.ndarray, n: np.ndarray, total: np.ndarray, n_numeric: int, min_leaf: int
) -> dict[str, np.ndarray]:
    """The best split of each node, from the rows ``n`` and label sums ``total`` of its cells in order."""
    whole = column == 0
    node = np.cumsum(whole) - 1
    all_n, all_total = n[whole], total[whole]

    codes = MAX_CUTS + 1
    flags = column > n_numeric * codes
    tried = [(node[flags], column[flags] - 1 - n_numeric * MAX_CUTS, np.zeros(flags.sum(), int), n[flags], total[flags])]
    for k in range(n_numeric):
        mine = (column > k * codes) & (column <= (k + 1) * codes)
        beyond = np.zeros((2, len(all_n), codes))
        beyond[:, node[mine], column[mine] - 1 - k * codes] = n[mine], total[mine]
        # Right of a cut lie all higher codes.
        beyond = np.cumsum(beyond[:, :, ::-1], axis=2)[:, :, -2::-1]
        at, cut = np.indices(beyond.shape[1:]).reshape(2, -1)
        tried.append((at, np.full(len(at), k), cut, beyond[0].ravel(), beyond[1].ravel()))
    node, feature, cut, right_n, right_total = map(np.concatenate, zip(*tried))

    left_n, left_total = all_n[node] - right_n, all_total[node] - right_total
    allowed = (left_n >= min_leaf) & (right_n >= min_leaf)
    node, feature, cut, right_n, right_total, left_n, left_total = (
        x[allowed] for x in (node, feature, cut, right_n, right_total, left_n, left_total)
    )
    apart = left_total**2 / left_n + right_total**2 / right_n
    gain = apart - all_total[node] ** 2 / all_n[node]
    # What is left by rounding is no gain.
    gain[gain <= 1e-9 * apart] = 0
    order = np.lexsort((cut, feature, -gain, node))
    found, first = np.unique(node[order], return_index=True)
    best = order[first]
    out = np.zeros((5, len(all_n)))
    out[:, found] = feature[best], cut[best], gain[best], right_n[best], right_total[best]
    slot, feature, cut = (x.astype(np.int32) for x in (slot[whole], out[0], out[1]))
    found = {"slot": slot, "feature": feature, "cut": cut, "gain": out[2], "n": all_n, "total": all_total}
    return found | {"right_n": out[3], "right_total": out[4]}


def new_trees(n_trees: int) -> dict[str, np.ndarray]:
    """Trees that are only a root each."""
    ints = {"tree": np.arange(n_trees), "feature": np.zeros(n_trees, int), "cut": np.full(n_trees, LEAF), "left": np.arange(n_trees)}
    return ints | {"value": np.zeros(n_trees), "gain": np.zeros(n_trees)}


def split_nodes(
    trees: dict[str, np.ndarray], node: np.ndarray, found: dict[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """``trees`` with each ``node`` split as ``found``, the new nodes, and the rows in each of them."""
    trees = {name: x.copy() for name, x in trees.items()}
    for name in ("feature", "cut", "gain"):
        trees[name][node] = found[name]
    trees["left"][node] = len(trees["left"]) + 2 * np.arange(len(node))
    n = np.stack([found["n"] - found["right_n"], found["right_n"]], axis=1).ravel()
    total = np.stack([found["total"] - found["right_total"], found["right_total"]], axis=1).ravel()
    children = len(trees["left"]) + np.arange(len(n))
    new = {"tree": np.repeat(trees["tree"][node], 2), "left": children, "value": total / n}
    new |= {"feature": np.zeros(len(n), int), "cut": np.full(len(n), LEAF), "gain": np.zeros(len(n))}
    return {name: np.concatenate([x, new[name]]) for name, x in trees.items()}, children, n


def numeric_cuts(rows: DataFrame, numeric: list[str]) -> list[list[float]]:
    """Where to cut each column of ``numeric``: between all values if they are few, else at quantiles."""
    cuts = []
    for name in numeric:
        few = sorted(r[0] for r in rows.select(name).distinct().limit(MAX_CUTS + 2).collect())
        if len(few) <= MAX_CUTS + 1:
            cuts.append([(a + b) / 2 for a, b in zip(few, few[1:])])
        else:
            shares = F.array(*[F.lit((i + 1) / (MAX_CUTS + 1)) for i in range(MAX_CUTS)])
            cuts.append(sorted(set(rows.select(F.percentile(name, shares)).first()[0])))
    return cuts


class TreesModel(Model, DefaultParamsWritable, DefaultParamsReadable):
    """Fitted trees: adds what they predict together as ``prediction``.

    Nodes of all trees are numbered together, the roots first. A row goes from a node to
    the one numbered ``left``, or to the next one if its ``feature`` lies beyond ``cut``.
    """

    size = Param(Params._dummy(), "size", "length of the feature vectors")
    depth = Param(Params._dummy(), "depth", "most splits from a root to a leaf")
    cuts = Param(Params._dummy(), "cuts", "where each leading numeric feature is cut")
    trees = Param(Params._dummy(), "trees", "tree, feature, cut, left, value and gain of each node")

    def arrays(self) -> dict[str, np.ndarray]:
        return {name: np.array(values) for name, values in self.getOrDefault(self.trees).items()}

    @property
    def numFeatures(self) -> int:
        return self.getOrDefault(self.size)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, cuts, depth = self.arrays(), self.getOrDefault(self.cuts), self.getOrDefault(self.depth)
        roots, value, joined = np.arange(trees["tree"].max() + 1), trees["value"], self.joined

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(joined(value, Rows.read(vectors, cuts).nodes(trees, roots, depth)))

        return dataset.withColumn("prediction", predict(F.unwrap_udt("features")))


class ForestModel(TreesModel):
    """A fitted forest: predicts the mean of its trees' predictions."""

    @staticmethod
    def joined(value: np.ndarray, reached: np.ndarray) -> np.ndarray:
        return np.clip(value[reached].mean(axis=0), value.min(), value.max())

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gains of a tree, as a mean over the trees that have a split."""
        trees = self.arrays()
        whole = np.bincount(trees["tree"], trees["gain"])[trees["tree"]]
        share = np.divide(trees["gain"], whole, out=np.zeros(len(whole)), where=whole > 0)
        total = np.bincount(trees["feature"], share, minlength=self.numFeatures)
        return DenseVector(total / (total.sum() or 1.0))


def grow_forest(
    rows: DataFrame, label: str, numeric: list[str], n_features: int, n_trees: int, depth: int, min_leaf: int, seed: int
) -> ForestModel:
    """Fit a forest on ``rows`` (``seq``, ``label``, ``features``), trying every feature at every split.

    ``features`` starts with the columns ``numeric``; all others are 0 or 1. Each tree draws
    its rows by ``seq``. Rows laid out the same way give the same forest.
    """
    cuts = numeric_cuts(rows, numeric)
    # Sums around the mean lose less to rounding.
    middle = rows.agg(F.avg(label)).first()[0] or 0.0
    width = 1 + len(cuts) * MAX_CUTS + n_features
    data = rows.select("seq", (F.col(label) - middle).alias("label"), F.unwrap_udt("features").alias("features"))
    trees = new_trees(n_trees)
    open_nodes = np.arange(n_trees)
    for level in range(depth):
        # Open nodes are in the order of their trees; a slot is a node's place within its tree.
        first = np.searchsorted(trees["tree"][open_nodes], np.arange(n_trees))
        slot = np.full(len(trees["tree"]), -1)
        slot[open_nodes] = np.arange(len(open_nodes)) - first[trees["tree"][open_nodes]]

        def sum_cells(batches, grown=trees, slot=slot, level=level):
            return _sum_cells(batches, cuts, grown, slot, n_trees, level, seed, width, TaskContext.get().partitionId())

        def split(sums):
            return _best_splits(sums, len(cuts), width, min_leaf)

        found = data.mapInArrow(sum_cells, SUMS).groupBy("tree", "part").applyInArrow(split, SPLITS)
        found = found.toArrow().sort_by([("tree", "ascending"), ("slot", "ascending")])
        found = {c: found.column(c).to_numpy() for c in found.column_names}
        node = open_nodes[first[found["tree"]] + found["slot"]]
        if level == 0:
            trees["value"][node] = found["total"] / found["n"]
        gains = found["gain"] > 0
        node, found = node[gains], {c: x[gains] for c, x in found.items()}
        if not len(node):
            break
        trees, children, n = split_nodes(trees, node, found)
        open_nodes = children[n >= 2 * min_leaf]
        if not len(open_nodes):
            break
    trees["value"] = trees["value"] + middle
    model = ForestModel()
    values = {name: x.tolist() for name, x in trees.items()}
    return model._set(size=n_features, depth=depth, cuts=cuts, trees=values)
