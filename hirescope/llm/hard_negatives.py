"""Hard negatives for contrastive training, found in an STR-packed R-tree.

Vectors become integers, so scores (inner products) are exact. Spark deals the vectors out by
label and first coordinate. Each task packs its share sort-tile-recursively: sorted and sliced
by one coordinate after the other, until a slice is a leaf. A leaf's bounding box gives an
interval for each coordinate, and so bounds for the inner product with any query.

Queries travel in blocks to every tree. A query takes the boxes from a queue, the highest upper
bound first. Boxes that lie outside its score window, hold no fitting label or stay strictly
below the k-th best score found so far are never opened.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.columns import checkpointed, map_texts
from hirescope.session import ensure_checkpoint_dir

LEAF_ROWS, TREE_ROWS, BLOCK_QUERIES = 64, 4096, 512
SCALE = 256
# Larger components are left out: with them, scores might not fit a long.
LIMIT = 1 << 26
ANY = 1 << 62


def _points(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id``, ``label`` and ``point``, the integer components; unusable rows are left out."""
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LIMIT))
    return vectors.dropna(subset=["vec_id", "label", "embedding"]).filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.concat(point, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
        .cast("array<int>")
        .alias("point"),
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(len(batch), -1)


def _tiled(points: np.ndarray, rows: np.ndarray, column: int = 0) -> np.ndarray:
    """``rows`` in leaf order: sliced by this column, then each slice by the next ones."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or column == points.shape[1]:
        return rows
    slices = math.ceil(leaves ** (1 / (points.shape[1] - column)))
    rows = rows[np.argsort(points[rows, column], kind="stable")]
    step = LEAF_ROWS * -(-leaves // slices)
    return np.concatenate([_tiled(points, rows[a : a + step], column + 1) for a in range(0, len(rows), step)])


class BoxTree:
    """Leaves of vectors and their bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        """The rows are in leaf order."""
        self.ids, self.labels, self.points = ids, labels, points
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.low, self.high = (f.reduceat(points.astype(np.int64), starts) for f in (np.minimum, np.maximum))
        self.first_label, self.last_label = (f.reduceat(labels, starts) for f in (np.minimum, np.maximum))
        self.length = np.sqrt((points.astype(float) ** 2).sum(1).max(initial=0))

    def search(self, queries: dict[str, np.ndarray], same: bool, k: int, best: list[tuple]) -> None:
        """Improve ``best``, the scores and ids found for each query so far, best first."""
        ahead, behind = (f(queries["points"].astype(np.int64), 0) for f in (np.maximum, np.minimum))
        upper = ahead @ self.high.T + behind @ self.low.T
        lower = ahead @ self.low.T + behind @ self.high.T
        label = queries["labels"][:, None]
        fits = (self.first_label <= label) & (label <= self.last_label)
        if not same:
            fits = (self.first_label != label) | (self.last_label != label)
        fits &= (upper >= queries["low"][:, None]) & (lower <= queries["high"][:, None])
        # Products of these lengths are exact in 24 bits.
        longest = np.sqrt((queries["points"].astype(float) ** 2).sum(1).max(initial=0))
        kind = np.float32 if self.length * longest < 1 << 24 else np.int64
        points, wanted = self.points.astype(kind), queries["points"].astype(kind)
        for q in np.flatnonzero(fits.any(1)):
            boxes = np.flatnonzero(fits[q])
            queue, taken, run = boxes[np.argsort(-upper[q, boxes], kind="stable")], 0, 1
            scores, ids = best[q]
            while taken < len(queue) and (len(ids) < k or upper[q, queue[taken]] >= scores[-1]):
                # Runs off the queue double, so few steps take it all where boxes tell little.
                rows = (queue[taken : taken + run, None] * LEAF_ROWS + np.arange(LEAF_ROWS)).ravel()
                rows = rows[rows < len(self.ids)]
                taken, run = taken + run, 2 * run
                found = (points[rows] @ wanted[q]).astype(np.int64)
                good = (found >= queries["low"][q]) & (found <= queries["high"][q])
                good &= ((self.labels[rows] == queries["labels"][q]) == same) & (self.ids[rows] != queries["ids"][q])
                if len(ids) == k:
                    good &= found >= scores[-1]
                if good.any():
                    scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[rows][good])
                    order = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[order], ids[order]
            best[q] = scores, ids


def _trees(points: DataFrame) -> DataFrame:
    """One row per tree: its ``part`` and its rows in leaf order, as bytes."""

    def pack(batch: pa.RecordBatch) -> dict:
        ids, labels, points = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch)
        order = _tiled(np.column_stack([labels, points]), np.arange(len(ids)))
        return {"ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()], "points": [points[order].tobytes()]}

    parts = max(1, -(-points.count() // TREE_ROWS))
    dealt = points.repartitionByRange(parts, "label", F.get("point", F.lit(0)), "vec_id")
    trees = map_texts(dealt, pack, "ids binary, labels binary, points binary")
    return checkpointed(trees.withColumn("part", F.spark_partition_id()))


def _nearest(trees: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """``query``, ``score``, ``found`` and ``rank`` of the ``k`` best vectors for each query.

    ``queries`` has ``query`` (unique), ``vec_id``, ``label``, ``point`` and the score window
    ``low`` to ``high``. Only vectors of the ``same`` label count, or only those of others.
    """
    names = {"query": "query", "vec_id": "ids", "label": "labels", "low": "low", "high": "high"}

    def block(batch: pa.RecordBatch) -> dict:
        rows = range(0, len(batch), BLOCK_QUERIES)
        columns = {f"q_{to}": batch.column(c).to_numpy() for c, to in names.items()} | {"q_points": _matrix(batch)}
        return {c: [x[a : a + BLOCK_QUERIES].tobytes() for a in rows] for c, x in columns.items()}

    def search(batch: pa.RecordBatch) -> dict:
        best: dict[bytes, list[tuple]] = {}
        nothing = np.zeros(0, np.int64)
        for row in range(len(batch)):
            data = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
            long = {c: np.frombuffer(x, np.int64) for c, x in data.items() if "points" not in c}
            asked = {to: long[f"q_{to}"] for to in names.values()}
            asked["points"] = np.frombuffer(data["q_points"], np.int32).reshape(len(asked["ids"]), -1)
            points = np.frombuffer(data["points"], np.int32).reshape(len(long["ids"]), -1)
            found = best.setdefault(data["q_query"], [(nothing, nothing)] * len(asked["ids"]))
            BoxTree(long["ids"], long["labels"], points).search(asked, same, k, found)
        number = [np.repeat(np.frombuffer(q, np.int64), [len(ids) for _, ids in found]) for q, found in best.items()]
        pairs = [pair for found in best.values() for pair in found]
        scores, ids = (np.concatenate([nothing, *(p[c] for p in pairs)]) for c in (0, 1))
        return {"query": np.concatenate([nothing, *number]), "score": scores, "found": ids}

    schema = ", ".join(f"q_{to} binary" for to in [*names.values(), "points"])
    blocks = map_texts(queries.repartition(max(1, -(-queries.count() // BLOCK_QUERIES))), block, schema)
    parts = 1 + trees.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]
    # Every block goes to every part. The number is given, so that heavy rows aren't put together.
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(parts, "part")
    pairs = trees.repartition(parts, "part").join(blocks, "part").drop("part")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    found = map_texts(pairs, search, "query long, score long, found long")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and each of its positives, the hardest vectors of other labels.

    Both tables have ``vec_id``, ``label`` and ``embedding``. Components become
    ``floor(256 * x)``, and a score is the integer inner product with the anchor. Higher scores
    come first, equal ones by smaller id. The positives are the first vectors of the anchor's
    label, itself left out. The negatives are the first ones of other labels that score ``low``
    to ``high`` % of the positive; a negative positive score leaves no such window.

    Rows with a null id, label or vector, or with a component that is null, not finite or beyond
    2**18, take no part. Shorter vectors are filled up with zeros. Repeated rows count each, but
    an anchor never meets rows of its own id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    longest = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    width = max(1, *(df.filter("embedding is not null").agg(longest).first()[0] for df in (vectors, anchors)))
    trees = _trees(checkpointed(_points(vectors, width)))
    asked = checkpointed(_points(anchors, width).withColumn("anchor", F.monotonically_increasing_id()))
    window = F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")
    whole = asked.select(F.col("anchor").alias("query"), "vec_id", "label", "point", *window)
    best = _nearest(trees, whole, True, positives)
    best = checkpointed(best.select(F.col("query").alias("anchor"), "score", F.col("found").alias("positive_id")))

    scores = best.select("anchor", F.col("score").alias("positive_score")).distinct()
    scores = checkpointed(scores.withColumn("query", F.monotonically_increasing_id()))
    bounds = (
        F.expr(f"div({low} * positive_score + 99, 100)").alias("low"),
        F.expr(f"div({high} * positive_score, 100)").alias("high"),
    )
    windows = scores.filter("positive_score >= 0").join(asked, "anchor").select("query", "vec_id", "label", "point", *bounds)
    found = _nearest(trees, checkpointed(windows), False, negatives)
    return (
        found.withColumnsRenamed({"score": "negative_score", "found": "negative_id"})
        .join(scores, "query")
        .join(best.withColumnRenamed("score", "positive_score"), ["anchor", "positive_score"])
        .join(asked.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .withColumn("rank", F.col("rank").cast("int"))
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
