"""The salary forest on its own."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors

from hirescope.ml.forest import MAX_CUTS, SUM_ROWS, _draw_table, _draws, _sum_cells, grow_forest, new_trees

PLACES = 1_000_000


def _rows(spark, width):
    """Pay depends on one place and on more than three years; other places are one row each."""
    rows = []
    for seq, (years, city) in enumerate(product(range(8), [True, False] * 50)):
        place = 7 if city else 8 + seq % (width - 8)
        features = Vectors.sparse(width, {0: float(years), place: 1.0})
        rows.append((seq, float(years), 100.0 * city + 10.0 * (years > 3), features))
    return spark.createDataFrame(rows, ["seq", "years", "pay", "features"]).repartition(3, "seq").sortWithinPartitions("seq")


def test_forest_learns_among_a_million_places(spark):
    rows = _rows(spark, PLACES)
    forest = grow_forest(rows, "pay", ["years"], PLACES, n_trees=4, depth=2, min_leaf=5, seed=42)
    found = forest.transform(rows).select("pay", "prediction").collect()
    assert len(found) == 800 and all(abs(r.pay - r.prediction) < 1e-6 for r in found)
    importances = forest.featureImportances.toArray()
    assert set(importances.nonzero()[0]) == {0, 7} and importances[7] > importances[0]
    assert abs(importances.sum() - 1) < 1e-9


def test_forest_reads_dense_vectors_alike(spark):
    rows = _rows(spark, 12).rdd.map(lambda r: (*r[:3], Vectors.dense(r.features.toArray()))).toDF(["seq", "years", "pay", "features"])
    forest = grow_forest(rows, "pay", ["years"], 12, n_trees=4, depth=2, min_leaf=5, seed=42)
    assert all(abs(r.pay - r.prediction) < 1e-6 for r in forest.transform(rows).collect())
    again = grow_forest(rows, "pay", ["years"], 12, n_trees=4, depth=2, min_leaf=5, seed=42)
    assert again.getOrDefault(again.trees) == forest.getOrDefault(forest.trees)


def test_forest_sums_a_large_task_in_blocks():
    """Common places are summed block by block, rare ones at once; together they are the sums of all rows."""
    size, width = 2 * SUM_ROWS + 100, 3_000
    rng = np.random.default_rng(5)
    row, years = np.arange(size), rng.integers(0, 9, size)
    place = np.where(row % 3 == 0, 2 + row % 2, 4 + row % (width - 4))
    vectors = pa.StructArray.from_arrays(
        [
            pa.array(np.zeros(size, np.int8)),
            pa.array(np.full(size, width, np.int32)),
            pa.array([[0, p] for p in place.tolist()], pa.list_(pa.int32())),
            pa.array([[y, 1.0] for y in years.tolist()], pa.list_(pa.float64())),
        ],
        ["type", "size", "indices", "values"],
    )
    label = rng.integers(-50, 50, size).astype(float)
    batch = pa.RecordBatch.from_pydict({"seq": row, "label": label, "features": vectors})
    cuts = [[k + 0.5 for k in range(8)]]
    sums = next(_sum_cells([batch], cuts, new_trees(1), np.zeros(1, int), 1, 3, 42, 1 + MAX_CUTS + width, task=0))
    found = {}
    for cells, totals in zip(sums.column("cells").to_pylist(), sums.column("total").to_pylist()):
        found |= dict(zip(np.frombuffer(cells, np.int64).tolist(), np.frombuffer(totals).tolist()))
    weighted = _draws(row, 0, 42, _draw_table()) * label
    assert found[0] == weighted.sum()
    assert [found[1 + y] for y in range(9)] == np.bincount(years, weighted).tolist()
    by_place = np.bincount(place, weighted, width)
    assert all(found.get(1 + MAX_CUTS + p, 0.0) == by_place[p] for p in range(2, width))
