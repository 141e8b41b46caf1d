"""The boosted salary trees on their own."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from hirescope.ml.boosting import grow_boosting


def _rows(spark, width):
    """Pay depends on years, a place and, in one place only, on a skill."""
    rows = []
    for seq in range(600):
        years, place, skill = seq % 11, 1 + seq % 7 % 4, seq % 3 == 0
        pay = 10.0 * years + 35.0 * place + 60.0 * (skill and place == 2) + seq % 13 / 7
        flags = {place: 1.0} | ({width - 1: 1.0} if skill else {})
        rows.append((seq, float(years), pay, Vectors.sparse(width, {0: float(years)} | flags)))
    return spark.createDataFrame(rows, ["seq", "years", "pay", "features"]).repartition(3, "seq").sortWithinPartitions("seq")


def test_boosting_grows_the_trees_of_its_definition(spark):
    rows = _rows(spark, 9)
    found = grow_boosting(rows, "pay", ["years"], 9, n_trees=23, depth=3, min_leaf=20, rate=0.1)
    plain = GBTRegressor(labelCol="pay", maxIter=23, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, seed=42).fit(rows)
    expected = {r.seq: r.prediction for r in plain.transform(rows).collect()}
    assert {r.seq: r.prediction for r in found.transform(rows).collect()} == pytest.approx(expected)
    assert found.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray())


def test_boosting_learns_among_many_places(spark):
    rows = _rows(spark, 20_000)
    found = grow_boosting(rows, "pay", ["years"], 20_000, n_trees=12, depth=3, min_leaf=20, rate=0.1)
    assert set(found.featureImportances.toArray().nonzero()[0]) <= {0, 1, 2, 3, 4, 19_999}
    again = grow_boosting(rows, "pay", ["years"], 20_000, n_trees=12, depth=3, min_leaf=20, rate=0.1)
    assert again.getOrDefault(again.trees) == found.getOrDefault(found.trees)
