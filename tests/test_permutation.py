"""Permutation importance on postings made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirescope.functions import skill_feature
from hirescope.ml.models import RANDOM_FOREST, ModelParams, fit_model, score, training_set
from hirescope.ml.permutation import COLUMNS, in_random_blocks, permutation_importances, shuffled_rows


@pytest.fixture(scope="module")
def postings(spark):
    rows = []
    for i in range(600):
        title, size = ["Data Analyst", "Data Engineer", None][i % 3], ["Small", "Large"][i // 3 % 2]
        skills = [s for s, every in [("sql", 4), ("machine learning", 5), ("go", 7)] if i % every == 0]
        pay = 50_000.0 + 30_000 * (i % 3) + 20_000 * ("sql" in skills)
        rows.append((i, pay, title, "Remote", size, i % 11 or None, len(skills), skills or None))
    return spark.createDataFrame(
        rows,
        "seq long, salary_avg double, standardized_title string, standardized_location string, "
        "company_size string, experience_years int, skills_count int, skills array<string>",
    )


def test_each_value_is_dealt_as_often_as_before(postings):
    blocked = in_random_blocks(postings, block_rows=100).cache()
    old = {r.seq: r for r in blocked.collect()}
    assert len({r.block for r in old.values()}) == 6
    flags = F.array_distinct(F.transform(F.coalesce("skills", F.array()), skill_feature)).alias("flags")
    had = {r.seq: set(r.flags) for r in blocked.select("seq", flags).collect()}
    changed = shuffled_rows(blocked).select("*", flags).collect()
    assert len(changed) == len({(r.feature, r.seq) for r in changed})
    for feature in (*COLUMNS, "skill_sql", "skill_machine_learning", "skill_go"):
        new = {r.seq: r for r in changed if r.feature == feature}
        for seq, row in new.items():
            # Nothing else changes.
            assert all(row[c] == old[seq][c] for c in COLUMNS if c != feature)
            assert set(row.flags) ^ had[seq] == ({feature} if feature.startswith("skill_") else set())
        if feature in COLUMNS:
            assert Counter(r[feature] for r in (old | new).values()) == Counter(r[feature] for r in old.values())
        else:
            assert sum(feature in r.flags for r in new.values()) * 2 == len(new) > 0
    blocked.unpersist()


def test_only_features_that_matter_count(spark, postings):
    ts = training_set(postings)
    model = fit_model(ts, RANDOM_FOREST, ModelParams(forest_trees=5, forest_depth=4))
    found = permutation_importances({RANDOM_FOREST: model}, ts.test, [*ts.preparation.skill_features, "skill_unseen"])
    found = {r.feature: r for r in found.collect()}
    error = score(model, ts.test, RANDOM_FOREST).select(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("salary_avg"), 2))))
    assert {round(r.rmse, 6) for r in found.values()} == {round(error.first()[0], 6)}
    assert set(found) == {*COLUMNS, "skill_sql", "skill_machine_learning", "skill_go", "skill_unseen"}
    assert found["standardized_title"].importance > 10_000 and found["skill_sql"].importance > 1_000
    assert found["standardized_location"].importance == found["skill_unseen"].importance == 0
    assert abs(found["company_size"].importance) < 1_000
