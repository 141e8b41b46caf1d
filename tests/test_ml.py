"""Feature preparation and salary model properties."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from hirescope import catalog
from hirescope.ml.features import (
    Preparation,
    assembled_long,
    fit_preparation,
    impute_medians,
    one_hot_long,
    preparation_stages,
    split_train_test,
    standardize_numeric,
)
from hirescope.ml.models import (
    feature_importances,
    load_models,
    regression_metrics,
    save_models,
    score,
)
from hirescope.operators.cleaning import assign_company_size
from hirescope.plans.train import held_out_metrics, train_salary_models
from hirescope.session import new_work_dir


def test_split_is_stable_complete_and_about_a_fifth(spark):
    rows = spark.range(0, 50_000).withColumnRenamed("id", "seq")
    split = split_train_test(rows)
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    again = split_train_test(rows.repartition(13))
    assert split.exceptAll(again).count() == 0 and split.count() == 50_000
    by_size = assign_company_size(split).groupBy("company_size").agg(F.avg(F.col("is_test").cast("double")).alias("t"))
    assert all(abs(r.t - 0.2) < 0.02 for r in by_size.collect())


def _frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "seq long, salary_avg double, standardized_title string, standardized_location string, company_size string, "
        "experience_years int, skills_count int, skills array<string>",
    )


def test_median_mean_and_deviation_examples(spark):
    train = _frame(
        spark,
        [(i, 1.0, "A", "X", "Small", v, v, []) for i, v in enumerate([1, 2, 4, 10])] + [(9, 1.0, None, "X", "Small", None, None, [])],
    )
    prep = fit_preparation(train, [])
    assert prep.medians == {"experience_years": 3.0, "skills_count": 3.0}
    assert prep.means["experience_years"] == 4.0
    assert math.isclose(prep.deviations["experience_years"], math.sqrt(10))
    assert prep.categories["standardized_title"] == ["A", "missing"]
    imputed = {r.seq: r.experience_years for r in impute_medians(train, prep).collect()}
    assert imputed[9] == 3.0
    z = {r.seq: r.experience_years_z for r in standardize_numeric(train, prep).collect()}
    assert math.isclose(z[3], 6 / math.sqrt(10))


def test_unseen_category_has_no_indicator_and_vectors_match_long_form(spark):
    train = _frame(spark, [(1, 10.0, "A", "X", "Small", 1, 1, ["sql"]), (2, 20.0, "B", "Y", "Large", 2, 2, ["go", "sql"])])
    test = _frame(spark, [(3, 15.0, "C", "X", None, None, 0, ["go"])])
    prep = fit_preparation(train, ["skill_go", "skill_sql"])
    long = {(r.seq, r.column): r.feature for r in one_hot_long(test, prep).collect()}
    assert long == {(3, "standardized_title"): None, (3, "standardized_location"): "standardized_location_X", (3, "company_size"): None}
    model = Pipeline(stages=preparation_stages(prep)).fit(train)
    both = train.unionByName(test)
    vectors = {r.seq: r.features for r in model.transform(both).select("seq", "features").collect()}
    entries = {}
    for r in assembled_long(both, prep).collect():
        entries.setdefault(r.seq, {})[r.position] = r.value
    for seq, vec in vectors.items():
        dense = vec.toArray()
        assert {i: v for i, v in enumerate(dense) if v != 0} == pytest.approx(entries.get(seq, {}))
    assert len(prep.feature_names()) == len(next(iter(vectors.values())))


def test_metrics_definition(spark):
    scored = spark.createDataFrame(
        [("m", 1, 10.0, 12.0), ("m", 2, 20.0, 18.0), ("m", 3, 30.0, 30.0), ("flat", 1, 5.0, 6.0), ("flat", 2, 5.0, 4.0)],
        "model string, seq long, salary_avg double, prediction double",
    )
    got = {r.model: r for r in regression_metrics(scored).collect()}
    assert got["m"].n == 3 and math.isclose(got["m"].mae, 4 / 3) and math.isclose(got["m"].rmse, math.sqrt(8 / 3))
    assert math.isclose(got["m"].r2, 1 - 8 / 200)
    assert got["flat"].r2 is None


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return train_salary_models(catalog.processed_postings(spark, medium_dir))


def test_models_beat_the_mean_on_held_out_rows(spark, fitted):
    ts = fitted.training
    mean = ts.train.agg(F.avg("salary_avg")).first()[0]
    base = ts.test.agg(F.sqrt(F.avg((F.col("salary_avg") - F.lit(mean)) ** 2))).first()[0]
    metrics = {r.model: r for r in held_out_metrics(fitted).collect()}
    for r in metrics.values():
        assert r.rmse < base and r.r2 > 0
        assert r.n_train + r.n_test == ts.rows.count()
    lo, hi = ts.train.agg(F.min("salary_avg"), F.max("salary_avg")).first()
    preds = score(fitted.models["random_forest"], ts.test, "random_forest").collect()
    assert all(math.isfinite(p.prediction) and lo <= p.prediction <= hi for p in preds)


def test_importances_sum_to_one_and_reloaded_models_agree(spark, fitted):
    imp = feature_importances(spark, fitted.models, fitted.training.preparation)
    for r in imp.groupBy("model").agg(F.sum("importance").alias("s"), F.min("importance").alias("m")).collect():
        assert abs(r.s - 1) < 1e-9 and r.m >= 0
    folder = new_work_dir(spark, "model-test")
    save_models({"random_forest": fitted.models["random_forest"]}, folder)
    loaded = load_models(spark, folder)
    assert set(loaded) == {"random_forest"}
    rows = fitted.training.rows
    a = {r.seq: r.prediction for r in score(fitted.models["random_forest"], rows, "rf").collect()}
    b = {r.seq: r.prediction for r in score(loaded["random_forest"], rows, "rf").collect()}
    assert a == b


def test_unseen_categories_score(spark, fitted):
    rows = fitted.training.rows.limit(3).withColumn("standardized_location", F.lit("Nowhere Land")).withColumn(
        "standardized_title", F.lit(None).cast("string")
    )
    for name, model in fitted.models.items():
        assert all(math.isfinite(r.prediction) for r in score(model, rows, name).collect())


def test_preparation_round_trip_fields():
    prep = Preparation({"a": ["x"]}, {"n": 1.0}, {"n": 0.0}, {"n": 0.0}, ["skill_y"], numeric=("n",), categorical=("a",))
    assert prep.feature_names() == ["n_z", "a_x", "skill_y"]


def test_predicted_vs_actual_ranges_over_all_salaried_rows(spark, fitted, small_dir, monkeypatch):
    monkeypatch.setattr(catalog, "fitted_salary_models", lambda *_: fitted)
    salaries = [r.salary_avg for r in fitted.training.rows.select("salary_avg").collect()]
    found = catalog.predicted_vs_actual(spark, small_dir).collect()
    assert len(found) == len(fitted.models) * len(salaries)
    assert {(r.actual_min, r.actual_max) for r in found} == {(min(salaries), max(salaries))}


@pytest.mark.parametrize("name", ["one_hot", "impute_medians", "standardize_numeric", "assemble_features"])
def test_preparation_queries_read_stored_rows(spark, small_dir, name):
    plan = getattr(catalog, name)(spark, small_dir)._jdf.queryExecution().toString()
    assert "processed-" in plan and "raw_postings" not in plan


def test_boosting_leaves_out_features_too_rare_to_split(spark, fitted):
    sizes = {name: model.stages[-1].numFeatures for name, model in fitted.models.items()}
    names = fitted.training.preparation.feature_names()
    assert sizes["gradient_boosting"] < sizes["random_forest"] == len(names)
    listed = feature_importances(spark, fitted.models, fitted.training.preparation)
    assert {r["count"] for r in listed.groupBy("model").count().collect()} == {len(names)}
