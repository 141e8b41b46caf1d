"""Reports and estimates of the saved salary models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope import catalog
from hirescope.ml import models


@pytest.fixture(scope="module")
def tables(small_dir):
    # A spelling of the folder that no other test uses, so that no models are saved for it yet.
    return f"{small_dir}/."


def test_every_posting_without_salary_gets_an_estimate(spark, tables):
    found = catalog.estimate_missing_salaries(spark, tables).collect()
    unpaid = catalog.processed_postings(spark, tables).filter("salary_avg is null").select("seq").collect()
    assert sorted(r.seq for r in found) == sorted(r.seq for r in unpaid)
    train = catalog.fitted_salary_models(spark, tables).training.train
    low, high = train.agg(F.min("salary_avg"), F.max("salary_avg")).first()
    assert all(low <= r.estimated_salary <= high for r in found)


def test_models_and_what_uses_them_clean_postings_once(spark, small_dir, monkeypatch):
    cleaned = []
    clean = catalog.processed_postings
    monkeypatch.setattr(catalog, "processed_postings", lambda *a: cleaned.append(a) or clean(*a))
    # A spelling of the folder of its own, without models yet.
    tables = f"{small_dir}/./."
    catalog.estimate_missing_salaries(spark, tables)
    catalog.salary_model_report(spark, tables)
    assert len(cleaned) == 1


def test_last_job_is_the_newest_of_the_same_tables(spark, tmp_path):
    log = str(tmp_path / "log")
    assert models.last_job(spark, log, "a") is None
    for source, folder in [("a", "first"), ("a", "second"), ("b", "other")]:
        models.record_job(spark, log, source, folder)
    assert models.last_job(spark, log, "a") == "second"
    assert models.last_job(spark, log, "c") is None
