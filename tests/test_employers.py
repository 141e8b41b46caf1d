"""Employer profiles on postings made up for the test."""

from __future__ import annotations

from hirescope import catalog
from hirescope.operators.employers import employer_profiles


def test_spellings_ties_and_missing_values(spark):
    rows = [
        (" ACME  Inc.", "Data Engineer", "Remote", 10.0, ["sql", "sql", "go"]),
        ("Acme Inc.", "Data Analyst", "Other", 30.0, ["go", "c", "d", "e", "f"]),
        ("acme inc.", "Data Analyst", "Remote", None, None),
        ("Acme Inc", "Other", "Other", None, []),
        (" \t", "B", "Remote", 5.0, ["x"]),
        ("", "A", "Other", 7.0, None),
    ]
    columns = "company string, standardized_title string, standardized_location string, salary_avg double, skills array<string>"
    found = {r.employer: tuple(r)[1:] for r in employer_profiles(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        "acme inc.": (3, "Data Analyst", 2 / 3, 2, 20.0, ["go", "c", "d", "e", "f"]),
        "acme inc": (1, "Other", 0.0, 0, None, []),
        "": (2, "A", 0.5, 2, 6.0, ["x"]),
    }


def test_every_posting_counts_once(spark, small_dir):
    profiles = catalog.employer_profiles(spark, small_dir).collect()
    assert len({r.employer for r in profiles}) == len(profiles)
    assert sum(r.n_postings for r in profiles) == catalog.processed_postings(spark, small_dir).count()
