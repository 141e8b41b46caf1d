"""Merging batches into the stored clean rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope import schema
from hirescope.operators.cleaning import clean_postings
from hirescope.streaming.incremental_clean import IncrementalCleaner, merge_clean
from hirescope.session import new_work_dir


def _raw(spark, rows):
    full = [tuple(r) + (None,) * (len(schema.RAW_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema.RAW_POSTINGS)


def test_late_smaller_seq_replaces_stored_row(spark):
    stored = clean_postings(_raw(spark, [(10, "b", "T", "C", "Austin", None, None), (11, "b", "U", "C", "Boston", None, "d")]))
    batch = clean_postings(_raw(spark, [(3, "b", "T", "C", "Denver", None, None), (12, "b", "U", "C", "Reno", None, "d")]))
    merged = {r.seq: r.location for r in merge_clean(stored, batch).collect()}
    assert merged == {3: "Denver", 11: "Boston"}


def test_batches_in_any_order_give_the_batch_result(spark):
    rows = [(i, "b", f"T{i % 3}", "C", f"Town {i % 4}", "$1", None if i % 2 else "x") for i in range(40)]
    whole = sorted(r.seq for r in clean_postings(_raw(spark, rows)).collect())
    cleaner = IncrementalCleaner(spark, new_work_dir(spark, "incremental-test"))
    for part in [rows[30:], rows[:10], rows[10:30], rows[:10]]:
        cleaner.apply_batch(_raw(spark, part))
    assert sorted(r.seq for r in cleaner.processed().collect()) == whole


def test_stored_rows_keep_what_was_derived_on_arrival(spark):
    cleaner = IncrementalCleaner(spark, new_work_dir(spark, "incremental-test"))
    cleaner.apply_batch(_raw(spark, [(1, "b", "Data Analyst", "C", "Reno", "$90,000 a year", "5 years of experience")]))
    # Marked in the store, so that a merge that derives the column again would show.
    marked = cleaner.store.read("clean").withColumn("experience_years", F.lit(99))
    cleaner.store.commit({"clean": marked})
    cleaner.apply_batch(_raw(spark, [(i, "b", f"T{i}", "C", "Reno", None, "2 years of experience") for i in range(2, 6)]))
    found = {r.seq: (r.experience_years, r.standardized_location) for r in cleaner.processed().collect()}
    assert found == {1: (99, "Reno")} | {i: (2, "Reno") for i in range(2, 6)}
