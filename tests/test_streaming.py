"""Streaming jobs: late first copies, restarts from the checkpoint, exactly-once results."""

from __future__ import annotations

from hirescope import schema
from hirescope.operators.skills import skill_counts
from hirescope.plans.preprocess import preprocess_postings
from hirescope.session import new_work_dir
from hirescope.sources.postings_io import read_postings
from hirescope.streaming import skill_counts as skill_count_stream
from hirescope.streaming.skill_counts import current_skill_counts, run_skill_count_stream


def _raw(spark, rows):
    full = [tuple(r) + (None,) * (len(schema.RAW_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema.RAW_POSTINGS)


def test_skill_counts_follow_the_earliest_copy_across_restarts(spark):
    # Made-up postings: seq 7 and seq 2 are copies of one posting with different skill lists.
    batches = [
        [(7, "b", "Dev", "Acme", None, None, "same", "python, sql"), (8, "b", "Ops", "Acme", None, None, "x", "['go']")],
        [(2, "b", "Dev", "Acme", None, None, "same", "['java']"), (9, "b", "Ops", None, None, None, "y", "rust")],
        [(12, "b", "Dev", "Acme", None, None, "same", "scala"), (3, "b", "QA", "Beta", None, None, None, "N/A")],
    ]
    work = new_work_dir(spark, "skill-stream-test")
    everything = []
    for i, rows in enumerate(batches):
        _raw(spark, rows).coalesce(1).write.parquet(f"{work}/landing/batch-{i}")
        run_skill_count_stream(spark, f"{work}/landing/*", f"{work}/deltas", f"{work}/checkpoint")
        everything += rows
    # A restart with nothing new must not change the counts.
    run_skill_count_stream(spark, f"{work}/landing/*", f"{work}/deltas", f"{work}/checkpoint")
    streamed = {r.skill: r.n for r in current_skill_counts(spark, f"{work}/deltas").collect()}
    assert streamed == {"java": 1, "go": 1}
    _raw(spark, everything).write.parquet(f"{work}/whole")
    batch = {r.skill: r.n for r in skill_counts(preprocess_postings(read_postings(spark, f"{work}/whole"))).collect()}
    assert streamed == batch


def test_repost_keys_share_a_group_of_state(spark, monkeypatch):
    monkeypatch.setattr(skill_count_stream, "STATE_GROUPS", 1)
    test_skill_counts_follow_the_earliest_copy_across_restarts(spark)
