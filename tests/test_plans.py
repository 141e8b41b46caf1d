"""Physical plans: the per-posting rules stay in the JVM and no window spans all postings."""

from __future__ import annotations

import pytest

from hirescope import catalog

JVM_ONLY = [
    "preprocess_postings",
    "cleaning_funnel",
    "skill_share",
    "top_skills",
    "top_skills_per_field",
    "field_skill_share",
    "salary_box_by_title",
    "salary_outliers",
    "salary_trend_band",
    "skill_salary_premium",
    "extract_skills",
    "flatten_api_postings",
    "salary_sample",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
LIMIT_NODES = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_windows(plan: str) -> list[str]:
    """Moves of whole inputs to one partition that are not bounded first.

    A single-partition exchange is fine above a partial aggregate (one row per
    task) or a limit; above anything else it sends all rows to one task, which
    is what an unpartitioned window over postings does.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        child = lines[i + 1] if i + 1 < len(lines) else ""
        if not any(n in child for n in ("HashAggregate", "SortAggregate", "ObjectHashAggregate", *LIMIT_NODES)):
            bad.append(child.strip())
    return bad


@pytest.mark.parametrize("name", JVM_ONLY)
def test_plan_has_no_python_and_no_global_window(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert _unbounded_windows(plan) == []


def test_board_pages_reach_python_with_three_columns_only(spark, small_dir):
    plan = _plan(catalog.extract_board_cards(spark, small_dir))
    assert "MapInArrow" in plan
    assert "fetched_at" not in plan


def test_window_check_catches_a_global_window(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = catalog.read_postings(spark, small_dir)
    ranked = rows.withColumn("r", F.row_number().over(Window.orderBy("seq")))
    assert _unbounded_windows(_plan(ranked))


def test_dedupe_combines_each_repost_key_before_its_shuffle(spark):
    from hirescope import schema
    from hirescope.operators.cleaning import dedupe_postings

    # One repost key holds a third of the rows.
    rows = [(i, "b", "Hot", "Firm", None, None, "same text") for i in range(300)]
    rows += [(1000 + i, "b", f"T{i}", "Firm", None, None, f"text {i}") for i in range(600)]
    full = [r + (None,) * (len(schema.RAW_COLUMNS) - len(r)) for r in rows]
    df = spark.createDataFrame(full, schema.RAW_POSTINGS).repartition(8)
    deduped = dedupe_postings(df)
    lines = _plan(deduped).splitlines()
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(job_title" in ln]
    assert exchanges and all("Aggregate" in lines[i + 1] for i in exchanges)
    kept = {r.job_title: r.seq for r in deduped.filter("job_title = 'Hot'").collect()}
    assert kept == {"Hot": 0} and deduped.count() == 601
