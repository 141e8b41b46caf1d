"""The joint job against its two halves, on stored pages."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirescope import catalog, rules
from hirescope.functions import salary_bounds
from hirescope.plans.collect_and_clean import OUTPUT_COLUMNS, collect_and_clean
from hirescope.session import load_table, new_work_dir


def test_collected_postings_are_cleaned_in_one_job(spark, small_dir):
    pages, responses = (load_table(spark, small_dir, t) for t in ("board_pages", "api_responses"))
    # Copies of the pages under higher ids bring only reposts. The last page is made up and holds no cards.
    copies = pages.withColumn("page_id", F.col("page_id") + 1_000_000)
    blocked = pages.limit(1).withColumns({"page_id": F.lit(5_000_000).cast("long"), "html": F.lit("<p>Are you human?</p>")})
    pages = pages.unionByName(copies).unionByName(blocked).repartition(5)
    out = collect_and_clean(spark, pages, responses, catalog.dictionary_terms(spark, small_dir), new_work_dir(spark, "whole-test"))
    found = spark.read.parquet(out.processed)
    assert found.columns == OUTPUT_COLUMNS

    collected = catalog.union_sources(spark, small_dir).collect()
    text = lambda v: None if v in rules.NULL_TOKENS else v
    first: dict[tuple, tuple] = {}
    for r in sorted(collected, key=lambda r: (r.source == "api", r.page_id, r.position)):
        first.setdefault((text(r.job_title), text(r.company), text(r.description)), (r.source, r.page_id, r.position, r.skills))
    kept = [v for k, v in first.items() if k[0] is not None and k[1] is not None]
    rows = found.collect()
    assert sorted((r.source, r.page_id, r.position, r.skills) for r in rows) == sorted(kept)
    assert all(r.skills_count == len(r.skills) and r.standardized_title and r.company_size for r in rows)

    salaried = found.filter(salary_bounds(F.col("salary"))[1].isNotNull()).count()
    board_rows = sum(r.source == "board" for r in collected)
    funnel = (len(collected) + board_rows, len(first), len(kept), salaried)
    assert tuple(spark.read.parquet(out.funnel).first()) == funnel and salaried > 0
    aside = {(r.source, r.page_id) for r in spark.read.parquet(out.set_aside).collect()}
    assert ("board", 5_000_000) in aside and not aside & {(r.source, r.page_id) for r in collected}


def test_collect_job_leaves_its_files(spark, small_dir):
    from hirescope.plans.ingest import run_ingest

    pages, responses = (load_table(spark, small_dir, t) for t in ("board_pages", "api_responses"))
    out = run_ingest(spark, pages, responses, catalog.dictionary_terms(spark, small_dir), new_work_dir(spark, "ingest-test"))
    rows = catalog.union_sources(spark, small_dir).count()
    assert spark.read.json(out.json).count() == rows
    assert any(f.startswith("part-") for f in os.listdir(out.csv))
