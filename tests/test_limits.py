"""Inputs far beyond the usual: long values, many skills, odd bodies, huge salaries."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hirescope.functions.skills import CONTEXT_TOKEN, decode_skills
from hirescope.ml.models import RANDOM_FOREST, ModelParams, fit_model, score, training_set
from hirescope.operators import skills
from hirescope.plans import ingest
from hirescope.session import new_work_dir
from hirescope.sources.api import decoded_items


def test_long_skill_list_is_decoded(spark):
    text = "[" + ", ".join(["'sql'"] * 100_000) + "]"
    assert spark.createDataFrame([(text,)], "t string").select(F.size(decode_skills(F.col("t")))).first()[0] == 100_000


def test_long_joined_token_is_one_token(spark):
    text = "/".join(["part"] * 100_000)
    found = F.regexp_extract_all("t", F.lit(CONTEXT_TOKEN), 0)
    assert spark.createDataFrame([(text,)], "t string").select(F.size(found)).first()[0] == 1


def test_only_a_single_json_object_is_a_response(spark):
    item = {"MatchedObjectDescriptor": {"PositionID": "1", "PositionTitle": "Clerk"}}
    body = json.dumps({"SearchResult": {"SearchResultItems": [item]}})
    bodies = [body, body + " trailing", body + "}", body + body, f"{body},{body}", "", None, body + "]", body + "] x", body + ",", body + ',"end":1}']
    rows = [(k, 200, b) for k, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "page_id long, status int, body string")
    assert [r.page_id for r in decoded_items(responses).collect()] == [0]


def test_wide_flags_cover_every_skill(spark):
    postings = spark.createDataFrame([(1, ["a", "b c", "d"]), (2, ["e", "a"])], "seq long, skills array<string>")
    path = new_work_dir(spark, "wide-test")
    skills.write_wide_skill_flags(postings, path, max_columns=2)
    first, second = (spark.read.parquet(p).orderBy("seq").collect() for p in (path, f"{path}_2"))
    assert [(r.skill_a, r.skill_b_c) for r in first] == [(1, 1), (1, 0)]
    assert [(r.seq, r.skill_d, r.skill_e) for r in second] == [(1, 1, 0), (2, 0, 1)]


def test_premium_is_exact_beside_a_huge_salary(spark):
    rows = [(1, ["x"], 1e20), (2, ["y"], 50_000.0), (3, [], 60_000.0)]
    postings = spark.createDataFrame(rows, "seq long, skills array<string>, salary_avg double")
    found = {r.skill: r for r in skills.skill_salary_premium(postings).collect()}
    assert found["x"].mean_without == 55_000.0
    assert found["y"].mean_with == 50_000.0


def test_premium_survives_salaries_beyond_decimals(spark):
    rows = [(1, ["x"], 1e40), (2, ["y"], 50_000.0), (3, [], 60_000.0), (4, ["z", "y"], 2e40)]
    postings = spark.createDataFrame(rows, "seq long, skills array<string>, salary_avg double")
    found = {r.skill: r for r in skills.skill_salary_premium(postings).collect()}
    means = {skill: (r.mean_with, r.mean_without) for skill, r in found.items()}
    assert means["x"] == pytest.approx((1e40, 2e40 / 3))
    assert means["y"] == pytest.approx((1e40, 5e39))
    assert means["z"] == pytest.approx((2e40, 1e40 / 3))


def test_postings_are_numbered_whatever_their_page_and_position(spark):
    places = [("api", 2**62, 0), ("board", -5, 70_000), ("board", -5, 3), ("api", 1, 2**31 - 1), ("board", 2**50, 0)]
    rows = spark.createDataFrame([(*p, "t") for p in places], "source string, page_id long, position int, job_title string")
    found = ingest.number_postings(rows.repartition(3)).orderBy("seq").collect()
    expected = sorted(places, key=lambda p: (p[0] == "api", *p[1:]))
    assert [(r.source, r.page_id, r.position) for r in found] == expected
    assert len({r.seq for r in found}) == len(places)


def test_skill_pairs_by_hand(spark):
    rows = [(1, ["a", "b", "a"]), (2, ["b", "a"]), (3, ["a"]), (4, [])]
    postings = spark.createDataFrame(rows, "seq long, skills array<string>")
    assert [tuple(r) for r in skills.skill_pairs(postings, 2).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / 6)]


def test_forest_refit_ignores_row_order(spark):
    rows = [
        (k, f"Title {k % 5}", "Remote", "Small", k % 9, k % 4, ["sql"] * (k % 4 > 0), 40_000.0 + 997 * (k * 7919 % 61))
        for k in range(300)
    ]
    names = (
        "seq long, standardized_title string, standardized_location string, company_size string, "
        "experience_years int, skills_count int, skills array<string>, salary_avg double"
    )
    params = ModelParams(forest_trees=5, forest_depth=4)

    def predictions(order, parts):
        ts = training_set(spark.createDataFrame(order, names).repartition(parts))
        scored = score(fit_model(ts, RANDOM_FOREST, params), ts.test, RANDOM_FOREST)
        return {r.seq: r.prediction for r in scored.collect()}

    assert predictions(rows, 3) == predictions(rows[::-1], 5)
