"""Operator properties and structural cases on small frames built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirescope import catalog, schema
from hirescope.operators import cleaning, salary_stats, skills, summaries
from hirescope.plans.ingest import upsert_run, upsert_view, upsert_state
from hirescope.session import new_work_dir


def _raw(spark, rows):
    full = [tuple(r) + (None,) * (len(schema.RAW_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema.RAW_POSTINGS)


def test_dedupe_keeps_lowest_seq_with_null_keys_equal(spark):
    rows = [
        (5, "board", "T", "C", "Austin", "$1"),
        (2, "api", "T", "C", "Boston", "$2"),
        (3, "api", "T", None, "X"),
        (1, "api", "T", None, "Y"),
        (4, "api", "t", "C", "Z"),
    ]
    df = _raw(spark, rows)
    kept = {r.seq: r.location for r in cleaning.dedupe_postings(df).collect()}
    assert kept == {2: "Boston", 1: "Y", 4: "Z"}
    again = {r.seq for r in cleaning.dedupe_postings(cleaning.dedupe_postings(df)).collect()}
    assert again == set(kept)


def test_drop_incomplete_runs_after_dedupe_and_keeps_blank(spark):
    rows = [(1, "b", "T", None, "A"), (2, "b", "T", None, "B"), (3, "b", "  ", "C")]
    out = {r.seq for r in cleaning.clean_postings(_raw(spark, rows)).collect()}
    assert out == {3}


def test_funnel_laws_and_values(spark):
    rows = [(1, "b", "T", "C", None, "$10"), (2, "b", "T", "C", None, "$20"), (3, "b", "U", None, None, "$5"), (4, "b", "V", "D", None, "none")]
    f = summaries.cleaning_funnel(_raw(spark, rows)).first()
    assert (f.n_loaded, f.n_deduplicated, f.n_complete, f.n_salaried) == (4, 3, 2, 1)
    empty = summaries.cleaning_funnel(_raw(spark, [])).first()
    assert tuple(empty) == (0, 0, 0, 0)


def test_box_statistics_example(spark):
    rows = [(i, "g", float(v)) for i, v in enumerate([1, 2, 4, 10, 100])] + [(9, "one", 7.0)]
    df = spark.createDataFrame(rows, "seq int, grp string, salary_avg double")
    box = {r.grp: r for r in salary_stats.salary_box(df, "grp").collect()}
    g = box["g"]
    assert (g.n, g.q1, g.median, g.q3, g.whisker_low, g.whisker_high, g.n_outliers) == (5, 2.0, 4.0, 10.0, 1.0, 10.0, 1)
    one = box["one"]
    assert (one.q1, one.median, one.q3, one.whisker_low, one.whisker_high, one.n_outliers) == (7.0,) * 5 + (0,)
    out = salary_stats.salary_outliers(df.withColumnRenamed("grp", "g2"), {"x": "g2"}).collect()
    assert [(r.grp, r.seq) for r in out] == [("g", 4)]


def test_box_statistics_do_not_depend_on_partitioning(spark, small_dir):
    salaried = catalog.salaried_postings(spark, small_dir)
    a = sorted(map(tuple, salary_stats.salary_box(salaried, "standardized_title").collect()))
    b = sorted(map(tuple, salary_stats.salary_box(salaried.repartition(7, "seq"), "standardized_title").collect()))
    assert a == b


def test_approx_box_is_within_rank_error(spark, medium_dir):
    salaried = catalog.salaried_postings(spark, medium_dir)
    exact = {r.standardized_title: r for r in salary_stats.salary_box(salaried, "standardized_title").collect()}
    values = {}
    for r in salaried.select("standardized_title", "salary_avg").collect():
        values.setdefault(r.standardized_title, []).append(r.salary_avg)
    for r in salary_stats.approx_salary_box(salaried, "standardized_title").collect():
        vs = sorted(values[r.standardized_title])
        n = len(vs)
        assert r.n == exact[r.standardized_title].n == n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert q in vs
            lo, hi = vs[max(0, int((p - 0.01) * (n - 1)))], vs[min(n - 1, int(-(-(p + 0.01) * (n - 1) // 1)))]
            assert lo <= q <= hi
        assert r.q1 <= r.median <= r.q3


def test_skill_flags_merge_colliding_features(spark):
    postings = spark.createDataFrame([(1, ["sql server"]), (2, ["sql_server", "go"]), (3, [])], "seq long, skills array<string>")
    flags = {(r.seq, r.feature): (r.skill, r.flag) for r in skills.skill_flags(postings).collect()}
    assert flags[(1, "skill_sql_server")] == ("sql server", 1)
    assert flags[(2, "skill_sql_server")] == ("sql server", 1)
    assert flags[(3, "skill_go")] == ("go", 0)
    assert len(flags) == 6
    wide = next(skills.wide_skill_flags(postings)).orderBy("seq").collect()
    assert [(r["skill_go"], r["skill_sql_server"]) for r in wide] == [(0, 1), (1, 1), (0, 0)]


def test_company_size_is_balanced_and_stable(spark, medium_dir):
    a = catalog.assign_company_size(spark, medium_dir)
    counts = {r.company_size: r["count"] for r in a.groupBy("company_size").count().collect()}
    total = sum(counts.values())
    assert set(counts) == {"Small", "Medium", "Large"}
    assert all(abs(c / total - 1 / 3) < 0.05 for c in counts.values())
    b = catalog.assign_company_size(spark, medium_dir).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_upsert_reruns_and_split_runs_agree(spark, small_dir):
    from hirescope.plans import ingest

    pages, responses = spark.read.parquet(os.path.join(small_dir, "board_pages.parquet")), spark.read.parquet(
        os.path.join(small_dir, "api_responses.parquet")
    )
    postings = ingest.ingest_postings(pages, responses, catalog.dictionary_terms(spark, small_dir))
    fetched = ingest.with_fetch_time(postings, pages, responses).persist()
    whole = sorted(map(repr, upsert_view(upsert_state(fetched)).collect()))
    store = new_work_dir(spark, "upsert-test")
    cut = fetched.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    upsert_run(spark, store, fetched.filter(F.col("fetched_at") <= F.lit(cut)))
    upsert_run(spark, store, fetched.filter(F.col("fetched_at") > F.lit(cut)))
    again = upsert_run(spark, store, fetched.filter(F.col("fetched_at") > F.lit(cut)))
    assert sorted(map(repr, again.collect())) == whole
    fetched.unpersist()


def test_top_k_breaks_ties_by_name_and_ranks_from_one(spark):
    postings = spark.createDataFrame(
        [(1, ["go", "sql", "c"]), (2, ["sql", "c", "go"]), (3, ["rust", "c"]), (4, [])], "seq long, skills array<string>"
    )
    top = [(r.rank, r.skill, r.n) for r in skills.top_skills(postings, 3).orderBy("rank").collect()]
    assert top == [(1, "c", 3), (2, "go", 2), (3, "sql", 2)]
    shares = [(r.rank, r.skill) for r in skills.top_skill_share(postings, 2).orderBy("rank").collect()]
    assert shares == [(1, "c"), (2, "go")]


def test_trend_band_matches_brute_force_and_null_rules(spark):
    import math

    pts = [(1, 1, 10.0), (2, 2, 14.0), (3, 2, 11.0), (4, 5, 30.0), (5, 7, 33.0)]
    df = spark.createDataFrame([(s, x, x, y) for s, x, y in pts], "seq long, a int, b int, salary_avg double")
    n = len(pts)
    mx = sum(x for _, x, _ in pts) / n
    my = sum(y for _, _, y in pts) / n
    sxx = sum((x - mx) ** 2 for _, x, _ in pts)
    slope = sum((x - mx) * (y - my) for _, x, y in pts) / sxx
    intercept = my - slope * mx
    sse = sum((y - intercept - slope * x) ** 2 for _, x, y in pts)
    band = {r.x: r for r in salary_stats.salary_trend_band(df, ["a"]).collect()}
    for x in {x for _, x, _ in pts}:
        fit = intercept + slope * x
        half = 1.96 * math.sqrt(sse / (n - 2)) * math.sqrt(1 / n + (x - mx) ** 2 / sxx)
        assert math.isclose(band[x].fit, fit) and math.isclose(band[x].low, fit - half) and math.isclose(band[x].high, fit + half)
    line = salary_stats.salary_trend(df, "a").first()
    assert line.n == n and math.isclose(line.slope, slope) and math.isclose(line.intercept, intercept)
    flat = spark.createDataFrame([(1, 3, 10.0), (2, 3, 12.0), (3, 3, 20.0)], "seq long, a int, salary_avg double")
    assert [(r.fit, r.low, r.high) for r in salary_stats.salary_trend_band(flat, ["a"]).collect()] == [(None, None, None)]
    two = spark.createDataFrame([(1, 1, 10.0), (2, 2, 12.0)], "seq long, a int, salary_avg double")
    rows = salary_stats.salary_trend_band(two, ["a"]).collect()
    assert all(r.fit is not None and r.low is None and r.high is None for r in rows)
