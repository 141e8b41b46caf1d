"""Rule vectors for the per-posting derivations: salary, title, experience, location, skills."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.functions import (
    decode_skills,
    experience_years,
    feature_label,
    normalize_space,
    salary_bounds,
    standardize_title,
    tag_skills,
)
from hirescope.operators.cleaning import frequent_locations, standardize_locations

SALARY_CASES = [
    ("$80,000 - $100,000 a year", 80000, 90000),
    ("$100,000 - $80,000", 80000, 90000),
    ("$20 - $30 an hour", 41600, 52000),
    ("$45.50/hr", 94640, 94640),
    ("From $75,000 a year", 75000, 75000),
    ("$80K - $100K", 80, 90),
    ("$5,000 a month", 5000, 5000),
    ("$20 - $30 PH", 20, 25),
    ("$25 an hour for 40 hours", 52000, 67600),
    ("$90,000.", 90000, 90000),
    ("$60,000 - $70,000 a year.", 60000, 65000),
    ("$90,000 a year.", None, None),
    ("Est. $50,000", None, None),
    ("Competitive", None, None),
    ("1.2.3 per year", None, None),
    (None, None, None),
]

TITLE_CASES = [
    ("Senior Software Engineer", "Senior Software Engineer"),
    ("Sr. Software Engineer", "Software Engineer"),
    ("Sr Developer", "Senior Software Engineer"),
    ("Jr Programmer", "Junior Software Engineer"),
    ("Staff Software Engineer", "Principal Software Engineer"),
    ("Senior Staff Developer", "Senior Software Engineer"),
    ("Front-End Developer", "Frontend Engineer"),
    ("Front-End Engineer", "Other Tech Role"),
    ("Backend Engineer", "Backend Engineer"),
    ("Full Stack Engineer", "Full Stack Engineer"),
    ("Machine Learning Developer", "Software Engineer"),
    ("Lead Data Scientist", "Senior Data Scientist"),
    ("Junior Analyst", "Junior Data Scientist"),
    ("Principal Data Scientist", "Principal Data Scientist"),
    ("Financial Analyst", "Data Analyst"),
    ("Data Scientist", "Data Scientist"),
    ("Senior ML Engineer", "Senior ML Engineer"),
    ("Junior AI Engineer", "Junior ML Engineer"),
    ("Staff Machine Learning Engineer", "Principal ML Engineer"),
    ("Deep Learning Researcher", "ML Research Scientist"),
    ("HTML Engineer", "ML Engineer"),
    ("Senior Cloud Architect", "DevOps/Cloud Engineer"),
    ("Program Manager", "Product/Project Manager"),
    ("Head of Audit", "Other Tech Role"),
    ("Nurse", "Other"),
    ("Sr Developer", "Senior Software Engineer"),
    ("  ", "Other"),
    ("", "Unknown"),
    (None, "Unknown"),
]

EXPERIENCE_CASES = [
    ("5+ years of experience", 5),
    ("3-6 years of experience", 6),
    ("2.5 years experience", 5),
    ("Experience: 7 years", 7),
    ("Experience: 2 years, or 9 years of experience", 9),
    ("At least 4 years of experience", 4),
    ("6 years of relevant experience", 3),
    ("Junior role reporting to a senior manager", 5),
    ("Entry-level role", 1),
    ("Mid-level role, reports to the director", 3),
    ("Join our staff", 8),
    ("Head of sales", 10),
    ("Great team", 3),
    ("99999999999 years of experience", 3),
    ("99999999999 years of experience, experience: 4 years", 4),
    ("", 0),
    (None, 0),
]

LOCATION_CASES = [
    ("Remote in New York", 1, "Remote"),
    ("Brooklyn, NY", 1, "New York, NY"),
    ("Oakland, CA", 1, "San Francisco Bay Area, CA"),
    ("Pittsfield, MA", 1, "San Francisco Bay Area, CA"),
    ("New Orleans, LA", 1, "Los Angeles, CA"),
    ("Redmond, WA", 1, "Seattle, WA"),
    ("Cambridge, UK", 1, "Boston, MA"),
    ("Chicago, IL", 1, "Chicago, IL"),
    ("Dallas, Texas", 1, "Austin, TX"),
    ("Washington, D.C.", 1, "Washington, DC"),
    ("Portland, OR", 5, "Portland, OR"),
    ("Boise, ID", 4, "Other"),
    ("Denver, CO (Remote)", 4, "Remote"),
    ("Denver, CO", 1, "Denver, CO"),
    (None, 1, "Unknown"),
]

VOCABULARY = [
    "python", "sql", "java", "aws", "docker", "react", "git", "linux", "spark", "kubernetes", "azure",
    "pandas", "tableau", "kafka", "terraform", "pytorch", "scala", "redis", "node.js", "power bi",
    "ci/cd", "sql server", "react native", "rust", "c", "c++", "c#", "go", "r", "javascript",
]

SKILL_CASES = [
    ("Python and SQL Server", ["python", "sql", "sql server"], []),
    ("React Native apps", ["react", "react native"], []),
    ("C++ and C# roles", ["c"], []),
    ("C++17 roles", ["c", "c++"], []),
    ("JavaScript only", ["javascript"], []),
    ("Go further in R&D", ["go", "r"], []),
    ("Node.js, CI/CD", ["ci/cd", "node.js"], []),
    ("Our platform Zephyr scales", [], ["zephyr"]),
    ("Write code and tests", [], ["and"]),
    ("Tools: Zephyr", [], [":"]),
    ("Programming language Zig", [], ["language", "zig"]),
    ("N/A", [], []),
    ("", [], []),
    (None, [], []),
]


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def test_salary_vectors(spark):
    df = _one_column(spark, [c[0] for c in SALARY_CASES])
    low, avg = salary_bounds(F.col("v"))
    got = {r.i: (r.low, r.avg) for r in df.select("i", low.alias("low"), avg.alias("avg")).collect()}
    for i, (_, lo, av) in enumerate(SALARY_CASES):
        assert got[i] == (lo, av), SALARY_CASES[i]


def test_salary_low_never_above_average(spark):
    texts = ["$1 - $2", "$3,000 - $1,000 an hour", "9 9", "$0.5/hr", "7"]
    low, avg = salary_bounds(F.col("v"))
    for r in _one_column(spark, texts).select(low.alias("l"), avg.alias("a")).collect():
        assert r.l <= r.a


def test_title_vectors(spark):
    df = _one_column(spark, [c[0] for c in TITLE_CASES])
    got = {r.i: r.t for r in df.select("i", standardize_title(F.col("v")).alias("t")).collect()}
    for i, (title, expected) in enumerate(TITLE_CASES):
        assert got[i] == expected, title


def test_experience_vectors(spark):
    df = _one_column(spark, [c[0] for c in EXPERIENCE_CASES])
    got = {r.i: r.y for r in df.select("i", experience_years(F.col("v")).alias("y")).collect()}
    for i, (text, expected) in enumerate(EXPERIENCE_CASES):
        assert got[i] == expected, text


def test_location_vectors(spark):
    rows, expected = [], {}
    for text, copies, label in LOCATION_CASES:
        for _ in range(copies):
            rows.append((len(rows), text))
            expected[len(rows) - 1] = label
    df = spark.createDataFrame(rows, "seq int, location string")
    got = {r.seq: r.standardized_location for r in standardize_locations(df).collect()}
    assert got == expected
    freq = {r.location: r.n for r in frequent_locations(df).collect()}
    assert freq == {"Portland, OR": 5, "Denver, CO": 5}


def test_skill_vectors(spark):
    df = _one_column(spark, [c[0] for c in SKILL_CASES])
    out = tag_skills(df, [F.col("v")], VOCABULARY, out="d", kinds=["dictionary"])
    out = tag_skills(out, [F.col("v")], [], out="c", kinds=["context"])
    got = {r.i: (r.d, r.c) for r in out.collect()}
    for i, (text_, dic, ctx) in enumerate(SKILL_CASES):
        assert got[i] == (dic, ctx), text_
    both = {r.i: r.s for r in tag_skills(df, [F.col("v")], VOCABULARY, out="s").collect()}
    for i, (text_, dic, ctx) in enumerate(SKILL_CASES):
        assert both[i] == sorted(set(dic) | set(ctx)), text_


def test_decode_skills_vectors(spark):
    cases = [
        ("['a', 'b c']", ["a", "b c"]),
        ("a, b c", ["a", "b c"]),
        ("[oops]", []),
        ("[oops", []),
        ("['python', 'sql'", []),
        ("[1, 2]", []),
        ("['c++', None]", []),
        ('["Python", "SQL"]', ["python", "sql"]),
        ("[ 'x' ,'y', ]", ["x", "y"]),
        ("[]", []),
        ("python; sql", ["python; sql"]),
        ("Java,, ,Go ", ["java", "go"]),
        ("python, python", ["python", "python"]),
        (None, []),
    ]
    df = _one_column(spark, [c[0] for c in cases])
    got = {r.i: r.s for r in df.select("i", decode_skills(F.col("v")).alias("s")).collect()}
    for i, (text, expected) in enumerate(cases):
        assert got[i] == expected, text


@pytest.mark.parametrize(
    "feature,label",
    [
        ("skill_node.js", "Node.Js"),
        ("skill_ci/cd", "Ci/Cd"),
        ("skill_machine_learning", "Machine Learning"),
        ("skill_c++", "C++"),
        ("experience_years", "Experience Years"),
        ("skill_power_bi", "Power Bi"),
    ],
)
def test_feature_labels(spark, feature, label):
    got = spark.createDataFrame([(feature,)], "f string").select(feature_label(F.col("f"))).first()[0]
    assert got == label


def test_normalize_space(spark):
    cases = [("  a \t b\n", "a b"), ("x  y", "x y"), ("   ", ""), ("", None), (None, None)]
    df = _one_column(spark, [c[0] for c in cases])
    once = df.select("i", normalize_space(F.col("v")).alias("v"))
    twice = once.select("i", normalize_space(F.col("v")).alias("v"))
    got = {r.i: r.v for r in once.collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}
    # Idempotent except for all-blank text, which becomes '' and then null.
    again = {r.i: r.v for r in twice.collect()}
    assert {i: v for i, v in again.items() if i != 2} == {i: v for i, v in got.items() if i != 2}
    assert again[2] is None


def test_unicode_space_and_word_boundaries(spark):
    cases = [
        ("experience", "5 years of experience", 5),
        ("experience", "Über senior team", 5),
        ("experience", "seniorité", 3),
        ("title", "Développeur Senior", "Other"),
        ("title", "Chef de projet IT", "Other Tech Role"),
        ("title", "Senior Software Engineer", "Senior Software Engineer"),
        ("title", "Sr　Developer", "Senior Software Engineer"),
    ]
    df = spark.createDataFrame([(i, kind, text) for i, (kind, text, _) in enumerate(cases)], "i int, kind string, v string")
    out = df.select("i", experience_years(F.col("v")).alias("y"), standardize_title(F.col("v")).alias("t")).collect()
    got = {r.i: r for r in out}
    for i, (kind, text, expected) in enumerate(cases):
        value = got[i].y if kind == "experience" else got[i].t
        assert value == expected, text
