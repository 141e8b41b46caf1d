"""The phrase index against the same terms as one expression."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hirescope.functions.skills import tag_skills
from hirescope.plans.ingest import skill_terms
from hirescope.session import load_table

ODD_TERMS = ["c++", "c#", ".net", "node.js", "ci/cd", "sql server", "sql", "a  b", "++", "été", "naïve bayes", "c", "..x..", "-", "sql server 2019"]


def tagged(df, terms):
    found = tag_skills(df, [F.col("description")], terms, kinds=["dictionary"])
    assert found.columns == [*df.columns, "skills"]
    return {r.seq: r.skills for r in found.select("seq", "skills").collect()}


def made_up_texts(size: int) -> list[str | None]:
    """Terms, their parts and bordering characters in random order."""
    pick = random.Random(3)
    parts = [*ODD_TERMS, *"abc+#./- \n", "sql", "server", " ", " ", "_", "É", "x", "1", "net", "́"]
    return [None, "", "N/A", *("".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(size))]


def test_index_finds_what_the_expression_finds(spark):
    rows = list(enumerate(made_up_texts(3000)))
    texts = spark.createDataFrame(rows + [(len(rows), rows[5][1])], "seq long, description string")
    terms = spark.createDataFrame([(t,) for t in [*ODD_TERMS, "sql", None]], "term string")
    expected = tagged(texts, ODD_TERMS)
    assert sum(map(bool, expected.values())) > 500
    assert tagged(texts, terms) == expected


@pytest.mark.parametrize("size", [0, 200_000])
def test_dictionaries_of_any_size(spark, small_dir, size):
    own = load_table(spark, small_dir, "skill_terms").select("term")
    more = spark.range(size).select(F.concat(F.lit("made up "), F.col("id").cast("string")).alias("term"))
    postings = load_table(spark, small_dir, "raw_postings").select("seq", "description")
    terms = skill_terms(own.union(more))
    assert isinstance(terms, list) == (size == 0)
    assert tagged(postings, own.union(more) if size == 0 else terms) == tagged(postings, skill_terms(own))
