"""Employer profiles over processed postings, with spellings of a name merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import normalize_space
from hirescope.operators.common import top_k_per_group
from hirescope.operators.salary_stats import salary_box


def employer_name(company: Column) -> Column:
    """Company name in lower case, with single spaces between words and none around them."""
    return F.coalesce(normalize_space(F.lower(company)), F.lit(""))


def _commonest(values: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` commonest values of ``column`` per employer; ties go to the one that sorts first."""
    counts = values.groupBy("employer", column).agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["employer"], [F.desc("n"), F.asc(column)], k)


def employer_profiles(processed: DataFrame, k: int = 5) -> DataFrame:
    """Who hires, for what, where and at what pay: one row per employer.

    Columns: ``employer``, ``n_postings``, ``top_title``, ``remote_share``, ``n_salaried``,
    ``median_salary`` (null without salaries) and ``top_skills``, the ``k`` skills that most
    postings list. All of them come from counts, so a very large employer is no hot group.
    """
    postings = processed.withColumn("employer", employer_name(F.col("company")))
    totals = postings.groupBy("employer").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.avg((F.col("standardized_location") == "Remote").cast("double")).alias("remote_share"),
        F.count("salary_avg").alias("n_salaried"),
    )
    titles = _commonest(postings, "standardized_title", 1).select("employer", F.col("standardized_title").alias("top_title"))
    listed = _commonest(postings.select("employer", F.explode(F.array_distinct("skills")).alias("skill")), "skill", k)
    skills = listed.groupBy("employer").agg(F.array_sort(F.collect_list(F.struct("rank", "skill"))).alias("ranked"))
    pay = salary_box(postings, "employer").select("employer", F.col("median").alias("median_salary"))
    profiles = totals.join(titles, "employer", "left").join(skills, "employer", "left").join(pay, "employer", "left")
    top_skills = F.coalesce(F.col("ranked.skill"), F.array().cast("array<string>")).alias("top_skills")
    return profiles.select(
        "employer", "n_postings", "top_title", "remote_share", "n_salaried", "median_salary", top_skills
    )
