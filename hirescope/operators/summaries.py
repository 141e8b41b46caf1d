"""Headline counts of the collect and clean jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import salary_bounds
from hirescope.operators.cleaning import DEDUPE_KEYS, REQUIRED_COLUMNS
from hirescope.operators.common import top_k


def stated_salary(col: str = "salary"):
    """True when the salary text is present: not null, not '' and not exactly 'N/A'."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin("", "N/A")


def count_by_source(postings: DataFrame) -> DataFrame:
    """Postings per source value, compared exactly; null is its own group."""
    return postings.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def with_salary_text(postings: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Postings that state any salary text."""
    return postings.filter(stated_salary(salary_col))


def salary_coverage(postings: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Count and percentage of postings stating salary text (one row)."""
    out = postings.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(stated_salary(salary_col)).alias("n_with_salary"),
    )
    pct = F.try_divide(F.col("n_with_salary") * F.lit(100.0), F.col("n_total"))
    return out.withColumn("pct_with_salary", pct)


def salary_sample(loaded: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` loaded postings (by seq) whose salary is present."""
    rows = loaded.filter(F.col("salary").isNotNull()).select("seq", "job_title", "company", "salary")
    return top_k(rows, [F.asc("seq")], k).select("rank", "seq", "job_title", "company", "salary")


def dataset_summary(processed: DataFrame) -> DataFrame:
    """Postings, distinct titles, percentage salaried and mean skill count (one row)."""
    out = processed.agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.countDistinct("standardized_title").alias("n_titles"),
        F.count("salary_avg").alias("_salaried"),
        F.avg("skills_count").alias("mean_skills_count"),
    )
    pct = F.try_divide(F.col("_salaried") * F.lit(100.0), F.col("n_postings"))
    return out.select("n_postings", "n_titles", pct.alias("pct_salaried"), "mean_skills_count")


def top_values(processed: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest values of ``col``, ties by value ascending."""
    counted = processed.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counted, [F.desc("n"), F.asc(col)], k).select("rank", col, "n")


def cleaning_funnel(loaded: DataFrame) -> DataFrame:
    """Rows loaded, deduplicated, complete and salaried, in one aggregation pass.

    Deduplication groups by the repost key with a map-side combine; each group
    carries its copy count and the salary text of its first row, which is all the
    later counts need.
    """
    groups = loaded.groupBy(*DEDUPE_KEYS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min_by(F.col("salary"), F.col("seq")).alias("_salary"),
    )
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    _, avg = salary_bounds(F.col("_salary"))
    return groups.agg(
        F.sum("_copies").cast("long").alias("n_loaded"),
        F.count(F.lit(1)).alias("n_deduplicated"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(complete & avg.isNotNull()).alias("n_salaried"),
    ).select(
        F.coalesce("n_loaded", F.lit(0)).cast("long").alias("n_loaded"),
        F.col("n_deduplicated").cast("long"),
        F.col("n_complete").cast("long"),
        F.col("n_salaried").cast("long"),
    )


def company_repost_rate(loaded: DataFrame) -> DataFrame:
    """Per employer: loaded rows, reposts among them, and the repost share.

    A repost repeats the title, company and description of an earlier row. The
    rows are first counted per repost key and then per employer, both with
    map-side combining, so an employer holding a tenth of the feed is reduced
    to one row per key and task before either shuffle. Null company is a group.
    """
    keys = loaded.groupBy(*DEDUPE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    per_company = keys.groupBy("company").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("_first")
    )
    reposts = (F.col("n_rows") - F.col("_first")).cast("long")
    return per_company.select("company", "n_rows", reposts.alias("n_reposts"), (reposts / F.col("n_rows")).alias("repost_share"))


def title_experience_profile(processed: DataFrame, senior_years: int = 5) -> DataFrame:
    """Per standard title: postings, median required years, share asking for more than ``senior_years``.

    The median is exact; years are small integers, so each group's distinct
    values stay few however many postings it has.
    """
    return processed.groupBy("standardized_title").agg(
        F.count(F.lit(1)).alias("n"),
        F.median(F.col("experience_years").cast("double")).alias("median_experience"),
        (F.count_if(F.col("experience_years") > senior_years) / F.count(F.lit(1))).alias("share_over_five"),
    )
