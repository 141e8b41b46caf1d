"""Skill operators over processed postings: vocabulary, flags, counts and shares.

Skills stay in long form (one row per posting and present skill) as long as
possible; the dense flag table and the wide export are produced only on demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import feature_label, skill_feature
from hirescope.operators.common import scalar, top_k


def skill_vocabulary(postings: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Distinct skills over all postings, compared exactly."""
    return postings.select(F.explode(skills_col).alias("skill")).distinct()


def skill_features(vocabulary: DataFrame) -> DataFrame:
    """Feature name of each vocabulary skill; skills sharing a name are merged.

    A merged feature keeps the smallest of its skills as ``skill``.
    """
    return (
        vocabulary.select("skill", skill_feature(F.col("skill")).alias("feature"))
        .groupBy("feature")
        .agg(F.min("skill").alias("skill"))
    )


def posting_features(postings: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Sparse skill flags: one row per posting and feature it has (flag 1)."""
    names = F.array_distinct(F.transform(F.col(skills_col), skill_feature))
    return postings.select("seq", F.explode(names).alias("feature"))


def skill_flags(postings: DataFrame, vocabulary: DataFrame | None = None, skills_col: str = "skills") -> DataFrame:
    """Dense flags: one row per posting and vocabulary feature, flag 1 or 0.

    The output has (postings x features) rows by definition. The feature list is
    computed once as a subquery and expanded per posting, so no join of postings
    with the vocabulary is planned; consumers that scale use
    ``posting_features`` instead.
    """
    if vocabulary is None:
        vocabulary = skill_vocabulary(postings, skills_col)
    features = skill_features(vocabulary)
    feature_list = scalar(features.select(F.sort_array(F.collect_list(F.struct("feature", "skill")))))
    present = F.array_distinct(F.transform(F.col(skills_col), skill_feature))
    expanded = postings.select("seq", present.alias("_present"), F.explode(feature_list).alias("_f"))
    return expanded.select(
        "seq",
        F.col("_f.skill").alias("skill"),
        F.col("_f.feature").alias("feature"),
        F.coalesce(F.array_contains("_present", F.col("_f.feature")), F.lit(False)).cast("int").alias("flag"),
    )


def wide_skill_flags(
    postings: DataFrame, vocabulary: DataFrame | None = None, skills_col: str = "skills", max_columns: int = 4000
) -> Iterator[DataFrame]:
    """The postings with one ``skill_<name>`` 0/1 column per feature, in name order.

    A table takes at most ``max_columns`` flags. Further features follow in tables of
    ``seq`` and flags, so a vocabulary of any size is covered. The names, which must be
    known when a plan is built, are read one table at a time.
    """
    if vocabulary is None:
        vocabulary = skill_vocabulary(postings, skills_col)
    features = skill_features(vocabulary).select("feature").orderBy("feature").toLocalIterator()
    present = F.array_distinct(F.transform(F.col(skills_col), skill_feature))
    first = True
    while (names := [r.feature for r in islice(features, max_columns)]) or first:
        flags = [F.coalesce(F.array_contains(present, F.lit(n)), F.lit(False)).cast("int").alias(n) for n in names]
        yield postings.select("*" if first else "seq", *flags)
        first = False


def write_wide_skill_flags(postings: DataFrame, path: str, max_columns: int = 4000) -> None:
    """Write the wide flags to ``path`` and, where they need more tables, ``path_2`` and so on."""
    for k, table in enumerate(wide_skill_flags(postings, max_columns=max_columns), 1):
        table.write.parquet(path if k == 1 else f"{path}_{k}")


def skill_pairs(postings: DataFrame, min_postings: int = 5, skills_col: str = "skills") -> DataFrame:
    """Pairs of skills listed together by at least ``min_postings`` postings, with their lift.

    ``lift`` compares the postings that list both with what independent skills would
    give. Rarer skills can't reach the minimum, so they are dropped before pairs form.
    """
    total = scalar(postings.select(F.count(F.lit(1))))
    listed = postings.select("seq", F.explode(F.array_distinct(skills_col)).alias("skill"))
    counts = listed.groupBy("skill").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_postings)
    kept = listed.join(counts.select("skill"), "skill").groupBy("seq").agg(F.sort_array(F.collect_list("skill")).alias("s"))

    def with_later(a, i):
        return F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = kept.select(F.explode(F.flatten(F.transform("s", with_later))).alias("p"))
    both = pairs.groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= min_postings)
    a = counts.select(F.col("skill").alias("a"), F.col("n").alias("n_a"))
    b = counts.select(F.col("skill").alias("b"), F.col("n").alias("n_b"))
    lift = F.col("n_both").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.join(a, "a").join(b, "b").select(
        F.col("a").alias("skill_a"), F.col("b").alias("skill_b"), "n_both", "n_a", "n_b", lift.alias("lift")
    )


def skill_counts(postings: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Occurrences of each skill; a skill listed twice in a posting counts twice."""
    return postings.select(F.explode(skills_col).alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))


def top_skills(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most listed skills, ties by skill ascending."""
    ranked = top_k(skill_counts(postings), [F.desc("n"), F.asc("skill")], k)
    return ranked.select("rank", "skill", "n")


def skill_share(postings: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Share of all postings that list each skill at least once."""
    total = scalar(postings.select(F.count(F.lit(1))))
    counted = (
        postings.select(F.explode(F.array_distinct(skills_col)).alias("skill"))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    return counted.withColumn("share", F.col("n_postings") / total)


def top_skill_share(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` skills with the largest share, with display labels."""
    ranked = top_k(skill_share(postings), [F.desc("share"), F.asc("skill")], k)
    return ranked.select("rank", "skill", "share", feature_label(skill_feature(F.col("skill"))).alias("label"))


def skill_salary_premium(postings: DataFrame, vocabulary: DataFrame | None = None, skills_col: str = "skills") -> DataFrame:
    """Mean salary of salaried postings with and without each skill.

    Only the postings that list a skill are grouped under it; the "without" side
    is the salaried total minus the "with" side, so the work is linear in the
    number of (posting, skill) pairs rather than postings times skills. Sums are
    decimals, so the subtraction is exact beside a salary of any size.
    """
    if vocabulary is None:
        vocabulary = skill_vocabulary(postings, skills_col)
    # Decimals hold no salaries of this size; they are summed apart, and counted, since doubles can't be subtracted exactly.
    huge = F.col("salary_avg") >= 1e20
    sums = [
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(~huge, F.col("salary_avg").cast("decimal(38,6)"))), F.lit(0)).alias("exact"),
        F.count_if(huge).alias("n_huge"),
        F.coalesce(F.sum(F.when(huge, F.col("salary_avg"))), F.lit(0.0)).alias("huge"),
    ]
    salaried = postings.filter(F.col("salary_avg").isNotNull()).select(skills_col, "salary_avg")
    total = scalar(salaried.agg(*sums).select(F.struct("*")))
    with_skill = salaried.select(F.explode(F.array_distinct(skills_col)).alias("skill"), "salary_avg").groupBy("skill").agg(*sums)
    joined = vocabulary.join(with_skill, "skill", "left")
    n, exact, n_huge, large = (F.coalesce(c, F.lit(0)) for c in ("n", "exact", "n_huge", "huge"))
    n_with, n_without = n.cast("long"), (total.n - n).cast("long")
    mean_with = F.when(n_with > 0, (exact.cast("double") + large) / n_with)
    large_without = F.when(total.n_huge > n_huge, total.huge - large).otherwise(0.0)
    mean_without = F.when(n_without > 0, ((total.exact - exact).cast("double") + large_without) / n_without)
    out = joined.select(
        "skill",
        n_with.alias("n_with"),
        mean_with.alias("mean_with"),
        n_without.alias("n_without"),
        mean_without.alias("mean_without"),
    )
    return out.withColumn("premium", F.col("mean_with") - F.col("mean_without"))
