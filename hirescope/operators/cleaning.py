"""Cleaning operators: from loaded postings to the processed posting table.

Each operator is a function from DataFrame to DataFrame, so jobs compose them
with ``DataFrame.transform``. Only deduplication and location counting shuffle;
every other step is a projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions import (
    decode_skills as decode_skills_expr,
    experience_years,
    location_count_key,
    metro_label,
    normalize_space,
    null_if_token,
    salary_bounds,
    stable_hash,
    standardize_title,
)

# Columns that identify a repost: the same title, company and description.
DEDUPE_KEYS = ("job_title", "company", "description")
REQUIRED_COLUMNS = ("job_title", "company")


def null_tokens(df: DataFrame, columns=None, tokens=rules.NULL_TOKENS) -> DataFrame:
    """Turn cells equal to a null token into null, in every string column."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in names})


def dedupe_postings(df: DataFrame, keys=DEDUPE_KEYS, order: str = "seq") -> DataFrame:
    """Keep the row with the smallest ``order`` value per key; null keys are equal.

    Written as a grouped ``min_by`` rather than a ranking window: the partial
    aggregate collapses every group to one row per map task before the shuffle,
    so a key repeated in a third of all rows costs no more than any other.
    """
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_kept"))
    return kept.select(*[F.col(f"_kept.{c}").alias(c) if c in rest else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows lacking any of the required columns; blank text counts as present."""
    return df.dropna(subset=list(required))


def standardize_titles(df: DataFrame, title_col: str = "job_title") -> DataFrame:
    """Add ``standardized_title``, one of the 22 standard labels."""
    return df.withColumn("standardized_title", standardize_title(F.col(title_col)))


def parse_salaries(df: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Add ``salary_low`` and ``salary_avg`` read from the salary text."""
    low, avg = salary_bounds(F.col(salary_col))
    return df.withColumns({"salary_low": low, "salary_avg": avg})


def extract_experience(df: DataFrame, description_col: str = "description") -> DataFrame:
    """Add ``experience_years`` derived from the description."""
    return df.withColumn("experience_years", experience_years(F.col(description_col)))


def frequent_locations(
    df: DataFrame, location_col: str = "location", min_count: int = rules.FREQUENT_LOCATION_MIN_COUNT
) -> DataFrame:
    """Cleaned locations (remote markers removed) seen at least ``min_count`` times."""
    return (
        df.select(location_count_key(F.col(location_col)).alias("location"))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )


def standardize_locations(
    df: DataFrame,
    frequent: DataFrame | None = None,
    location_col: str = "location",
    min_count: int = rules.FREQUENT_LOCATION_MIN_COUNT,
) -> DataFrame:
    """Add ``standardized_location``: remote, a metro area, a frequent place or Other.

    ``frequent`` defaults to the frequent locations of ``df`` itself. The lookup
    is an equi-join on the raw location; adaptive execution broadcasts the
    frequent set when its measured size is small and shuffles otherwise.
    """
    if frequent is None:
        frequent = frequent_locations(df, location_col, min_count)
    lookup = frequent.select(F.col("location").alias("_frequent"))
    joined = df.join(lookup, F.col(location_col) == F.col("_frequent"), "left")
    label = F.coalesce(
        metro_label(F.col(location_col)),
        F.when(F.col("_frequent").isNotNull(), F.col(location_col)),
        F.lit(rules.LOCATION_OTHER),
    )
    return joined.withColumn("standardized_location", label).drop("_frequent")


def decode_skills(df: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Replace stored skill text by a lower-cased skill array; an array stays as it is."""
    if df.schema[skills_col].dataType.typeName() == "array":
        return df
    return df.withColumn(skills_col, decode_skills_expr(F.col(skills_col)))


def count_skills(df: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Add ``skills_count``: the length of the skill array, repeats included."""
    return df.withColumn("skills_count", F.coalesce(F.size(F.col(skills_col)), F.lit(0)).cast("int"))


def assign_company_size(df: DataFrame, seq_col: str = "seq", salt: str = "company_size:") -> DataFrame:
    """Add a placeholder ``company_size`` (Small, Medium or Large) hashed from ``seq``.

    The label carries no information about the employer. It is a pure function of
    ``seq``, so it is the same in every run; its salt differs from the split's, so
    size and train/test membership are independent. A supplied column is kept.
    """
    if "company_size" in df.columns:
        return df
    labels = F.array(*[F.lit(s) for s in rules.COMPANY_SIZES])
    index = (stable_hash(salt, F.col(seq_col)) % len(rules.COMPANY_SIZES) + 1).cast("int")
    return df.withColumn("company_size", F.element_at(labels, index))


def normalize_text(df: DataFrame, columns=("job_title", "company", "location", "description")) -> DataFrame:
    """Collapse and strip white space in text columns; null and '' give null."""
    return df.withColumns({c: normalize_space(F.col(c)) for c in columns})


def clean_postings(loaded: DataFrame) -> DataFrame:
    """Deduplicated postings with a title and a company (null tokens already null)."""
    return loaded.transform(dedupe_postings).transform(drop_incomplete)


def derive_own_columns(complete: DataFrame) -> DataFrame:
    """Add the derived columns that depend on nothing but the posting itself."""
    return (
        complete.transform(standardize_titles)
        .transform(parse_salaries)
        .transform(extract_experience)
        .transform(decode_skills)
        .transform(count_skills)
        .transform(assign_company_size)
    )


def derive_columns(complete: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Add every derived column of the processed posting table to clean postings."""
    return complete.transform(lambda d: standardize_locations(d, frequent)).transform(derive_own_columns)
