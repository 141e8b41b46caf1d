"""Model input: feature selection, the train/test split and feature preparation.

Preparation statistics (categories, medians, means, deviations) are computed on
the training rows only, as Spark aggregates, and frozen into a ``Preparation``.
It can be applied as relational long-form tables (for inspection and tests) or
turned into MLlib pipeline stages that save with the model, both giving the same
feature layout: the two z-scored numbers, then one indicator per training
category of each categorical column (ascending), then skill flags (ascending).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import skill_feature, stable_hash

TARGET = "salary_avg"
CATEGORICAL = ("standardized_title", "standardized_location", "company_size")
NUMERIC = ("experience_years", "skills_count")
MISSING_CATEGORY = "missing"
FEATURE_COLUMNS = ["seq", TARGET, *CATEGORICAL, *NUMERIC, "skills"]

TEST_FRACTION = 0.2
SPLIT_SALT = "split:"
_SPLIT_BUCKETS = 10_000


def select_features(processed: DataFrame) -> DataFrame:
    """Salaried postings with the target, the features and the skill array."""
    return processed.filter(F.col(TARGET).isNotNull()).select(*FEATURE_COLUMNS)


def split_train_test(df: DataFrame, test_fraction: float = TEST_FRACTION, salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``is_test``: a pure function of ``seq``, true for about ``test_fraction``.

    A hash of ``seq`` against a threshold, so membership is the same in every
    run and partitioning, needs no shuffle, and (with its own salt) is
    independent of the placeholder company size.
    """
    bucket = stable_hash(salt, F.col("seq")) % _SPLIT_BUCKETS
    return df.withColumn("is_test", bucket < int(round(test_fraction * _SPLIT_BUCKETS)))


def impute_categories(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Replace null categories by 'missing'; other values are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)) for c in cols})


@dataclass
class Preparation:
    """Frozen preparation statistics of one training set."""

    categories: dict[str, list[str]]
    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]
    skill_features: list[str]
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL

    def feature_names(self) -> list[str]:
        names = [f"{c}_z" for c in self.numeric]
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.categories[c]]
        return names + list(self.skill_features)

    def common(self, train: DataFrame, least: int) -> Preparation:
        """This preparation without the indicators and flags that fewer than ``least`` rows of ``train`` have."""
        indicators = [F.concat(F.lit(f"{c}_"), F.col(c)) for c in self.categorical]
        flags = F.coalesce(F.transform("skills", skill_feature), F.array().cast("array<string>"))
        held = impute_categories(train, self.categorical).select(
            F.explode(F.array_distinct(F.concat(F.array(*indicators), flags))).alias("feature")
        )
        common = {r.feature for r in held.groupBy("feature").count().filter(F.col("count") >= least).collect()}
        categories = {c: [v for v in self.categories[c] if f"{c}_{v}" in common] for c in self.categorical}
        return replace(self, categories=categories, skill_features=[f for f in self.skill_features if f in common])


def fit_preparation(train: DataFrame, vocabulary_features: list[str]) -> Preparation:
    """Statistics of the training rows: categories, exact medians, means, deviations.

    ``vocabulary_features`` are the skill feature names of all clean postings,
    so a skill seen only in test rows still has its column.
    """
    imputed = impute_categories(train)
    first = imputed.agg(
        *[F.collect_set(c).alias(f"{c}_set") for c in CATEGORICAL],
        *[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC],
    ).first()
    categories = {c: sorted(first[f"{c}_set"]) for c in CATEGORICAL}
    medians = {c: float(first[c]) if first[c] is not None else 0.0 for c in NUMERIC}
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in NUMERIC])
    stats = filled.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in NUMERIC], *[F.stddev_pop(c).alias(f"{c}_sd") for c in NUMERIC]
    ).first()
    means = {c: float(stats[f"{c}_mean"] or 0.0) for c in NUMERIC}
    deviations = {c: float(stats[f"{c}_sd"] or 0.0) for c in NUMERIC}
    return Preparation(categories, medians, means, deviations, sorted(vocabulary_features))


def _double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def imputed_numeric(prep: Preparation, c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(prep.medians[c]))


def z_score(prep: Preparation, c: str):
    centred = imputed_numeric(prep, c) - F.lit(prep.means[c])
    sd = prep.deviations[c]
    return centred / F.lit(sd) if sd > 0 else centred


def impute_medians(df: DataFrame, prep: Preparation) -> DataFrame:
    """Numeric features with nulls replaced by the training median (as doubles)."""
    return df.withColumns({c: imputed_numeric(prep, c) for c in prep.numeric})


def standardize_numeric(df: DataFrame, prep: Preparation) -> DataFrame:
    """Add ``<column>_z``: imputed value minus training mean, over the deviation."""
    return df.withColumns({f"{c}_z": z_score(prep, c) for c in prep.numeric})


def feature_layout(df_or_spark, prep: Preparation) -> DataFrame:
    """The feature table (position, feature) of a preparation."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return spark.createDataFrame(list(enumerate(prep.feature_names())), "position int, feature string")


def one_hot_long(df: DataFrame, prep: Preparation) -> DataFrame:
    """One row per posting and categorical column with its indicator feature or null.

    The candidate name ``<column>_<value>`` is looked up in the feature table;
    a value absent from the training rows finds nothing and gives null.
    """
    imputed = impute_categories(df, prep.categorical)
    layout = feature_layout(df, prep).select(F.col("feature").alias("_known"))
    parts = []
    for c in prep.categorical:
        candidate = imputed.select("seq", F.lit(c).alias("column"), F.concat(F.lit(f"{c}_"), F.col(c)).alias("_cand"))
        joined = candidate.join(layout, F.col("_cand") == F.col("_known"), "left")
        parts.append(joined.select("seq", "column", F.col("_known").alias("feature")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assembled_long(df: DataFrame, prep: Preparation) -> DataFrame:
    """Non-zero entries of each posting's feature vector: (seq, position, feature, value)."""
    layout = feature_layout(df, prep)
    numeric = standardize_numeric(df, prep).select(
        "seq",
        F.explode(
            F.array(*[F.struct(F.lit(f"{c}_z").alias("feature"), F.col(f"{c}_z").alias("value")) for c in prep.numeric])
        ).alias("e"),
    ).select("seq", "e.feature", "e.value")
    onehot = one_hot_long(df, prep).filter(F.col("feature").isNotNull()).select("seq", "feature", F.lit(1.0).alias("value"))
    flags = df.select("seq", F.explode(F.array_distinct(F.transform("skills", skill_feature))).alias("feature")).select(
        "seq", "feature", F.lit(1.0).alias("value")
    )
    entries = numeric.filter(F.col("value") != 0).unionByName(onehot).unionByName(flags)
    return entries.join(layout, "feature").select("seq", "position", "feature", "value")


def preparation_stages(prep: Preparation) -> list[Transformer]:
    """MLlib stages producing the ``features`` vector in the documented layout.

    Statistics are embedded in a ``SQLTransformer`` and in fixed indexer and
    vocabulary models, so the stages save and load with the fitted model.
    """
    numeric_sql = []
    for c in prep.numeric:
        imputed = f"coalesce(CAST({c} AS DOUBLE), {_double(prep.medians[c])})"
        centred = f"({imputed} - {_double(prep.means[c])})"
        sd = prep.deviations[c]
        numeric_sql.append(f"{centred} / {_double(sd)} AS {c}_z" if sd > 0 else f"{centred} AS {c}_z")
    cats_sql = [f"coalesce({c}, '{MISSING_CATEGORY}') AS {c}_cat" for c in prep.categorical]
    skills_sql = "transform(coalesce(skills, array()), s -> concat('skill_', replace(s, ' ', '_'))) AS skill_features"
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(numeric_sql + cats_sql)}, {skills_sql} FROM __THIS__")
    indexers = [
        StringIndexerModel.from_labels(
            prep.categories[c] or [MISSING_CATEGORY], inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep"
        )
        for c in prep.categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in prep.categorical],
        outputCols=[f"{c}_vec" for c in prep.categorical],
        dropLast=True,
    )
    inputs = [f"{c}_z" for c in prep.numeric] + [f"{c}_vec" for c in prep.categorical]
    stages = [sql, *indexers, encoder]
    if prep.skill_features:
        stages.append(
            CountVectorizerModel.from_vocabulary(
                list(prep.skill_features), inputCol="skill_features", outputCol="skill_vec", binary=True
            )
        )
        inputs.append("skill_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages
