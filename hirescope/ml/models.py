"""Salary models as Spark ML pipelines: fitting, scoring, evaluation and persistence.

A model is a ``PipelineModel``: the frozen preparation stages followed by
a random forest or gradient-boosted trees. Saving the pipeline saves the
preparation with it, so a loaded model scores raw feature rows directly,
including rows with categories never seen in training.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope import schema
from hirescope.ml.boosting import grow_boosting
from hirescope.ml.features import (
    FEATURE_COLUMNS,
    TARGET,
    Preparation,
    fit_preparation,
    preparation_stages,
    select_features,
    split_train_test,
)
from hirescope.ml.forest import grow_forest
from hirescope.operators.skills import skill_features, skill_vocabulary

log = logging.getLogger(__name__)

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
MODEL_NAMES = (RANDOM_FOREST, GRADIENT_BOOSTING)
SEED = 42
MIN_SALARIED_ROWS = 50
TASK_ROWS = 125_000


@dataclass
class ModelParams:
    """Tree settings: 100 trees each; depth and leaf sizes are parameters.

    Salary text yields a heavy-tailed target ('$80K' reads as 80, monthly pay
    stays monthly), so single-row leaves fit noise; the leaf minimums keep
    both models better than the mean predictor on held-out rows. The same rows,
    seed and ``partitions`` give the same model.
    """

    forest_trees: int = 100
    forest_depth: int = 10
    forest_min_leaf: int = 5
    boosting_rounds: int = 100
    boosting_depth: int = 3
    boosting_rate: float = 0.1
    boosting_min_leaf: int = 30
    partitions: int = 8
    seed: int = SEED


def _fit_trees(train: DataFrame, preparation: Preparation, partitions: int, grow: Callable, **settings) -> PipelineModel:
    """Let ``grow`` fit trees on the prepared rows; tasks get about ``TASK_ROWS`` rows each."""
    prepared = Pipeline(stages=preparation_stages(preparation)).fit(train)
    numeric = [f"{c}_z" for c in preparation.numeric]
    tasks = max(partitions, -(-train.count() // TASK_ROWS))
    rows = prepared.transform(train).select("seq", TARGET, *numeric, "features")
    rows = rows.repartition(tasks, "seq").sortWithinPartitions("seq").persist()
    try:
        trees = grow(rows, TARGET, numeric, n_features=rows.first().features.size, **settings)
    finally:
        rows.unpersist()
    return PipelineModel([*prepared.stages, trees])


@dataclass
class TrainingSet:
    """Salaried postings split into training and test rows, and their preparation."""

    rows: DataFrame
    train: DataFrame
    test: DataFrame
    preparation: Preparation


def training_set(processed: DataFrame, staging: str | None = None) -> TrainingSet:
    """Select features, split, and fit the preparation on the training rows only.

    With ``staging`` (a new folder in shared storage) the split rows are written
    once and read back, so fitting, scoring and evaluation scan a stored table
    instead of re-running the cleaning plan for every pass.
    """
    rows = split_train_test(select_features(processed))
    if staging is not None:
        rows.write.parquet(staging)
        rows = processed.sparkSession.read.parquet(staging)
    n_salaried = rows.count()
    if n_salaried < MIN_SALARIED_ROWS:
        log.warning("only %d salaried postings; the salary models will be unreliable", n_salaried)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    vocabulary = [r.feature for r in skill_features(skill_vocabulary(processed)).select("feature").collect()]
    return TrainingSet(rows, train, test, fit_preparation(train, vocabulary))


def fit_model(ts: TrainingSet, name: str, params: ModelParams | None = None) -> PipelineModel:
    """Fit one salary model on the training rows.

    The training rows are cached for the duration of the fit (tree learners scan
    them once per level or round). They are laid out by ``seq`` over a number of
    partitions that depends on the rows alone: refitting on the same rows gives the
    same model, whatever order they came in.

    Boosting sees each row once, so a feature of fewer rows than a leaf must hold can't
    split anything. Such features are left out of its vectors, which changes no tree. The
    forest draws rows repeatedly and needs them all.
    """
    params = params or ModelParams()
    if name == RANDOM_FOREST:
        return _fit_trees(
            ts.train,
            ts.preparation,
            params.partitions,
            grow_forest,
            n_trees=params.forest_trees,
            depth=params.forest_depth,
            min_leaf=params.forest_min_leaf,
            seed=params.seed,
        )
    if name != GRADIENT_BOOSTING:
        raise ValueError(f"unknown model {name!r}")
    return _fit_trees(
        ts.train,
        ts.preparation.common(ts.train, params.boosting_min_leaf),
        params.partitions,
        grow_boosting,
        n_trees=params.boosting_rounds,
        depth=params.boosting_depth,
        min_leaf=params.boosting_min_leaf,
        rate=params.boosting_rate,
    )


def score(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """(model, seq, salary_avg, prediction) for each row."""
    return model.transform(rows).select(F.lit(name).alias("model"), "seq", TARGET, F.col("prediction").cast("double"))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R^2 per model over scored rows (salary_avg, prediction).

    R^2 is 1 - SSE / SST with SST the squared deviations from the rows' mean;
    it is null when SST is 0.
    """
    err = F.col("prediction") - F.col(TARGET)
    agg = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(TARGET).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return agg.select("model", "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def _vector_names(model: PipelineModel, preparation: Preparation) -> list[str]:
    """The features in the vectors of ``model``, in order."""
    labels = [s.labels for s in model.stages if isinstance(s, StringIndexerModel)]
    names = [f"{c}_z" for c in preparation.numeric]
    names += [f"{c}_{v}" for c, values in zip(preparation.categorical, labels) for v in values]
    return names + [w for s in model.stages if isinstance(s, CountVectorizerModel) for w in s.vocabulary]


def feature_importances(spark: SparkSession, models: dict[str, PipelineModel], preparation: Preparation) -> DataFrame:
    """Impurity importance of every feature per model, ranked strongest first.

    The importance vectors are model statistics of one value per feature, so
    they are paired with the feature names on the driver.
    """
    names = preparation.feature_names()
    rows = []
    for model_name, model in models.items():
        vector = model.stages[-1].featureImportances.toArray()
        used = dict(zip(_vector_names(model, preparation), vector.tolist()))
        rows += [(model_name, name, used.get(name, 0.0)) for name in names]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("model", F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def save_models(models: dict[str, PipelineModel], folder: str) -> dict[str, str]:
    """Save each fitted pipeline under ``folder/<model>``."""
    paths = {}
    for name, model in models.items():
        paths[name] = f"{folder}/{name}"
        model.write().save(paths[name])
    return paths


def load_models(spark: SparkSession, folder: str, names=MODEL_NAMES) -> dict[str, PipelineModel]:
    """Load the models saved under ``folder``; a model never saved is skipped."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{name}/metadata")):
            out[name] = PipelineModel.load(f"{folder}/{name}")
    return out


def record_job(spark: SparkSession, log_dir: str, source: str, folder: str) -> None:
    """Note in ``log_dir`` that the model job on ``source`` has finished and left its results in ``folder``."""
    row = spark.createDataFrame([(source, folder)], "source string, folder string")
    row.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_dir)


def last_job(spark: SparkSession, log_dir: str, source: str) -> str | None:
    """The results folder of the last finished model job on ``source``, or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    done = spark.read.schema("source string, folder string, finished_at timestamp").parquet(log_dir)
    return done.filter(F.col("source") == source).agg(F.max_by("folder", "finished_at")).first()[0]


def estimate_missing_salaries(model: PipelineModel, processed: DataFrame, train: DataFrame) -> DataFrame:
    """Estimated salary of every processed posting that states no readable one.

    ``train`` holds the rows that ``model`` has learned from; estimates stay within their
    salaries, which the rounding of a mean could otherwise leave.

    Columns: ``seq``, ``standardized_title``, ``standardized_location`` and ``estimated_salary``.
    """
    low, high = (train.select(f(TARGET)).scalar() for f in (F.min, F.max))
    scored = model.transform(processed.filter(F.col(TARGET).isNull()).select(*FEATURE_COLUMNS))
    estimate = F.least(F.greatest("prediction", low), high).alias("estimated_salary")
    return scored.select("seq", "standardized_title", "standardized_location", estimate)


def persist_importances(importances: DataFrame, folder: str) -> None:
    """Store importances (model, feature, importance) split by model."""
    importances.select("model", "feature", "importance").write.partitionBy("model").parquet(folder)


def load_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Reload stored importances of every model present; none stored gives an empty table."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return spark.createDataFrame([], schema.IMPORTANCES)
    stored = spark.read.schema("feature string, importance double, model string").option("basePath", folder).parquet(folder)
    return stored.select("model", "feature", "importance")
