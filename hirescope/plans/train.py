"""The model job: prepare salaried postings, fit both salary models, evaluate, save.

Steps: select features of salaried postings, split by a hash of ``seq``, fit
the preparation on training rows only, fit a random forest and gradient-boosted
trees, report held-out metrics, and save the models (with their preparation)
and their feature importances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.ml.models import (
    MODEL_NAMES,
    ModelParams,
    TrainingSet,
    feature_importances,
    fit_model,
    persist_importances,
    regression_metrics,
    save_models,
    score,
    training_set,
)


@dataclass
class FittedSalaryModels:
    training: TrainingSet
    models: dict[str, PipelineModel]
    processed: DataFrame


def train_salary_models(
    processed: DataFrame, params: ModelParams | None = None, names=MODEL_NAMES, staging: str | None = None
) -> FittedSalaryModels:
    """Fit every named model on the same training set and preparation.

    ``staging`` is an optional new shared folder for the split model rows.
    """
    ts = training_set(processed, staging)
    return FittedSalaryModels(ts, {name: fit_model(ts, name, params) for name in names}, processed)


def held_out_metrics(fitted: FittedSalaryModels) -> DataFrame:
    """(model, n_train, n_test, mae, rmse, r2) of each model on the test rows."""
    scored = None
    for name, model in fitted.models.items():
        part = score(model, fitted.training.test, name)
        scored = part if scored is None else scored.unionByName(part)
    metrics = regression_metrics(scored)
    n_train = fitted.training.train.select(F.count(F.lit(1))).scalar()
    return metrics.select(
        "model", n_train.alias("n_train"), F.col("n").alias("n_test"), "mae", "rmse", "r2"
    )


def run_training(spark: SparkSession, processed: DataFrame, output_dir: str, params: ModelParams | None = None) -> dict[str, str]:
    """Run the model job and write models, importances and metrics under ``output_dir``."""
    fitted = train_salary_models(processed, params, staging=f"{output_dir}/model_rows")
    paths = {"models": f"{output_dir}/models", "importances": f"{output_dir}/importances", "metrics": f"{output_dir}/metrics"}
    save_models(fitted.models, paths["models"])
    importances = feature_importances(spark, fitted.models, fitted.training.preparation)
    persist_importances(importances, paths["importances"])
    held_out_metrics(fitted).write.parquet(paths["metrics"])
    return paths
