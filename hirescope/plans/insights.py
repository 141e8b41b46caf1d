"""The report job: the tables behind the salary and skill charts.

From processed postings (and the job-field table) it writes one table per chart:
salary box statistics by title, location and company size, the two trend lines
and their bands, the top skill shares, and the skill-by-field matrix; when
trained models are found, also the top features per model and predicted against
actual salaries. Charts are drawn from these tables by any plotting tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.ml.features import select_features
from hirescope.ml.models import load_importances, load_models, regression_metrics, score
from hirescope.operators import fields, importance, salary_stats, skills


def insight_tables(processed: DataFrame, title_field: DataFrame) -> dict[str, DataFrame]:
    """The chart tables that need no model, by name."""
    salaried = processed.filter(F.col("salary_avg").isNotNull())
    assigned = fields.assign_fields(processed, title_field)
    shares = fields.field_skill_share(assigned, skills.skill_vocabulary(processed))
    return {
        "salary_by_title": salary_stats.salary_box(salaried, "standardized_title"),
        "salary_by_location": salary_stats.salary_box(salaried, "standardized_location"),
        "salary_by_company_size": salary_stats.salary_box(salaried, "company_size"),
        "trend_experience": salary_stats.salary_trend(salaried, "experience_years"),
        "trend_skills": salary_stats.salary_trend(salaried, "skills_count"),
        "trend_band": salary_stats.salary_trend_band(salaried, ["experience_years", "skills_count"]),
        "top_skill_share": skills.top_skill_share(processed, 20),
        "field_skill_matrix": fields.field_skill_matrix(shares, title_field, 10),
    }


def model_tables(spark: SparkSession, processed: DataFrame, model_dir: str) -> dict[str, DataFrame]:
    """Top features and predicted-against-actual salaries of the models saved in ``model_dir``."""
    models = load_models(spark, f"{model_dir}/models")
    if not models:
        return {}
    rows = select_features(processed)
    scored = None
    for name, model in models.items():
        part = score(model, rows, name)
        scored = part if scored is None else scored.unionByName(part)
    bounds = rows.select(F.struct(F.min("salary_avg").alias("lo"), F.max("salary_avg").alias("hi"))).scalar()
    out = {
        "predicted_vs_actual": scored.select(
            "model", "seq", "salary_avg", "prediction",
            bounds.getField("lo").alias("actual_min"), bounds.getField("hi").alias("actual_max"),
        )
    }
    stored = load_importances(spark, f"{model_dir}/importances")
    out["top_features"] = importance.top_features(stored, 15)
    return out


def run_model_report(
    spark: SparkSession, processed: DataFrame, title_field: DataFrame, output_dir: str, model_dir: str
) -> DataFrame:
    """Write the chart tables of the models saved in ``model_dir``; return their fit and strongest features.

    Writes ``predicted_vs_actual``, ``top_features`` and, split by field, ``skill_report``. A
    model that was never saved has no rows.

    Columns: ``model``, ``section`` ('fit' or 'features'), ``rank``, ``feature``, ``label`` and
    ``value``. The fit covers all salaried postings, those used for training included.
    """
    tables = model_tables(spark, processed, model_dir)
    columns = "model string, section string, rank int, feature string, label string, value double"
    if not tables:
        return spark.createDataFrame([], columns)
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}")
    shares = fields.field_skill_share(fields.assign_fields(processed, title_field), skills.skill_vocabulary(processed))
    by_skill = importance.skill_importances(load_importances(spark, f"{model_dir}/importances"))
    by_field = importance.field_skill_importance(fields.top_skills_per_field(shares), by_skill)
    importance.write_skill_report(importance.skill_report(by_field), f"{output_dir}/skill_report")

    metrics = regression_metrics(spark.read.parquet(f"{output_dir}/predicted_vs_actual"))
    labelled = [(1, "MAE", "mae"), (2, "RMSE", "rmse"), (3, "R2", "r2")]
    values = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(t).alias("label"), F.col(c).alias("value")) for r, t, c in labelled])
    fit = metrics.select("model", F.inline(values)).selectExpr(
        "model", "'fit' AS section", "rank", "CAST(NULL AS string) AS feature", "label", "value"
    )
    strongest = spark.read.parquet(f"{output_dir}/top_features")
    return fit.union(strongest.selectExpr("model", "'features'", "rank", "feature", "label", "importance"))


def run_insights(
    spark: SparkSession, processed: DataFrame, title_field: DataFrame, output_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Write every chart table under ``output_dir``; return (chart, path, rows) per table."""
    tables = insight_tables(processed, title_field)
    if model_dir is not None:
        tables.update(model_tables(spark, processed, model_dir))
    index = []
    for name, df in tables.items():
        path = f"{output_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "chart string, path string, n_rows long")
