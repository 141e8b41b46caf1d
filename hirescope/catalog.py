"""Named queries over a folder of posting tables.

Each function takes a Spark session and the folder holding the tables
(``raw_postings``, ``scraped_postings``, ``board_pages``, ``api_responses``,
``title_field``, ``skill_terms``, one Parquet file each) and returns the
query's DataFrame. The functions only wire tables to the library's operators;
every rule lives in ``functions``, ``operators``, ``sources`` and ``plans``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schema
from hirescope.functions import feature_label, tag_skills
from hirescope.operators import cleaning, employers, fields, reposts, salary_stats, skills, summaries, trends
from hirescope.plans import ingest as ingest_plan
from hirescope.plans.collect_and_clean import collect_and_clean as whole_job
from hirescope.plans.history import merge_history
from hirescope.plans.preprocess import preprocess_postings as preprocess
from hirescope.session import load_table, new_work_dir, shared_dir
from hirescope.sources import postings_io
from hirescope.sources.api import flatten_api_postings as flatten_api
from hirescope.sources.board import extract_board_cards as board_cards
from hirescope.sources.conform import conform_postings as conform

SALARIED_COLUMNS = [
    "seq",
    "standardized_title",
    "standardized_location",
    "company_size",
    "experience_years",
    "skills_count",
    "salary_low",
    "salary_avg",
]


# ---------------------------------------------------------------- inputs


def loaded_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings_io.read_postings(spark, f"{data_dir.rstrip('/')}/raw_postings.parquet")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_postings(loaded_postings(spark, data_dir))


def processed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess(loaded_postings(spark, data_dir))


def salaried_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_postings(spark, data_dir).filter(F.col("salary_avg").isNotNull())


def staged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed postings written once to the shared folder and read back.

    Queries that scan the processed postings more than once (a share and its
    total, field shares, sizes and the vocabulary) read this table, so the
    deduplication shuffle runs once per query instead of once per use.
    """
    folder = new_work_dir(spark, "processed")
    processed_postings(spark, data_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def dictionary_terms(spark: SparkSession, data_dir: str) -> list[str]:
    return ingest_plan.skill_terms(load_table(spark, data_dir, "skill_terms"))


def _pages(spark, data_dir):
    return load_table(spark, data_dir, "board_pages")


def _responses(spark, data_dir):
    return load_table(spark, data_dir, "api_responses")


# ---------------------------------------------------------------- clean job


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected postings with null tokens turned into null."""
    return loaded_postings(spark, data_dir)


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first posting of each (title, company, description)."""
    return cleaning.dedupe_postings(loaded_postings(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated postings with a title and a company."""
    return clean_rows(spark, data_dir)


def reworded_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean postings that repeat an earlier one of the same employer in slightly other words."""
    return reposts.reworded_reposts(clean_rows(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cleaning step."""
    return summaries.cleaning_funnel(loaded_postings(spark, data_dir))


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual low and mean salary of each clean posting."""
    return cleaning.parse_salaries(clean_rows(spark, data_dir)).select("seq", "salary", "salary_low", "salary_avg")


def standardize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard title of each clean posting."""
    return cleaning.standardize_titles(clean_rows(spark, data_dir)).select("seq", "job_title", "standardized_title")


def extract_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required years of experience of each clean posting."""
    return cleaning.extract_experience(clean_rows(spark, data_dir)).select("seq", "description", "experience_years")


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned locations seen at least five times among clean postings."""
    return cleaning.frequent_locations(clean_rows(spark, data_dir))


def standardize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard location of each clean posting."""
    return cleaning.standardize_locations(clean_rows(spark, data_dir)).select("seq", "location", "standardized_location")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting text with white space collapsed, as stored (no null tokens)."""
    raw = load_table(spark, data_dir, "raw_postings")
    return cleaning.normalize_text(raw).select("seq", "job_title", "company", "location", "description")


def decode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill array of each clean posting."""
    return cleaning.decode_skills(clean_rows(spark, data_dir)).select("seq", "skills")


def count_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listed skills of each clean posting."""
    rows = cleaning.count_skills(cleaning.decode_skills(clean_rows(spark, data_dir)))
    return rows.select("seq", "skills_count")


def assign_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder company size of each clean posting."""
    return cleaning.assign_company_size(clean_rows(spark, data_dir)).select("seq", "company_size")


def preprocess_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean job: writes the processed table, its wide skill export and the funnel."""
    from hirescope.plans.preprocess import run_preprocess

    out = run_preprocess(spark, f"{data_dir.rstrip('/')}/raw_postings.parquet", new_work_dir(spark, "clean"))
    return spark.read.parquet(out.processed)


def salaried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed postings with a parsed salary."""
    return salaried_postings(spark, data_dir).select(*SALARIED_COLUMNS)


# ---------------------------------------------------------------- skills


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct skills of all clean postings."""
    return skills.skill_vocabulary(processed_postings(spark, data_dir))


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flag per processed posting and skill feature; the wide form is exported too."""
    processed = staged_postings(spark, data_dir)
    skills.write_wide_skill_flags(processed, new_work_dir(spark, "skill-flags-wide"))
    return skills.skill_flags(processed)


def label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each skill feature."""
    features = skills.skill_features(skills.skill_vocabulary(processed_postings(spark, data_dir)))
    return features.select("feature", feature_label(F.col("feature")).alias("label"))


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each skill over processed postings."""
    return skills.skill_counts(processed_postings(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most listed skills."""
    return skills.top_skills(processed_postings(spark, data_dir), 20)


def skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of processed postings listing each skill."""
    return skills.skill_share(staged_postings(spark, data_dir))


def top_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty skills with the largest share, labelled."""
    return skills.top_skill_share(staged_postings(spark, data_dir), 20)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary with and without each skill."""
    return skills.skill_salary_premium(staged_postings(spark, data_dir))


def tag_dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary skills mentioned in each raw posting's title and description."""
    raw = load_table(spark, data_dir, "raw_postings")
    parts = [F.col("job_title"), F.col("description")]
    return tag_skills(raw, parts, dictionary_terms(spark, data_dir), kinds=["dictionary"]).select("seq", "skills")


def tag_context_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens following a technology cue in each raw posting."""
    raw = load_table(spark, data_dir, "raw_postings")
    parts = [F.col("job_title"), F.col("description")]
    return tag_skills(raw, parts, [], out="terms", kinds=["context"]).select("seq", "terms")


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary skills and cue-following terms of each raw posting."""
    raw = load_table(spark, data_dir, "raw_postings")
    parts = [F.col("job_title"), F.col("description")]
    return tag_skills(raw, parts, dictionary_terms(spark, data_dir)).select("seq", "skills")


# ---------------------------------------------------------------- fields


def _assigned(spark, data_dir):
    processed = processed_postings(spark, data_dir)
    return processed, fields.assign_fields(processed, load_table(spark, data_dir, "title_field"))


def _field_shares(spark, data_dir):
    processed = staged_postings(spark, data_dir)
    assigned = fields.assign_fields(processed, load_table(spark, data_dir, "title_field"))
    return fields.field_skill_share(assigned, skills.skill_vocabulary(processed))


def assign_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed postings of the three job fields, with their field."""
    return _assigned(spark, data_dir)[1].select("seq", "standardized_title", "field")


def field_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per job field."""
    return fields.field_sizes(_assigned(spark, data_dir)[1])


def field_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each field's postings listing each skill, zeros included."""
    return _field_shares(spark, data_dir)


def top_skills_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty commonest skills of each field."""
    return fields.top_skills_per_field(_field_shares(spark, data_dir), 20)


def field_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill by field shares of each field's ten commonest skills."""
    return fields.field_skill_matrix(_field_shares(spark, data_dir), load_table(spark, data_dir, "title_field"), 10)


def field_salary_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary distribution per job field."""
    _, assigned = _assigned(spark, data_dir)
    return salary_stats.salary_box(assigned.filter(F.col("salary_avg").isNotNull()), "field")


def field_experience_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles per job field and band of required experience."""
    _, assigned = _assigned(spark, data_dir)
    years = F.col("experience_years")
    band = F.when(years <= 2, "0-2").when(years <= 5, "3-5").otherwise("6+")
    group = F.struct("field", band.alias("experience_band"))
    box = salary_stats.salary_box(assigned.filter(F.col("salary_avg").isNotNull()).withColumn("group", group), "group")
    return box.select("group.field", "group.experience_band", "n", "q1", "median", "q3")


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that at least five postings list together, with their lift over chance."""
    return skills.skill_pairs(staged_postings(spark, data_dir))


# ---------------------------------------------------------------- salary statistics


def salary_box_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles, whiskers and outliers per standard title."""
    return salary_stats.salary_box(salaried_postings(spark, data_dir), "standardized_title")


def salary_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary distribution per standard location."""
    return salary_stats.salary_box(salaried_postings(spark, data_dir), "standardized_location")


def salary_box_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary distribution per placeholder company size."""
    return salary_stats.salary_box(salaried_postings(spark, data_dir), "company_size")


def approx_salary_box_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles per title with bounded memory per group."""
    return salary_stats.approx_salary_box(salaried_postings(spark, data_dir), "standardized_title")


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried postings beyond the whiskers of their title or location."""
    dims = {"title": "standardized_title", "location": "standardized_location"}
    salaried_rows = staged_postings(spark, data_dir).filter(F.col("salary_avg").isNotNull())
    return salary_stats.salary_outliers(salaried_rows, dims)


def salary_trend_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of salary on years of experience."""
    return salary_stats.salary_trend(salaried_postings(spark, data_dir), "experience_years")


def salary_trend_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of salary on the number of skills."""
    return salary_stats.salary_trend(salaried_postings(spark, data_dir), "skills_count")


def salary_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted salary and 95% band at each observed x of both trend lines."""
    return salary_stats.salary_trend_band(salaried_postings(spark, data_dir), ["experience_years", "skills_count"])


# ---------------------------------------------------------------- summaries


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline statistics of the processed postings."""
    return summaries.dataset_summary(processed_postings(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest standard titles."""
    return summaries.top_values(processed_postings(spark, data_dir), "standardized_title", 5)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest standard locations."""
    return summaries.top_values(processed_postings(spark, data_dir), "standardized_location", 5)


def salary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten loaded postings stating a salary."""
    return summaries.salary_sample(loaded_postings(spark, data_dir), 10)


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected postings per source."""
    return summaries.count_by_source(load_table(spark, data_dir, "scraped_postings"))


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of collected postings stating salary text."""
    return summaries.salary_coverage(load_table(spark, data_dir, "scraped_postings"))


def with_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected postings stating salary text."""
    return summaries.with_salary_text(load_table(spark, data_dir, "scraped_postings"))


# ---------------------------------------------------------------- collect job


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved scraper output in the posting schema."""
    return conform(load_table(spark, data_dir, "scraped_postings"))


def write_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed postings written as CSV and read back."""
    folder = new_work_dir(spark, "postings-csv")
    postings_io.write_postings_csv(conform(load_table(spark, data_dir, "scraped_postings")), folder)
    csv_schema = schema.RAW_POSTINGS
    return postings_io.read_postings_csv(spark, folder, csv_schema)


def write_postings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed postings written as JSON Lines and read back."""
    folder = new_work_dir(spark, "postings-json")
    postings_io.write_postings_json(conform(load_table(spark, data_dir, "scraped_postings")), folder)
    return postings_io.read_postings_json(spark, folder, schema.CONFORMED_POSTINGS)


def extract_board_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job card of the stored board pages."""
    return board_cards(_pages(spark, data_dir), dictionary_terms(spark, data_dir))


def flatten_api_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed position of the stored API responses."""
    return flatten_api(_responses(spark, data_dir), dictionary_terms(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board-card rows and API-item rows in one table."""
    terms = dictionary_terms(spark, data_dir)
    return ingest_plan.union_sources(board_cards(_pages(spark, data_dir), terms), flatten_api(_responses(spark, data_dir), terms))


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collect job's posting table, also written as CSV and JSON Lines."""
    terms = dictionary_terms(spark, data_dir)
    out = ingest_plan.run_ingest(spark, _pages(spark, data_dir), _responses(spark, data_dir), terms, new_work_dir(spark, "ingest"))
    return spark.read.parquet(out.csv.rsplit("/", 1)[0] + "/postings_parquet")


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings found per stored page and response."""
    pages, responses = _pages(spark, data_dir), _responses(spark, data_dir)
    return ingest_plan.page_yield(pages, responses, union_sources(spark, data_dir))


def upsert_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected postings merged by (source, job_id), latest fetch winning."""
    return ingest_plan.upsert_run(spark, new_work_dir(spark, "upsert"), _fetched(spark, data_dir))


def _fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected postings with the fetch time of their page or response."""
    pages, responses = _pages(spark, data_dir), _responses(spark, data_dir)
    terms = dictionary_terms(spark, data_dir)
    postings = ingest_plan.union_sources(board_cards(pages, terms), flatten_api(responses, terms))
    return ingest_plan.with_fetch_time(postings, pages, responses)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each collected posting with its period of validity."""
    return merge_history(spark, new_work_dir(spark, "history"), _fetched(spark, data_dir))


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date that each collected posting's date text stands for."""
    dated = trends.posting_dates(_fetched(spark, data_dir))
    return dated.select("source", "page_id", "position", "posted_date", "posted_on", "or_earlier")


def collect_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages and responses to processed postings, in one job."""
    pages, responses = _pages(spark, data_dir), _responses(spark, data_dir)
    folder = new_work_dir(spark, "collect-and-clean")
    out = whole_job(spark, pages, responses, dictionary_terms(spark, data_dir), folder)
    return spark.read.parquet(out.processed)


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of newly collected postings that list each skill, month by month."""
    postings = collect_and_clean(spark, data_dir)
    fetched = ingest_plan.with_fetch_time(postings, _pages(spark, data_dir), _responses(spark, data_dir))
    return trends.skill_demand_by_month(fetched)


# ---------------------------------------------------------------- model job

_FITTED: dict[tuple[str, str], object] = {}


def fitted_salary_models(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None):
    """The salary models in ``names``, by default both, fitted on the tables in ``data_dir`` once per session."""
    from hirescope.ml.models import MODEL_NAMES, fit_model
    from hirescope.plans.train import train_salary_models

    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _FITTED:
        staging = new_work_dir(spark, "model-rows")
        _FITTED[key] = train_salary_models(staged_postings(spark, data_dir), names=(), staging=staging)
    fitted = _FITTED[key]
    for name in names or MODEL_NAMES:
        if name not in fitted.models:
            fitted.models[name] = fit_model(fitted.training, name)
    return replace(fitted, models={name: fitted.models[name] for name in names or MODEL_NAMES})


def _training(spark, data_dir):
    from hirescope.ml.models import training_set

    return training_set(staged_postings(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of the salaried postings."""
    from hirescope.ml.features import select_features as select

    return select(processed_postings(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test membership of each salaried posting."""
    from hirescope.ml.features import split_train_test as split

    return split(select_features(spark, data_dir)).select("seq", "is_test")


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features with missing values as 'missing'."""
    from hirescope.ml.features import CATEGORICAL
    from hirescope.ml.features import impute_categories as impute

    return impute(select_features(spark, data_dir)).select("seq", *CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator feature of each posting and categorical column."""
    from hirescope.ml.features import one_hot_long

    ts = _training(spark, data_dir)
    return one_hot_long(ts.rows, ts.preparation)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with missing values as the training median."""
    from hirescope.ml.features import impute_medians as impute

    ts = _training(spark, data_dir)
    return impute(ts.rows, ts.preparation).select("seq", "experience_years", "skills_count")


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the numeric features with training statistics."""
    from hirescope.ml.features import standardize_numeric as standardize

    ts = _training(spark, data_dir)
    return standardize(ts.rows, ts.preparation).select("seq", "experience_years_z", "skills_count_z")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero feature vector entries of each salaried posting."""
    from hirescope.ml.features import assembled_long

    ts = _training(spark, data_dir)
    return assembled_long(ts.rows, ts.preparation)


def _test_predictions(spark, data_dir, name):
    from hirescope.ml.models import score

    fitted = fitted_salary_models(spark, data_dir, (name,))
    return score(fitted.models[name], fitted.training.test, name).select("seq", "salary_avg", "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions of the test rows."""
    return _test_predictions(spark, data_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-trees predictions of the test rows."""
    return _test_predictions(spark, data_dir, "gradient_boosting")


def _scored_all(spark, data_dir):
    from hirescope.ml.models import score

    fitted = fitted_salary_models(spark, data_dir)
    out = None
    for name, model in fitted.models.items():
        part = score(model, fitted.training.rows, name)
        out = part if out is None else out.unionByName(part)
    return out


def score_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of both models for every salaried posting."""
    return _scored_all(spark, data_dir).select("model", "seq", "prediction")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted salary of every salaried posting, with the actual range."""
    scored = _scored_all(spark, data_dir)
    rows = fitted_salary_models(spark, data_dir).training.rows
    bounds = rows.select(F.struct(F.min("salary_avg").alias("lo"), F.max("salary_avg").alias("hi"))).scalar()
    return scored.select(
        "model", "seq", "salary_avg", "prediction", bounds.getField("lo").alias("actual_min"), bounds.getField("hi").alias("actual_max")
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every feature of both fitted models."""
    from hirescope.ml.models import feature_importances as importances

    fitted = fitted_salary_models(spark, data_dir)
    return importances(spark, fitted.models, fitted.training.preparation)


def persist_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of both models after saving and loading them."""
    from hirescope.ml.models import load_models, save_models, score

    fitted = fitted_salary_models(spark, data_dir)
    folder = new_work_dir(spark, "models")
    save_models(fitted.models, folder)
    loaded = load_models(spark, folder)
    out = None
    for name, model in loaded.items():
        part = score(model, fitted.training.rows, name).select("model", "seq", "prediction")
        out = part if out is None else out.unionByName(part)
    return out


def _model_job_log(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/hirescope/model-jobs"


def _run_model_job(spark: SparkSession, data_dir: str) -> str:
    """Fit, evaluate and save both models; return the folder of the results."""
    from hirescope.ml.models import feature_importances as importances
    from hirescope.ml.models import persist_importances, record_job, save_models
    from hirescope.plans.train import held_out_metrics

    fitted = fitted_salary_models(spark, data_dir)
    folder = new_work_dir(spark, "training")
    save_models(fitted.models, f"{folder}/models")
    persist_importances(importances(spark, fitted.models, fitted.training.preparation), f"{folder}/importances")
    held_out_metrics(fitted).write.parquet(f"{folder}/metrics")
    record_job(spark, _model_job_log(spark), data_dir, folder)
    return folder


def train_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job's held-out metrics; models and importances are saved too."""
    return spark.read.parquet(f"{_run_model_job(spark, data_dir)}/metrics")


def salary_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and strongest features of the last saved models; without any, the model job runs first."""
    from hirescope.ml.models import last_job
    from hirescope.plans.insights import run_model_report

    model_dir = last_job(spark, _model_job_log(spark), data_dir)
    if model_dir:
        processed = staged_postings(spark, data_dir)
    else:
        model_dir, processed = _run_model_job(spark, data_dir), fitted_salary_models(spark, data_dir).processed
    title_field = load_table(spark, data_dir, "title_field")
    return run_model_report(spark, processed, title_field, new_work_dir(spark, "model-report"), model_dir)


def estimate_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest estimates for the postings without a readable salary, written as a table."""
    from hirescope.ml.models import RANDOM_FOREST
    from hirescope.ml.models import estimate_missing_salaries as estimate

    fitted = fitted_salary_models(spark, data_dir, (RANDOM_FOREST,))
    folder = new_work_dir(spark, "estimates")
    estimate(fitted.models[RANDOM_FOREST], fitted.processed, fitted.training.train).write.parquet(folder)
    return spark.read.parquet(folder)


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse both models predict held-out postings with one feature scrambled."""
    from hirescope.ml.permutation import permutation_importances as importances

    fitted = fitted_salary_models(spark, data_dir)
    return importances(fitted.models, fitted.training.test, fitted.training.preparation.skill_features)


def salary_insights(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The report job over the processed postings; lists the chart tables written.

    The models in ``model_dir``, by default those of the last finished model job on the
    same tables, add two tables. Without any models the other eight are written.
    """
    from hirescope.ml.models import last_job
    from hirescope.plans.insights import run_insights

    processed = staged_postings(spark, data_dir)
    title_field = load_table(spark, data_dir, "title_field")
    model_dir = model_dir or last_job(spark, _model_job_log(spark), data_dir)
    return run_insights(spark, processed, title_field, new_work_dir(spark, "insights"), model_dir)


def company_repost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each employer's loaded rows that are reposts of an earlier row."""
    return summaries.company_repost_rate(loaded_postings(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, commonest title and skills, remote share and median pay of each employer."""
    return employers.employer_profiles(staged_postings(spark, data_dir))


def title_experience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median required years and share asking for more than five years, per title."""
    return summaries.title_experience_profile(processed_postings(spark, data_dir))


def salary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary box statistics per collection source, compared exactly."""
    return salary_stats.salary_box(salaried_postings(spark, data_dir), "source")


def location_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per standard location against the overall mean."""
    return salary_stats.location_salary_premium(salaried_postings(spark, data_dir))
