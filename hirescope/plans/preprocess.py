"""The clean job: collected postings in, processed posting table out.

Steps: load with a declared schema and null tokens, deduplicate reposts (first
row wins), drop rows without title or company, then derive standard title,
salary, location, experience, skill array, skill count and company size. The job
writes the processed table, a wide copy with one 0/1 column per skill, and the
cleaning funnel counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirescope import schema
from hirescope.operators.cleaning import clean_postings, derive_columns
from hirescope.operators.skills import write_wide_skill_flags
from hirescope.operators.summaries import cleaning_funnel
from hirescope.sources.postings_io import read_postings


def preprocess_postings(loaded: DataFrame) -> DataFrame:
    """Processed postings from loaded ones (null tokens already null).

    Location frequencies are counted over exactly the clean rows, so they are
    computed from the deduplicated, complete postings before standardisation.
    """
    complete = clean_postings(loaded)
    processed = derive_columns(complete)
    return processed.select(*schema.PROCESSED_COLUMNS)


@dataclass
class PreprocessOutputs:
    processed: str
    wide: str
    funnel: str


def run_preprocess(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> PreprocessOutputs:
    """Run the clean job from a posting file to three tables under ``output_dir``.

    The processed table is written once and re-read for the wide export, so
    the cleaning plan is not evaluated twice.
    """
    loaded = read_postings(spark, input_path, fmt)
    out = PreprocessOutputs(f"{output_dir}/processed", f"{output_dir}/processed_wide", f"{output_dir}/funnel")
    preprocess_postings(loaded).write.mode("errorifexists").parquet(out.processed)
    processed = spark.read.parquet(out.processed)
    write_wide_skill_flags(processed, out.wide)
    cleaning_funnel(loaded).write.mode("errorifexists").parquet(out.funnel)
    return out
