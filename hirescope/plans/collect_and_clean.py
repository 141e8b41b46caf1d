"""Both jobs in one: stored pages and responses to processed postings.

The pages are parsed once, into a stored table of collected postings. From there the clean
job's own steps follow. Its row counts are observed while the rows pass, so that no step runs
again for the funnel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope import schema
from hirescope.operators.cleaning import dedupe_postings, derive_columns, drop_incomplete, null_tokens
from hirescope.plans.ingest import BOARD, UNION_COLUMNS, page_yield, union_sources
from hirescope.sources.api import flatten_api_postings
from hirescope.sources.board import extract_board_cards

OUTPUT_COLUMNS = UNION_COLUMNS + [f.name for f in schema.DERIVED_COLUMNS.fields]


@dataclass
class CollectedAndCleaned:
    """The folders of the output tables."""

    processed: str
    set_aside: str
    funnel: str


def collect_and_clean(
    spark: SparkSession, pages: DataFrame, responses: DataFrame, terms: Sequence[str] | DataFrame, output_dir: str
) -> CollectedAndCleaned:
    """Write the processed postings, the pages that gave none, and the funnel counts.

    Of postings with equal title, company and description the first one stays: board before
    API, then by page and position.
    """
    out = CollectedAndCleaned(*(f"{output_dir}/{name}" for name in ("processed", "set_aside", "funnel")))
    collected, complete = f"{output_dir}/collected", f"{output_dir}/complete"
    union_sources(extract_board_cards(pages, terms), flatten_api_postings(responses, terms)).write.parquet(collected)
    postings = spark.read.parquet(collected)
    page_yield(pages, responses, postings).filter("n_postings = 0").drop("n_postings").write.parquet(out.set_aside)

    loaded, distinct, whole, salaried = (Observation() for _ in range(4))
    count = F.count(F.lit(1)).alias("n")
    order = F.struct(F.col("source") != BOARD, "page_id", "position")
    first = dedupe_postings(null_tokens(postings).observe(loaded, count).withColumn("seq", order)).drop("seq")
    drop_incomplete(first.observe(distinct, count)).observe(whole, count).write.parquet(complete)

    numbered = spark.read.parquet(complete).withColumn("seq", F.concat_ws(":", "source", "page_id", "position"))
    processed = derive_columns(numbered).select(*OUTPUT_COLUMNS)
    processed.observe(salaried, F.count("salary_avg").alias("n")).write.parquet(out.processed)
    counts = [o.get["n"] for o in (loaded, distinct, whole, salaried)]
    names = ["n_loaded", "n_deduplicated", "n_complete", "n_salaried"]
    spark.createDataFrame([counts], ", ".join(f"{n} long" for n in names)).write.parquet(out.funnel)
    return out
