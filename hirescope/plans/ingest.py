"""The collect job: stored board pages and API responses to one posting table.

Pages and responses are read with declared schemas, turned into postings with
tagged skills (``sources.board``, ``sources.api``), unioned with board rows
first, numbered and written as CSV and JSON Lines for the clean job. Only numbering
moves rows: a sort of the stored postings, which are much smaller than their pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schema
from hirescope.plans.store import VersionedStore
from hirescope.sources.api import flatten_api_postings
from hirescope.sources.board import extract_board_cards
from hirescope.sources.postings_io import write_postings_csv, write_postings_json

BOARD, API = "board", "api"
# Larger dictionaries are joined to the texts instead of compiled into an expression.
MAX_EXPRESSION_TERMS = 2000
UNION_COLUMNS = ["source", "page_id", "position"] + schema.EXTRACTED_FIELDS


def skill_terms(terms_table: DataFrame, limit: int = MAX_EXPRESSION_TERMS) -> list[str] | DataFrame:
    """The dictionary for ``tag_skills``: a list of up to ``limit`` terms, or the table itself."""
    terms = terms_table.select("term").dropna()
    rows = terms.limit(limit + 1).collect()
    return terms if len(rows) > limit else sorted(r.term for r in rows)


def union_sources(board: DataFrame, api: DataFrame) -> DataFrame:
    """Bag union of board-card rows and API-item rows, matched by column name."""
    b = board.withColumn("source", F.lit(BOARD)).select(*UNION_COLUMNS)
    a = api.withColumn("source", F.lit(API)).select(*UNION_COLUMNS)
    return b.unionByName(a)


def number_postings(postings: DataFrame) -> DataFrame:
    """Add ``seq``: unique, board before API rows, then by page and position, of any size.

    Numbers follow a global sort, for which Spark reads its input twice; give it stored rows.
    """
    order = [F.col("source") != BOARD, "page_id", "position"]
    return postings.orderBy(*order).select(F.monotonically_increasing_id().alias("seq"), "*")


def ingest_postings(pages: DataFrame, responses: DataFrame, terms: Sequence[str] | DataFrame) -> DataFrame:
    """One posting per card and API item, numbered by ``seq``; missing values null."""
    unioned = union_sources(extract_board_cards(pages, terms), flatten_api_postings(responses, terms))
    return number_postings(unioned).select(*schema.INGESTED_COLUMNS)


def page_yield(pages: DataFrame, responses: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings found per stored page and response; 0 for pages that gave none."""
    found = postings.groupBy("source", "page_id").agg(F.count(F.lit(1)).alias("_n"))
    inputs = pages.select(F.lit(BOARD).alias("source"), "page_id", "fetched_at", F.lit(None).cast("int").alias("status")).unionByName(
        responses.select(F.lit(API).alias("source"), "page_id", "fetched_at", F.col("status").cast("int"))
    )
    joined = inputs.join(found, ["source", "page_id"], "left")
    return joined.select("source", "page_id", "fetched_at", "status", F.coalesce("_n", F.lit(0)).cast("long").alias("n_postings"))


def with_fetch_time(postings: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Postings with the fetch time of their page or response."""
    times = pages.select(F.lit(BOARD).alias("source"), "page_id", "fetched_at").unionByName(
        responses.select(F.lit(API).alias("source"), "page_id", "fetched_at")
    )
    return postings.join(times, ["source", "page_id"], "left")


UPSERT_BUCKETS = 64
# Columns of the merged posting table besides its key and fetch statistics.
UPSERT_VALUES = ["job_title", "company", "location", "salary", "description", "skills", "posted_date", "url"]


def upsert_state(fetched: DataFrame) -> DataFrame:
    """Per (source, job_id): latest values, first and last fetch, rows seen.

    "Latest" is the greatest (fetched_at, page_id, -position); the winning
    row is chosen by ``max_by`` over that ordering key, which combines map-side,
    so a job id seen on a third of all pages does not overload one task.
    """
    keyed = fetched.filter(F.col("job_id").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("neg_position"))
    return keyed.groupBy("source", "job_id").agg(
        F.max_by(F.struct(*UPSERT_VALUES), order).alias("_v"),
        F.max(order).alias("_latest"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("times_seen"),
    )


def merge_upsert_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two upsert states key by key; associative and commutative."""
    both = current.unionByName(incoming)
    return both.groupBy("source", "job_id").agg(
        F.max_by(F.col("_v"), F.col("_latest")).alias("_v"),
        F.max("_latest").alias("_latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").cast("long").alias("times_seen"),
    )


def upsert_view(state: DataFrame) -> DataFrame:
    """The posting table of an upsert state, in output column order."""
    return state.select("source", "job_id", *[F.col(f"_v.{c}").alias(c) for c in UPSERT_VALUES], "first_seen", "last_seen", "times_seen")


def upsert_run(spark: SparkSession, store: str, fetched: DataFrame) -> DataFrame:
    """Merge one collection run into the posting table stored under ``store``.

    The store keeps the merged state and the (source, page_id) pairs already
    merged. Rows of pages merged before are skipped, so rerunning a run changes
    nothing; new pages are folded in. Postings are spread over hash buckets, and only
    the buckets that the run touches are written. Each run writes a new version and then
    a pointer to it, so a stopped run leaves the previous version in force.
    """
    versions = VersionedStore(spark, store)
    # The run is staged once, so extraction is not repeated for the state and
    # the page list; the staging folder is made and removed by this run.
    staging = versions.staging_path()
    fetched.write.parquet(staging)
    fetched = spark.read.parquet(staging)
    seen = versions.read("pages")
    run_pages = fetched.select("source", "page_id").distinct()
    if seen is not None:
        fresh_pages = run_pages.join(seen, ["source", "page_id"], "left_anti")
        fetched = fetched.join(fresh_pages, ["source", "page_id"], "left_semi")
        run_pages = fresh_pages
    bucket = F.pmod(F.xxhash64("source", "job_id"), F.lit(UPSERT_BUCKETS)).cast("int")
    touched = [r.bucket for r in fetched.dropna(subset=["job_id"]).select(bucket.alias("bucket")).distinct().collect()]
    current = versions.read_buckets("state", touched)
    incoming = upsert_state(fetched)
    state = incoming if current is None else merge_upsert_states(current, incoming)
    pages_seen = run_pages if seen is None else seen.unionByName(run_pages)
    versions.commit_buckets({"state": state.withColumn("bucket", bucket)}, touched, {"pages": pages_seen})
    versions.remove_staging(staging)
    stored = versions.read_buckets("state")
    return upsert_view(upsert_state(fetched.limit(0)) if stored is None else stored)


@dataclass
class IngestOutputs:
    csv: str
    json: str


def run_ingest(spark: SparkSession, pages: DataFrame, responses: DataFrame, terms: Sequence[str] | DataFrame, output_dir: str) -> IngestOutputs:
    """Run the collect job and write the posting table as CSV and JSON Lines."""
    out = IngestOutputs(f"{output_dir}/postings_csv", f"{output_dir}/postings_json")
    collected, staged = f"{output_dir}/collected", f"{output_dir}/postings_parquet"
    unioned = union_sources(extract_board_cards(pages, terms), flatten_api_postings(responses, terms))
    unioned.write.mode("errorifexists").parquet(collected)
    postings = number_postings(spark.read.parquet(collected)).select(*schema.INGESTED_COLUMNS)
    postings.write.mode("errorifexists").parquet(staged)
    table = spark.read.parquet(staged)
    write_postings_csv(table, out.csv)
    write_postings_json(table, out.json)
    return out

