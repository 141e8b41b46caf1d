"""The collect job as a continuous stream of stored pages and API responses.

Pages and responses land as Parquet files in two folders. Each folder is read as
a file stream with its declared schema, turned into postings exactly as the
batch collect job does, and appended to a Parquet posting table. Extraction is
per row, so late pages need no watermark; the checkpoint of each stream records
which files were processed, and the file sink commits each micro-batch once, so
a stop and restart neither loses nor repeats a page.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from hirescope import schema
from hirescope.plans.ingest import API, BOARD, UNION_COLUMNS
from hirescope.session import bounded_rows
from hirescope.sources.api import flatten_api_postings
from hirescope.sources.board import extract_board_cards

STREAM_COLUMNS = UNION_COLUMNS


@dataclass
class CollectStreamPaths:
    pages: str
    responses: str
    table: str
    checkpoint: str


def board_postings_stream(spark: SparkSession, folder: str, terms: Sequence[str], max_files: int = 100) -> DataFrame:
    pages = spark.readStream.schema(schema.BOARD_PAGES).option("maxFilesPerTrigger", max_files).parquet(folder)
    return extract_board_cards(pages, terms).withColumn("source", F.lit(BOARD)).select(*STREAM_COLUMNS)


def api_postings_stream(spark: SparkSession, folder: str, terms: Sequence[str], max_files: int = 100) -> DataFrame:
    responses = spark.readStream.schema(schema.API_RESPONSES).option("maxFilesPerTrigger", max_files).parquet(folder)
    return flatten_api_postings(responses, terms).withColumn("source", F.lit(API)).select(*STREAM_COLUMNS)


def run_collect_stream(
    spark: SparkSession, paths: CollectStreamPaths, terms: Sequence[str] | DataFrame, available_now: bool = True
):
    """Start (or resume) both streams; with ``available_now`` process what has landed and stop.

    Returns the started queries. Board and API rows go to ``table/board`` and
    ``table/api``, each with its own checkpoint. A stream takes its terms as a list, so a
    dictionary table must be small enough for one.
    """
    if isinstance(terms, DataFrame):
        terms = [r.term for r in bounded_rows(terms, what="skill dictionary of a stream")]
    queries = []
    for name, stream in (
        (BOARD, board_postings_stream(spark, paths.pages, terms)),
        (API, api_postings_stream(spark, paths.responses, terms)),
    ):
        writer = (
            stream.writeStream.format("parquet")
            .option("path", f"{paths.table}/{name}")
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def collected_postings(spark: SparkSession, table: str) -> DataFrame:
    """The posting table written by the collect stream so far."""
    parts = [spark.read.schema(_stream_schema(spark)).parquet(f"{table}/{name}") for name in (BOARD, API)]
    return parts[0].unionByName(parts[1])


def _stream_schema(spark: SparkSession) -> StructType:
    fields = [StructField("source", StringType()), StructField("page_id", LongType()), StructField("position", IntegerType())]
    fields += [
        StructField(c, ArrayType(StringType()) if c == "skills" else StringType()) for c in schema.EXTRACTED_FIELDS
    ]
    return StructType(fields)
