"""Corpus queries over a folder of tables.

Each function takes a Spark session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``pages``, one Parquet table each. Model files of public
tokenizers come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    byte_codec,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    passage_dedup,
    piece_codec,
    secret_scan,
    toxicity,
)
from hirescope.session import load_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return (pathlib.Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    found = decontamination.find_contamination(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"), 10
    )
    return found.drop("spans")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each stored web page, learned from the documents' languages."""
    model = language_id.fit_trigrams(load_table(spark, data_dir, "documents"))
    return language_id.identify_languages(load_table(spark, data_dir, "pages"), model)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document, learned from the labelled ones."""
    docs = load_table(spark, data_dir, "documents")
    return toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, load_table(spark, data_dir, "labels")))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded into pieces and decoded again, as digests."""
    return piece_codec.piece_digests(load_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def byte_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded by byte pairs and decoded again, as digests."""
    return byte_codec.byte_digests(load_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when repeated passages of 100 bytes go."""
    return passage_dedup.drop_repeated_passages(load_table(spark, data_dir, "documents"), with_text=False)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without later copies of runs of two or more lines and of lines of 50 or more words."""
    return line_dedup.drop_repeated_lines(load_table(spark, data_dir, "documents"), 2, 50)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of each document, by shingles of four words."""
    return near_dedup.near_duplicates(load_table(spark, data_dir, "documents"), 4)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and encoded keys in each document."""
    return secret_scan.scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
