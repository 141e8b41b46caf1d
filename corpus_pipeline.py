"""From raw documents to encoded training text.

Toxic documents go first, then exact copies, near copies and documents that hold
benchmark passages. What is left is encoded into pieces. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import catalog, decontamination, exact_dedup, near_dedup, piece_codec, toxicity
from hirescope.session import load_table, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents graded toxic by a model fitted on the labelled ones."""
    model = toxicity.fit_severity(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark text."""
    return decontamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text into piece ids to train on, with digests of the ids and of what they decode to."""
    return piece_codec.piece_digests(docs, catalog.tokenizer_file("piece_bpe_32k.model"), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
