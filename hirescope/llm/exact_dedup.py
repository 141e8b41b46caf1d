"""Exact duplicates: equal texts, grouped by a 128-bit content hash.

Only the ids and hashes of all documents are shuffled. Texts travel only for
hashes that occur more than once; there the bytes themselves are compared, so
two texts that merely share a hash stay apart.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import id_and_text, lower_ascii, map_texts, raw_sha256, without_rows
from hirescope.session import ensure_checkpoint_dir


def _hash_batch(batch: pa.RecordBatch) -> dict:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    # bytes.lower() changes A-Z only.
    return {
        "doc_id": batch.column("doc_id"),
        "raw_sha256": [hashlib.sha256(t).digest() for t in texts],
        "text_sha256": [hashlib.sha256(t.lower()).hexdigest() for t in texts],
    }


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when their bytes are, after lower-casing A-Z. The document
    with the largest id stays. A null text counts as empty, so all empty texts
    form one group. Rows that repeat an id and a text count towards ``group_size``
    and stay or go together; a row without an id never outlives one that has one.

    Columns: ``doc_id``, ``keep_id`` (the document that stays), ``group_size``,
    ``kept``, ``text_sha256`` (of the lower-cased text).
    """
    return _grouped(docs).drop("raw_sha256")


def _grouped(docs: DataFrame) -> DataFrame:
    """``exact_duplicates`` and the hash of each text as it is."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs)
    hashed = map_texts(texts, _hash_batch, "doc_id long, raw_sha256 binary, text_sha256 string").checkpoint()
    content_hash = F.substring("text_sha256", 1, 32)
    shared = (
        hashed.groupBy(content_hash.alias("content_hash")).count().filter("count > 1").select("content_hash")
    )
    suspects = hashed.withColumn("content_hash", content_hash).join(shared, "content_hash", "left_semi")
    # Grouping by the text itself compares the bytes. Copies collapse within
    # each task, so a group of any size sends one text per task.
    groups = (
        texts.withColumn("raw_sha256", raw_sha256(F.col("text")))
        .join(suspects.distinct(), ["doc_id", "raw_sha256"])
        .groupBy("text_sha256", lower_ascii(F.col("text")).alias("text"))
        .agg(F.max("doc_id").alias("group_keep"), F.count("*").alias("copies"))
        .drop("text")
    )
    keep_id = F.coalesce("group_keep", "doc_id")
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
        "text_sha256",
        "raw_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that equal one with a larger id.

    Rows without an id can't be compared and stay.
    """
    return without_rows(docs, _grouped(docs).filter("not kept and doc_id is not null"))
