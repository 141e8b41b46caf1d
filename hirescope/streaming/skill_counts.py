"""Skill counts kept current while collected postings arrive as a stream.

Counts follow the clean job's rules: reposts (same title, company and
description) count once, through their row with the smallest ``seq``, even when
that row arrives after a later copy. Each repost key, as a hash, keeps its current
first row (``seq`` and skills) in streaming state; when an earlier row arrives, the
operator emits the old row's skills with -1 and the new row's with +1. The
deltas are appended to a Parquet table, and the counts are their sums, so a
restart from the checkpoint neither loses nor double-counts a posting.

Calling Python costs far more than looking at a row, so keys share ``STATE_GROUPS``
groups of state: a large batch makes one call a group, not one a key.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirescope import schema
from hirescope.operators.cleaning import DEDUPE_KEYS, REQUIRED_COLUMNS, null_tokens
from hirescope.functions import decode_skills

# The state function travels to the Python workers with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_GROUPS = 1 << 14
# Repost key -> [seq, skills] of its first row, as JSON.
STATE_SCHEMA = "firsts string"
DELTA_SCHEMA = "skill string, delta long"


def _keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Track the smallest-seq row of each repost key of a group and emit skill count changes."""
    firsts = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    changed = False
    for pdf in batches:
        for repost, seq, skills in zip(pdf["key"].tolist(), pdf["seq"].tolist(), pdf["skills"].tolist()):
            old = firsts.get(repost)
            if old is not None:
                if old[0] <= seq:
                    continue
                changes.subtract(old[1])
            firsts[repost] = [seq, list(skills)]
            changes.update(firsts[repost][1])
            changed = True
    if changed:
        state.update((json.dumps(firsts),))
    rows = [(s, d) for s, d in changes.items() if d != 0]
    if rows:
        yield pd.DataFrame(rows, columns=["skill", "delta"])


def _first_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the smallest-seq row of each repost key within each Arrow batch."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ordered = batch.take(pc.sort_indices(batch, sort_keys=[("key", "ascending"), ("seq", "ascending")]))
        keys = ordered.column("key")
        yield ordered.filter(pa.concat_arrays([pa.array([True]), pc.not_equal(keys[1:], keys[:-1])]))


def skill_deltas(raw: DataFrame) -> DataFrame:
    """Streaming skill count changes from a stream of collected posting rows.

    Before the shuffle to the per-key state, each input batch keeps only the
    first row of every repost key it holds (a stateless map-side combine), so a
    key repeated in a third of a micro-batch sends one row per batch, not all.
    """
    rows = null_tokens(raw).dropna(subset=list(REQUIRED_COLUMNS))
    key = F.sha2(F.to_json(F.struct(*DEDUPE_KEYS)), 256).alias("key")
    keyed = rows.select(key, "seq", decode_skills(F.col("skills")).alias("skills"))
    combined = keyed.mapInArrow(_first_per_key, keyed.schema)
    grouped = combined.withColumn("state_group", F.pmod(F.xxhash64("key"), F.lit(STATE_GROUPS)))
    return grouped.groupBy("state_group").applyInPandasWithState(
        _keep_first, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_skill_count_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int = 100
):
    """Start (or resume) the stream from Parquet files in ``source`` into ``table``."""
    raw = spark.readStream.schema(schema.RAW_POSTINGS).option("maxFilesPerTrigger", max_files).parquet(source)
    writer = (
        skill_deltas(raw)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_skill_counts(spark: SparkSession, table: str) -> DataFrame:
    """Skill counts as of the last committed micro-batch: the sums of the deltas."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(table)
    counts = deltas.groupBy("skill").agg(F.sum("delta").cast("long").alias("n"))
    return counts.filter(F.col("n") > 0)
