"""The clean job kept current as collected rows arrive in batches.

Collected rows land as Parquet files; a file stream hands each micro-batch to
``apply_batch``, which merges the new rows into the stored clean state:

* reposts are resolved across batches: a key's row with the smallest ``seq``
  wins, also when it arrives after a later copy (the later one is removed);
  only stored rows sharing a key with the batch are deduplicated again;
* location frequencies are recounted over the merged clean rows, so earlier
  rows switch to their raw location once it becomes frequent;
* all other derived columns depend on their row alone: they are derived once, when a
  row arrives, and stored with the clean rows.

Each merge writes a new version of the stored tables and then its commit
marker. A batch replayed after a restart gives the same tables again, so no batch
is lost or counted twice, also when the stream starts over with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from functools import reduce

from pyspark.sql import functions as F

from hirescope import schema
from hirescope.operators.cleaning import (
    DEDUPE_KEYS,
    clean_postings,
    dedupe_postings,
    derive_own_columns,
    null_tokens,
    standardize_locations,
)
from hirescope.plans.store import VersionedStore

PROCESSED_KEY_COLUMNS = [
    "seq",
    "standardized_title",
    "salary_low",
    "salary_avg",
    "standardized_location",
    "experience_years",
    "skills_count",
    "company_size",
]


def merge_clean(current: DataFrame, incoming_clean: DataFrame, keys=DEDUPE_KEYS) -> DataFrame:
    """Stored clean rows updated with a batch of clean rows; smallest seq per key wins.

    Only the stored rows whose repost key occurs in the batch are deduplicated
    again, together with the batch. The rest pass through a null-safe anti join
    against the batch's keys, which adaptive execution broadcasts when the batch
    is small, so a small batch costs a scan and a write of the stored rows but
    no shuffle of them.
    """
    batch_keys = incoming_clean.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)])
    untouched = current.join(batch_keys, same_key, "left_anti")
    touched = current.join(batch_keys, same_key, "left_semi")
    return untouched.unionByName(dedupe_postings(touched.unionByName(incoming_clean)))


class IncrementalCleaner:
    """Stored clean state under ``root``: clean rows and processed rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def apply_batch(self, batch: DataFrame) -> None:
        """Merge one batch of collected rows; merging it again changes nothing."""
        incoming = derive_own_columns(clean_postings(null_tokens(batch.select(*schema.RAW_COLUMNS))))
        current = self.store.read("clean")
        merged = incoming if current is None else merge_clean(current, incoming)
        spark = self.spark
        self.store.commit(
            {
                "clean": merged,
                "processed": lambda paths: standardize_locations(spark.read.parquet(paths["clean"])).select(
                    *schema.PROCESSED_COLUMNS
                ),
            }
        )

    def processed(self) -> DataFrame | None:
        """The current processed posting table, or None before the first batch."""
        return self.store.read("processed")


def run_incremental_clean(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int = 1):
    """Process every batch file that has landed in ``source`` and stop.

    One file per micro-batch by default, so each landed batch is merged on its
    own; the stream can also run continuously with another trigger.
    """
    cleaner = IncrementalCleaner(spark, root)
    raw = spark.readStream.schema(schema.RAW_POSTINGS).option("maxFilesPerTrigger", max_files).parquet(source)
    query = (
        raw.writeStream.foreachBatch(lambda df, _: cleaner.apply_batch(df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return cleaner

