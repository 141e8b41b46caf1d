"""The history of each posting: what it said, and from when to when.

Every fetch of a posting is a sighting. A version is a longest run of successive sightings
with equal values. The store keeps all sightings, as one that arrives late may fall between
two others and split the version they made. Postings are spread over hash buckets, and a run
writes only the buckets that its postings fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.plans.store import VersionedStore

KEY = ["source", "job_id"]
VALUES = ["job_title", "company", "location", "salary", "description"]
HISTORY_COLUMNS = [*KEY, "version", *VALUES, "valid_from", "valid_to"]
BUCKETS = 64
_DAY_MICROS = 86_400_000_000


def sightings(fetched: DataFrame) -> DataFrame:
    """One row per posting and fetch time; rows without a job id are left out.

    Of several at the same time the one of the larger page, then of the smaller position,
    counts. Applying this again, or to a union of its results, changes nothing.
    """
    order = F.struct("page_id", (-F.col("position")).alias("p"))
    columns = [*VALUES, "page_id", "position"]
    seen = fetched.dropna(subset=["job_id"]).groupBy(*KEY, "fetched_at").agg(F.max_by(F.struct(*columns), order).alias("v"))
    return seen.select(*KEY, "fetched_at", *(F.col(f"v.{c}").alias(c) for c in columns))


def posting_versions(seen: DataFrame) -> DataFrame:
    """The versions of each posting, from its ``sightings``.

    Sightings are compared day by day, and then the last one of a day with the first one of
    the next day that has any. So a posting that is seen everywhere, or an id that many
    postings share, is spread over as many tasks as it has days.
    """
    day = F.floor(F.unix_micros("fetched_at") / _DAY_MICROS).alias("day")
    rows = seen.select(*KEY, day, "fetched_at", F.struct(*VALUES).alias("values"))
    ends = rows.groupBy(*KEY, "day").agg(
        F.min_by("values", "fetched_at").alias("opening"), F.max_by("values", "fetched_at").alias("closing")
    )
    by_day = Window.partitionBy(*KEY).orderBy("day")
    carried = ends.select(*KEY, "day", F.lag("closing").over(by_day).alias("carried"))
    within = Window.partitionBy(*KEY, "day").orderBy("fetched_at")
    before = F.coalesce(F.lag("values").over(within), F.col("carried"))
    compared = rows.join(carried, [*KEY, "day"]).withColumn("before", before)
    # The values are a struct, null only where there is no earlier sighting.
    starts = compared.filter(F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before")))

    counts = starts.groupBy(*KEY, "day").agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"))
    earlier = F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = counts.select(*KEY, "day", earlier.alias("earlier"), F.lead("first").over(by_day).alias("next_day"))
    return starts.join(placed, [*KEY, "day"]).select(
        *KEY,
        (F.col("earlier") + F.row_number().over(within)).cast("int").alias("version"),
        "values.*",
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(within), "next_day").alias("valid_to"),
    )


def merge_history(spark: SparkSession, root: str, fetched: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge one collection run into the history stored under ``root`` and return all of it.

    ``fetched`` has collected postings with ``fetched_at``. Runs may come in any order and
    again: the history depends only on the sightings of all runs together. ``buckets`` must
    stay the same for a store.
    """
    store = VersionedStore(spark, root)
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")
    staging = store.staging_path()
    sightings(fetched).withColumn("bucket", bucket).write.parquet(staging)
    new = spark.read.parquet(staging)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    stored = store.read_buckets("sightings", touched)
    columns = [c for c in new.columns if c != "bucket"]
    seen = new.select(columns) if stored is None else sightings(stored.select(columns).unionByName(new.select(columns)))

    def versions(written: dict[str, str]) -> DataFrame:
        return posting_versions(spark.read.parquet(written["sightings"])).withColumn("bucket", bucket)

    if touched:
        store.commit_buckets({"sightings": seen.withColumn("bucket", bucket), "history": versions}, touched)
    store.remove_staging(staging)
    history = store.read_buckets("history")
    nothing = posting_versions(sightings(fetched.limit(0)))
    return (nothing if history is None else history).select(HISTORY_COLUMNS)
