"""Session helpers: shared storage, bounded driver reads and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (titles, skill terms, fields) the jobs read onto the
# driver to compile into expressions. Larger inputs fail with a clear message
# instead of exhausting driver memory.
MAX_DRIVER_ROWS = 20_000


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Models, importances, streaming checkpoints and lineage-cutting tables live
    under it. In local mode, when the setting is absent, a fresh folder under the
    system temporary directory is created and registered; on a cluster the setting
    is required, because a machine-local folder is not visible to other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a unique folder to the configured one.
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="hirescope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hirescope/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def bounded_rows(df: DataFrame, limit: int = MAX_DRIVER_ROWS, what: str = "table") -> list:
    """Collect a small dimension table, failing when it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to compile into expressions")
    return rows


def bounded_broadcast(df: DataFrame, limit: int = MAX_DRIVER_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``limit`` rows.

    Beyond the bound the frame is returned unhinted, so the planner (and adaptive
    execution with its runtime size statistics) picks a shuffle join instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
