"""Versioned table sets in shared storage, for jobs that update stored tables.

Each commit writes every table of the set into a new version folder and then a
commit marker. Readers take the newest marked version, so a job stopped in the
middle of a commit leaves the previous version in force, and a rerun simply
writes the next version. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v-(\d{6})$")
MARKER = "_committed"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[tuple[int, bool]]:
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        out = []
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m:
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
                out.append((int(m.group(1)), bool(fs.exists(marker))))
        return sorted(out)

    def current_version(self) -> int | None:
        committed = [v for v, ok in self._versions() if ok]
        return committed[-1] if committed else None

    def read(self, name: str) -> DataFrame | None:
        """The table ``name`` of the newest committed version, or None."""
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v-{version:06d}/{name}")

    def commit(self, tables: dict, version: int | None = None) -> int:
        """Write ``tables`` as the next version, or as ``version``, and mark it committed.

        A value may also be a function of the paths written so far, returning
        the frame to write; later tables can so be derived from earlier ones
        after they are stored, instead of recomputing their plans.
        """
        version = version or max([v for v, _ in self._versions()], default=0) + 1
        folder = f"{self.root}/v-{version:06d}"
        written: dict[str, str] = {}
        for name, df in tables.items():
            if callable(df):
                df = df(written)
            written[name] = f"{folder}/{name}"
            df.write.mode("errorifexists").parquet(written[name])
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.parquet(f"{folder}/{MARKER}")
        return version

    def commit_buckets(self, tables: dict, touched: list[int], whole: dict | None = None) -> int:
        """Write the rows of the ``touched`` buckets as the next version; others stay as they are.

        Each of ``tables`` has a column ``bucket`` and holds all rows of each touched bucket. The
        version also notes which version each bucket was last written in. ``whole`` has small
        tables that are written as they are.
        """
        current = self.read("buckets")
        known = {} if current is None else {r.bucket: r.version for r in current.collect()}
        version = max([v for v, _ in self._versions()], default=0) + 1
        rows = sorted((known | dict.fromkeys(touched, version)).items())
        written: dict[str, str] = {}
        for name, df in tables.items():
            df = df(written) if callable(df) else df
            written[name] = f"{self.root}/v-{version:06d}/{name}"
            df.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(written[name])
        buckets = self.spark.createDataFrame(rows, "bucket int, version int")
        return self.commit({"buckets": buckets} | (whole or {}), version)

    def read_buckets(self, name: str, only: list[int] | None = None) -> DataFrame | None:
        """The table ``name`` over all buckets, or ``only`` some; None when none of them is stored."""
        current = self.read("buckets")
        rows = [] if current is None else current.collect()
        folders = [
            f"{self.root}/v-{r.version:06d}/{name}/bucket={r.bucket}" for r in rows if only is None or r.bucket in only
        ]
        return self.spark.read.parquet(*folders) if folders else None

    def staging_path(self) -> str:
        """A new folder for input staged by one run; not a version."""
        return f"{self.root}/staging-{uuid.uuid4().hex[:12]}"

    def remove_staging(self, path: str) -> None:
        """Remove a staging folder made by ``staging_path`` in this run."""
        if not path.startswith(f"{self.root}/staging-"):
            raise ValueError(f"{path} is not a staging folder of this store")
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
