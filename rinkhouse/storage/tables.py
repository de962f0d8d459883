"""Stored tables on a shared file system.

A table lives in a folder of versions, ``<root>/v=<n>/``.  A write always goes
to a new version and the table moves to it only once the write job finished
and a ``_COMMITTED`` marker was written after it, so a failed write never
loses the old table and a reader never sees a half-written one.  File-system calls go
through Hadoop's ``FileSystem`` so the same code runs on HDFS, object stores
and local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.session import fresh_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if there is no folder."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


COMMIT_MARKER = "_COMMITTED"


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def mark_committed(spark: SparkSession, path: str) -> None:
    write_text(spark, f"{path}/{COMMIT_MARKER}", "")


class VersionedTable:
    """A table whose every write is a new committed version.

    Each attempt at version ``n`` writes a folder of its own,
    ``v=<n>-<attempt>``, and nothing is ever overwritten or removed: an attempt
    that failed part-way is left without a commit marker and ignored, and a
    retry writes a new attempt folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Version number to the folder of its first committed attempt."""
        out: dict[int, str] = {}
        for name in sorted(list_dirs(self.spark, self.root)):
            if name.startswith("v=") and is_committed(self.spark, f"{self.root}/{name}"):
                out.setdefault(int(name[2:].split("-")[0]), f"{self.root}/{name}")
        return out

    def versions(self) -> list[int]:
        return sorted(self.committed())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        """Folder of a committed version."""
        return self.committed()[version]

    def new_attempt(self, version: int) -> str:
        return f"{self.root}/v={version:06d}-{uuid.uuid4().hex[:12]}"

    def read(self, schema=None) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None, partition_by: Sequence[str] = (),
              sort_by: Sequence[str] = (), arrange: bool = True) -> int:
        """Write ``df`` as a new version (default: one past the current) and return it.

        With ``arrange`` false the rows are written as they come (reports, staging).
        """
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        out = df
        if arrange and (partition_by or sort_by):
            # Range partitioning on (partition, sort) columns spreads one large
            # partition value over many tasks while each task writes a sorted,
            # contiguous slice into few partition folders.
            out = out.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
        w = out.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        target = self.new_attempt(version)
        w.parquet(target)
        mark_committed(self.spark, target)
        return version
