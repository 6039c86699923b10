"""Writing results: versioned tables and CSV exports.

A table that a job reads and rewrites (the order master, the contact ledger, the
delivery status) is never overwritten in place. Every write goes to a new version
folder ``<root>/v=<number>-<attempt>``; Spark marks a finished write with ``_SUCCESS``,
and readers take the highest committed version. A crashed attempt leaves an unmarked
folder that readers ignore, and re-running a numbered write after it committed is a
no-op, which makes streaming micro-batches and restarted jobs idempotent.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


class VersionedTable:
    """A Parquet table whose every write is a new, atomically visible version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict[int, str]:
        fs, path, jvm = _fs(self.spark, self.root)
        if not fs.exists(path):
            return {}
        out = {}
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            number = int(name[2:].split("-")[0])
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.setdefault(number, f"{self.root}/{name}")
        return out

    def latest_version(self) -> int | None:
        versions = self._committed()
        return max(versions) if versions else None

    def path(self) -> str:
        """Folder of the latest version."""
        versions = self._committed()
        return versions[max(versions)]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given (default: latest) committed version; None when there is none or it
        holds no rows (an empty partitioned write leaves no data files)."""
        versions = self._committed()
        if not versions:
            return None
        try:
            return self.spark.read.parquet(versions[version if version is not None else max(versions)])
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def commit(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed."""
        if version in self._committed():
            return False
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:8]}")
        return True


class PartitionedTable:
    """A Parquet table whose partitions are replaced one by one.

    A small versioned table lists the folder of each partition. Replacing some writes only their rows, and
    the new list makes them visible at once; all other partitions stay where they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folders = VersionedTable(spark, f"{self.root}/partitions")

    def folders(self) -> dict[str, str]:
        listed = self._folders.read()
        return {} if listed is None else {r.value: r.folder for r in listed.collect()}

    def read(self) -> DataFrame | None:
        """All rows, or None if there are none."""
        folders = self.folders()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def replace(self, df: DataFrame, column: str, values: list[str]) -> None:
        """Let ``df`` be all rows of the partitions ``values`` of ``column``; those without rows go."""
        data = f"{self.root}/data-{uuid.uuid4().hex}"
        df.withColumn("_partition", F.col(column)).write.partitionBy("_partition").parquet(data)
        fs, path, _ = _fs(self.spark, data)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        new = {unquote(n.split("=", 1)[1]): f"{data}/{n}" for n in names}
        kept = {v: f for v, f in self.folders().items() if v not in values} | new
        self._folders.commit(self.spark.createDataFrame(list(kept.items()), "value string, folder string"),
                             (self._folders.latest_version() or 0) + 1)


class StoredLists:
    """Lists of one kind, each under its own id: storing one leaves the others as they are.

    Every list is a ``VersionedTable``, so storing it again replaces it, also by an empty one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def store(self, list_id, df: DataFrame) -> DataFrame:
        """Store ``df`` as the list ``list_id`` and return it as stored."""
        table = VersionedTable(self.spark, f"{self.root}/list={quote(str(list_id), safe='')}")
        table.commit(df, (table.latest_version() or 0) + 1)
        return table.read()

    def read(self) -> DataFrame | None:
        """All lists together, or None if none was stored."""
        fs, path, _ = _fs(self.spark, self.root)
        if not fs.exists(path):
            return None
        tables = [VersionedTable(self.spark, f"{self.root}/{s.getPath().getName()}") for s in fs.listStatus(path)]
        paths = [t.path() for t in tables if t.latest_version() is not None]
        return self.spark.read.parquet(*paths) if paths else None


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, one file per task (the exported list itself is a folder)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
