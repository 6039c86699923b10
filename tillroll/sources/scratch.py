"""Intermediate tables of a job, kept in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


class Scratch:
    """Tables that one job stores to read them again, so that a lost executor costs no more than
    the step it worked on.

    They lie in a new folder under ``spark.checkpoint.dir``. Storing a name again replaces the
    table once the new one is complete, so the new one may be computed from the old one.
    What is left goes when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/tillroll-{uuid.uuid4().hex}"
        self._paths: dict[str, str] = {}
        folder = self._path(self.root)
        self._fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Compute ``df`` now and return it as stored."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove stored tables that nothing reads any more."""
        for name in names:
            if name in self._paths:
                self._fs.delete(self._path(self._paths.pop(name)), True)
