"""Reading the raw input tables of the tool from one folder of Parquet files.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers never cast: text
columns stay text as the services delivered them, and typing happens in the operators
with ``try_`` functions so a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
TABLES = (
    "shop_accounts", "upload_files", "column_maps", "order_uploads", "segment_files",
    "segment_rows", "message_lists", "message_rows", "send_replies", "gateway_polls",
    "traffic_rows", "contact_ledger",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).order_uploads``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def stream_source(spark: SparkSession, source: str) -> str:
    """Path a file stream can watch: a landing folder as it is; a single file as a glob
    (file streams watch folders or globs, not single files)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return source + "*"
    return source


def stream_reader(spark: SparkSession, source: str, files_per_trigger: int | None = None):
    """A Parquet stream reader with the schema of the files already in ``source``."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader
