"""Running a Python text function over the rows of a table in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_STEP = 256
BYTES_PER_BATCH = str(16 * 2**20)
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let no Arrow batch grow beyond 16 MB, unless the session sets its own bound.

    Batches hold 10,000 rows by default, which is too much when texts are very long.
    """
    if int(spark.conf.get(_BATCH_BYTES, str(2**31 - 1))) >= 2**31 - 1:
        spark.conf.set(_BATCH_BYTES, BYTES_PER_BATCH)


def steps(batches: Iterable[pa.RecordBatch], rows: int = ROWS_PER_STEP) -> Iterator[list[list]]:
    """The rows of Arrow batches as lists of column values, a few hundred rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def map_rows(df: DataFrame, columns: list[Column | str], schema: pa.Schema,
             make: Callable[[], Callable[..., Iterable]]) -> DataFrame:
    """Apply a function to ``columns``, given and returned as lists, one list per column.

    ``make`` runs once per task and returns the function, so that it can load its tables.
    Columns of ``df`` that are not named never reach Python.
    """
    from pyspark.sql.pandas.types import from_arrow_schema

    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for values in steps(batches):
            yield record_batch(work(*values), schema)

    return df.select(*columns).mapInArrow(run, from_arrow_schema(schema))


def map_steps(df: DataFrame, columns: list[Column | str], schema: pa.Schema,
              work: Callable[[Iterator[list[list]]], Iterator[Iterable]]) -> DataFrame:
    """Apply a generator to the rows of each task, for results that sum up many rows.

    ``work`` takes the steps of a task, each a list of column values, and yields lists of column values.
    """
    from pyspark.sql.pandas.types import from_arrow_schema

    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in work(steps(batches)):
            yield record_batch(values, schema)

    return df.select(*columns).mapInArrow(run, from_arrow_schema(schema))


def replace_texts(df: DataFrame, text: str, make: Callable[[], Callable[[str], str]]) -> DataFrame:
    """``df`` with ``make()(value)`` in the column ``text``; null stays null. No other column is decoded."""
    return _map_text(df, text, make, lambda batch, at, new: batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.types[at])))


def keep_texts(df: DataFrame, text: str, make: Callable[[], Callable[[str], bool]]) -> DataFrame:
    """The rows of ``df`` for which ``make()(value)`` of the column ``text`` is true; rows with a null text stay."""
    return _map_text(df, text, make, lambda batch, at, keep: batch.filter(pa.array([k is not False for k in keep])))


def _map_text(df: DataFrame, text: str, make: Callable, merge: Callable) -> DataFrame:
    bound_batches(df.sparkSession)
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(start, ROWS_PER_STEP)
                yield merge(part, at, [None if t is None else work(t) for t in part.column(at).to_pylist()])

    return df.mapInArrow(run, df.schema)
