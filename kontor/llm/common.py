"""Helpers shared by the corpus operators: tables between steps, small Arrow slices, words."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.session import new_work_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# bytes.split() without arguments cuts at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


# Where the tables between steps are noted while a caller means to remove them.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_tables(paths: list[str]) -> Iterator[None]:
    """Add the folder of every table that ``materialize`` writes meanwhile to ``paths``."""
    before = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(before)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete noted tables, which nothing may read any more, and forget them."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices small enough to turn into Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    # Every word begins after white space or at the start, so drop all but first letters.
    words = F.filter(F.split(text, GAP_PATTERN), lambda w: w != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("bigint")
