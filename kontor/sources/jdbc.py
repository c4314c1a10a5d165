"""Relational warehouse tables over JDBC (any driver on the classpath).

Reads use a fetch size so the driver streams rows in chunks instead of
loading a whole table, and can be split on a numeric column into parallel
range reads; writes go in batches.  Table and column names are passed as
options, never interpolated into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 1_000
BATCH_SIZE = 1_000


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               fetch_size: int = FETCH_SIZE, split_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """A warehouse table as a DataFrame; optionally read in ``partitions`` ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column is not None:
        reader = (reader.option("partitionColumn", split_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 1)))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = BATCH_SIZE) -> None:
    """Write a DataFrame to a warehouse table in batches of ``batch_size`` rows."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def column_names(spark: SparkSession, url: str, table: str,
                 properties: dict | None = None) -> list[str]:
    """Column names of a warehouse table, from its schema alone (no rows are read)."""
    return read_table(spark, url, table, properties).columns
