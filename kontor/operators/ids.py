"""Surrogate identity numbers without a single-partition window.

Rows are spread over hash buckets of their natural key; numbers are the
bucket's offset (running total of earlier bucket sizes, a table with one row
per bucket) plus the row's rank inside its bucket.  The result depends only
on the keys, not on how the input happened to be partitioned, so a recomputed
partition gets the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, key: list[str], id_col: str, start_after: Column | int = 0,
               buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` with distinct numbers greater than ``start_after``."""
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: a bounded broadcast and a tiny single-partition window.
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    ranked = b.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*key)))
    out = ranked.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(id_col, (start + F.col("_offset") + F.col("_rn")).cast("bigint")) \
              .drop("_bucket", "_offset", "_rn")
