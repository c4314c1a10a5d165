"""As-of joins of two large tables: each row with the latest earlier event of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.scans import DAY_MS, chunk_of


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], time: str, event_time: str,
                  chunk_ms: int = DAY_MS) -> DataFrame:
    """Adds ``event_time`` of the key's latest event strictly before each row's ``time`` (bigint), or null.

    Both tables are laid in one time line per key, cut into chunks; a window carries the latest
    event forward inside each chunk, and one event per earlier chunk is carried into the next. Neither
    a hot key nor a long gap between events makes a large task or repeats a row. Rows with a null
    key or time stay, without an event.
    """
    chunk = [*keys, "_chunk"]
    none = F.lit(None).cast("bigint")
    marks = events.select(*keys, F.col(event_time).alias("_time")).dropna().distinct()
    marks = marks.withColumn("_chunk", chunk_of("_time", chunk_ms))
    line = (rows.withColumn("_time", F.col(time)).withColumn("_chunk", chunk_of(time, chunk_ms))
            .withColumn("_event", none)
            .unionByName(marks.withColumn("_event", F.col("_time")), allowMissingColumns=True))
    # At equal times rows come before events.
    inside = Window.partitionBy(*chunk).orderBy("_time", F.col("_event").asc_nulls_first())
    scanned = line.withColumn("_own", F.last("_event", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))).filter("_event is null")
    # One row per key and chunk that holds anything.
    chunks = line.groupBy(*chunk).agg(F.max("_event").alias("_last"))
    carried = chunks.select(*chunk, F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    out = scanned.join(carried, chunk, "left").withColumn(event_time, F.coalesce("_own", "_before"))
    return out.select(*rows.columns, event_time)
