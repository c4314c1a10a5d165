"""The load-control table: one watermark per loaded table, newest wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.storage.tables import TableStore

CONTROL = "load_control"
CONTROL_SCHEMA = T.StructType([
    T.StructField("name_table", T.StringType()),
    T.StructField("update_date", T.TimestampNTZType()),
])


def newest_per_table(rows: DataFrame) -> DataFrame:
    """One row per name_table holding its greatest update_date."""
    return rows.groupBy("name_table").agg(F.max("update_date").alias("update_date"))


def watermarks(store: TableStore) -> DataFrame:
    return newest_per_table(store.read_or_empty(CONTROL, CONTROL_SCHEMA))


def watermark_of(store: TableStore, name: str):
    """The stored watermark of one table (a datetime), or None when none is stored.

    Reading it is a one-row aggregate: the control table has one row per table.
    """
    if not store.exists(CONTROL):
        return None
    row = watermarks(store).filter(F.col("name_table") == name).select("update_date").first()
    return None if row is None else row[0]


def stamp(store: TableStore, stamps: DataFrame) -> None:
    """Upsert (name_table, update_date) rows: publish old and new, newest kept."""
    old = store.read_or_empty(CONTROL, CONTROL_SCHEMA)
    merged = newest_per_table(old.unionByName(
        stamps.select("name_table", F.col("update_date").cast("timestamp_ntz"))))
    # The new version goes to its own folder, so reading the old one is safe.
    store.publish(CONTROL, merged)
