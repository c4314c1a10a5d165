"""Idempotent writes: append only new keys, or merge newer versions over older.

Both can be repeated with the same input (a replayed micro-batch, a restarted
load) without changing the table a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.storage.tables import TableStore

PART = "part_date"


def conform(df: DataFrame, schema, keep: list[str] | None = None) -> DataFrame:
    """Columns of ``schema`` by name and type (plus ``keep`` columns as they are);
    a missing column is an error, not a silent null.

    Rows are matched to target columns by name, never by position.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                     *(keep or []))


def _anti(rows: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose key is not in ``keys``; keys compare null-safe (null equals null)."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = None
    for c in cols:
        eq = rows[c].eqNullSafe(k[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(k, cond, "left_anti")


def append_new_keys(store: TableStore, table: str, rows: DataFrame, key: list[str],
                    date_col: str | None = None, grain: str = "month") -> None:
    """Append the rows whose key the table does not hold yet.

    With ``date_col`` the rows carry the ``grain`` ('month' or 'day') of that event
    time.  Every copy of a record carries the same event time, so a key can only
    repeat inside its own period: the stored keys are read only between the first and
    the last period the batch touches, which skips files and row groups by their
    statistics.  Rows of one period are written side by side, a large period by
    several tasks.
    """
    if date_col is None:
        old = store.read_or_empty(table, rows.schema)
        store.append(table, _anti(rows, old.select(*key), key))
        return
    period = F.to_date(date_col)
    period = F.trunc(period, "month") if grain == "month" else period
    # A record without event time is filed under the epoch date, so periods are never null.
    rows = rows.withColumn(PART, F.coalesce(period, F.lit("1970-01-01").cast("date")))
    old = store.read_or_empty(table, rows.schema)
    if store.exists(table):
        span = rows.agg(F.min(PART).alias("first"), F.max(PART).alias("last")).first()
        old = old.filter(F.col(PART).between(F.lit(span["first"]), F.lit(span["last"])))
    new = _anti(rows, old.select(PART, *key), [PART, *key])
    store.append(table, new.hint("rebalance", PART))


def merge_newest(store: TableStore, table: str, rows: DataFrame, key: list[str],
                 order: list[str], keep_max: list[str] | None = None) -> None:
    """Publish old and new rows merged per key: the greatest ``order`` wins, so an older
    version never overwrites a newer one; ``keep_max`` columns keep their maximum."""
    keep_max = keep_max or []
    old = store.read_or_empty(table, rows.schema)
    rest = [c for c in rows.columns if c not in key and c not in keep_max]
    merged = old.unionByName(rows).groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("v"),
        *[F.max(c).alias(c) for c in keep_max])
    store.publish(table, merged.select(*key, "v.*", *keep_max))


def merge_newest_by_partition(store: TableStore, table: str, rows: DataFrame, key: list[str],
                              order: list[str], part_col: str,
                              keep_max: list[str] | None = None) -> None:
    """:func:`merge_newest` for a state table partitioned by ``part_col``.

    ``part_col`` must be fixed for a key (e.g. the month an order was placed), so
    all versions of a key live in one partition.  Only the partitions the batch
    touches are read, merged and rewritten; the rest of the table is untouched,
    so a run costs the size of the recent partitions, not of the whole table.
    """
    keep_max = keep_max or []
    # The touched partition values: at most one per partition, read on the driver.
    touched = [str(r[0]) for r in rows.select(part_col).distinct().collect()]
    old = store.read_partitions(table, rows.schema, touched)
    rest = [c for c in rows.columns if c not in key and c not in keep_max]
    merged = old.unionByName(rows).groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("v"),
        *[F.max(c).alias(c) for c in keep_max])
    store.publish_partitions(table, merged.select(*key, "v.*", *keep_max), part_col, touched)


def append_new_rows(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append rows that the table doesn't hold yet, told by a digest of all their values.

    For rows without a usable key, such as rejected ones. Repeated rows of one batch all stay;
    the same batch again adds nothing.
    """
    digest = lambda df: F.sha2(F.to_json(F.struct(*sorted(df.columns))), 256).alias("_row")
    if store.exists(table):
        old = store.read(table)
        rows = rows.withColumn("_row", digest(rows)).join(old.select(digest(old)).distinct(), "_row", "left_anti").drop("_row")
    store.append(table, rows)
