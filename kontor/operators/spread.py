"""Joining rows with a table that has one row per key, when a key may be hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, spread_by: list[str],
                 parts: int = PARTS) -> DataFrame:
    """Inner join of ``rows`` with ``per_key`` on ``key``.

    A key's rows are dealt to ``parts`` places by a hash of ``spread_by`` and its one row
    of ``per_key`` is copied to each of them, so that no task has to take a hot key whole,
    neither here nor in a grouping that could otherwise reuse this join's partitioning.
    """
    place = F.pmod(F.xxhash64(*spread_by), F.lit(parts))
    copies = per_key.withColumn("_place", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return rows.withColumn("_place", place).join(copies, [key, "_place"]).drop("_place")
