"""Spot-account snapshots: the newest valid snapshot of each user and its balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.json import object_is_valid, parse_object
from kontor.functions.numbers import number_or_zero, parse_decimal
from kontor.functions.times import ms_to_ts
from kontor.sources import payloads as P


def latest_snapshots(balance_snapshots: DataFrame) -> DataFrame:
    """Per user the newest body (ties: greatest body text) that is valid JSON with a
    non-empty ``snapshotVos``; returns its first snapshot element.

    Columns: id_user, fetched_at, update_ms, balances (array of asset/free/locked).
    """
    parsed = balance_snapshots.withColumn("p", parse_object("body", P.SNAPSHOT_PAGE))
    ok = parsed.filter(object_is_valid("p") & (F.size("p.snapshotVos") > 0))
    first = ok.select("id_user", "fetched_at", "body",
                      F.get(F.col("p.snapshotVos"), 0).alias("snap"))
    picked = (first.groupBy("id_user")
              .agg(F.max_by(F.struct("fetched_at", "snap"),
                            F.struct("fetched_at", "body")).alias("v")))
    return picked.select("id_user", F.col("v.fetched_at").alias("fetched_at"),
                         F.col("v.snap.updateTime").alias("update_ms"),
                         F.col("v.snap.data.balances").alias("balances"))


def latest_balances(balance_snapshots: DataFrame) -> DataFrame:
    """One row per balances entry of each user's newest snapshot (in list order).

    ``pos`` is the entry's position; free / locked are numbers, unparsable as 0.
    """
    snaps = latest_snapshots(balance_snapshots)
    b = snaps.select("id_user", "fetched_at", "update_ms",
                     F.posexplode("balances").alias("pos", "b"))
    return b.select("id_user", "fetched_at", "update_ms", "pos",
                    F.col("b.asset").alias("asset"),
                    number_or_zero(F.col("b.free")).alias("free"),
                    number_or_zero(F.col("b.locked")).alias("locked"),
                    F.coalesce(parse_decimal(F.col("b.free")), F.lit(0)).alias("free_dec"),
                    F.coalesce(parse_decimal(F.col("b.locked")), F.lit(0)).alias("locked_dec"))


def holdings(balance_snapshots: DataFrame) -> DataFrame:
    """Non-zero holdings per (id_user, asset) of the newest snapshot; repeats summed."""
    b = latest_balances(balance_snapshots)
    agg = (b.groupBy("id_user", "asset")
           .agg(F.sum("free_dec").alias("free_dec"),
                F.sum("locked_dec").alias("locked_dec"),
                F.first("update_ms").alias("update_ms")))
    return (agg.filter((F.col("free_dec") != 0) | (F.col("locked_dec") != 0))
            .select("id_user", "asset",
                    F.col("free_dec").cast("double").alias("free"),
                    F.col("locked_dec").cast("double").alias("locked"),
                    (F.col("free_dec") + F.col("locked_dec")).cast("double").alias("total"),
                    "update_ms"))


def each_snapshot(balance_snapshots: DataFrame) -> DataFrame:
    """Every account snapshot with a time, of every valid body, with its place in the body."""
    parsed = balance_snapshots.withColumn("p", parse_object("body", P.SNAPSHOT_PAGE))
    return (parsed.select("id_user", "fetched_at", "body", F.posexplode("p.snapshotVos").alias("pos", "snap"))
            .filter(F.col("snap.updateTime").isNotNull())
            .select("id_user", "fetched_at", "body", "pos", F.col("snap.updateTime").alias("update_ms"),
                    F.col("snap.data.balances").alias("balances")))


def snapshot_balances(balance_snapshots: DataFrame) -> DataFrame:
    """Exact balance per user, snapshot time and asset: id_user, update_ms, asset, balance.

    Of snapshots of one time the later landing counts, then the greater body text, then the last
    in the body. Assets listed twice are summed; a missing or unparsable amount counts as 0. A
    snapshot without balances has one row with a null asset.
    """
    one = each_snapshot(balance_snapshots).groupBy("id_user", "update_ms").agg(
        F.max_by("balances", F.struct("fetched_at", "body", "pos")).alias("balances"))
    amount = lambda c: F.sum(F.coalesce(parse_decimal(F.col(f"b.{c}")), F.lit(0)))
    return (one.select("id_user", "update_ms", F.explode_outer("balances").alias("b"))
            .groupBy("id_user", "update_ms", F.col("b.asset").alias("asset"))
            .agg((amount("free") + amount("locked")).alias("balance")))


def daily_snapshots(balance_snapshots: DataFrame) -> DataFrame:
    """Per user and UTC day the newest account snapshot: id_user, day, update_ms, fetched_at, balances.

    Every snapshot of a body counts. Equal times go to the later landing, then to the greater
    body text, then to the last in the body.
    """
    return (each_snapshot(balance_snapshots).groupBy("id_user", F.to_date(ms_to_ts("update_ms")).alias("day"))
            .agg(F.max_by(F.struct("update_ms", "fetched_at", "balances"),
                          F.struct("update_ms", "fetched_at", "body", "pos")).alias("v"))
            .select("id_user", "day", "v.*"))


def nonzero_balances(snapshots: DataFrame) -> DataFrame:
    """One row per asset of each daily snapshot that holds some of it; repeats summed."""
    amount = lambda c: F.sum(F.coalesce(parse_decimal(c), F.lit(0)))
    return (snapshots.select("id_user", "day", F.inline("balances"))
            .groupBy("id_user", "day", "asset")
            .agg(amount("free").alias("free"), amount("locked").alias("locked"))
            .filter((F.col("free") != 0) | (F.col("locked") != 0))
            .select("id_user", "day", "asset", F.col("free").cast("double").alias("free"),
                    F.col("locked").cast("double").alias("locked"),
                    (F.col("free") + F.col("locked")).cast("double").alias("total")))
