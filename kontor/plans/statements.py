"""What a user is told about an account: monthly statements, fee rates and daily balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.json import is_json_object
from kontor.functions.times import month_start, ntz, utc_date
from kontor.operators.klines import final_candles
from kontor.operators.ledger import KINDS, balance_moves, listed_pairs
from kontor.operators.snapshots import daily_snapshots, nonzero_balances
from kontor.operators.trades import distinct_trades
from kontor.sources import read_landed
from kontor.storage.control import stamp, watermark_of
from kontor.storage.tables import TableStore
from kontor.storage.writes import merge_newest_by_partition


def monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening balance, movements by kind and closing balance per user, asset and month.

    Months without a movement have no row. All sums are exact decimals.
    """
    zero = F.lit(0).cast("decimal(38,12)")
    months = (balance_moves(spark, base_dir)
              .groupBy("id_user", "asset", month_start("time").alias("month"))
              .agg(F.sum("delta").alias("change"), *[
                  F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("delta"))), zero).alias(kind)
                  for kind in KINDS]))
    account = Window.partitionBy("id_user", "asset").orderBy("month")
    before = account.rowsBetween(Window.unboundedPreceding, -1)
    until = account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("id_user", "asset", "month",
                         F.coalesce(F.sum("change").over(before), zero).alias("opening"), *KINDS,
                         F.sum("change").over(until).alias("closing"))


def fee_rate_by_tier(spark: SparkSession, base_dir: str, unit: str = "BTX") -> DataFrame:
    """Fees over traded volume per user and month, both valued in ``unit``.

    A fee is valued in its pair's quote asset and then, as the volume, in the unit, by the closes
    of the day. Trades without a listing or a needed price are only counted. Trades of one day
    that need the same prices are added up before they meet the prices.
    """
    daily = distinct_trades(read_landed(spark, base_dir, "trade_feed")).groupBy(
        "id_user", "symbol", "commission_asset", utc_date("time").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("quote_qty").alias("volume"),
            F.sum("commission").alias("fee"), F.sum(F.col("commission") * F.col("price")).alias("base_fee"))
    candles = final_candles(read_landed(spark, base_dir, "kline_feed"), "1d")
    closes = (candles.groupBy("symbol", utc_date("open_time").alias("day"))
              .agg(F.max_by("close", "fetched_at").alias("close"))
              .filter((F.col("close") > 0) & (F.col("close") < float("inf"))))
    price = lambda name: closes.select(F.col("symbol").alias(f"{name}_pair"), "day",
                                       F.col("close").alias(f"{name}_close"))
    quote, paid_in = F.col("quote_asset"), F.col("commission_asset")
    priced = (daily.join(listed_pairs(read_landed(spark, base_dir, "symbol_feed")), "symbol", "left")
              .withColumn("fee_pair", F.when((paid_in != quote) & (paid_in != F.col("base_asset")),
                                             F.concat(paid_in, quote)))
              .withColumn("unit_pair", F.when(quote != unit, F.concat(F.lit(unit), quote)))
              .join(price("fee"), ["fee_pair", "day"], "left")
              .join(price("unit"), ["unit_pair", "day"], "left"))
    per_unit = F.when(quote == unit, 1.0).otherwise(F.col("unit_close"))
    fee = (F.when(paid_in == quote, F.col("fee")).when(paid_in == F.col("base_asset"), F.col("base_fee"))
           .otherwise(F.col("fee") * F.col("fee_close"))) / per_unit
    known = priced.select("id_user", month_start("day").alias("month"), "n", fee.alias("fee"),
                          F.when(fee.isNotNull(), F.col("volume") / per_unit).alias("volume"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return known.groupBy("id_user", "month").agg(
        F.sum("n").alias("n_trades"),
        F.sum(F.when(F.col("fee").isNull(), F.col("n")).otherwise(0)).alias("n_unpriced"),
        total("volume").alias("volume_btx"), total("fee").alias("fee_btx"),
        F.when(total("volume") != 0, total("fee") / total("volume")).alias("fee_rate"))


def load_balance_history(spark: SparkSession, base_dir: str, as_of: str = "2025-03-01 00:00:00",
                         store: TableStore | None = None) -> DataFrame:
    """Non-zero balances per user, day and asset, from the day's newest account snapshot.

    The table keeps one whole snapshot per user and day, by month; a run reads what landed since
    the last one and replaces the days for which it brings a newer snapshot.
    """
    store = store or TableStore.for_run(spark, "balance-history")
    since = watermark_of(store, "balance_history")
    landed = read_landed(spark, base_dir, "balance_snapshots").filter(F.col("fetched_at") < ntz(as_of))
    if since is not None:
        landed = landed.filter(F.col("fetched_at") > ntz(since))
    store.append("quarantine_balance_snapshots", landed.filter(~is_json_object("body")))
    days = daily_snapshots(landed).withColumn("month", F.trunc("day", "month"))
    merge_newest_by_partition(store, "balance_history", days, ["id_user", "day"],
                              ["update_ms", "fetched_at"], "month")
    stamp(store, landed.agg(F.max("fetched_at").alias("update_date"))
          .filter(F.col("update_date").isNotNull())
          .select(F.lit("balance_history").alias("name_table"), "update_date"))
    return nonzero_balances(store.read_or_empty("balance_history", days.schema))
