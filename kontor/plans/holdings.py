"""Holdings from the newest spot snapshot of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.asof import latest_before
from kontor.operators.catalogues import coin_rows, latest_time, parsed_coins, rows_at
from kontor.operators.snapshots import holdings, latest_balances, latest_snapshots, snapshot_balances
from kontor.operators.ledger import balance_moves, listed_pairs
from kontor.operators.spread import join_per_key
from kontor.operators.trades import distinct_trades
from kontor.functions.times import ms_to_ts, ntz
from kontor.sources import read_landed


def holdings_nonzero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's non-zero balances from the newest snapshot: free, locked, total."""
    h = holdings(read_landed(spark, base_dir, "balance_snapshots"))
    return h.select("id_user", "asset", "free", "locked", "total")


def coin_balance(spark: SparkSession, base_dir: str, coin: str = "ETR") -> DataFrame:
    """Balance of one coin for every user with a snapshot; 0 when the coin is absent.

    When the coin is listed more than once, the last entry of the list wins.
    """
    snaps = read_landed(spark, base_dir, "balance_snapshots")
    users = latest_snapshots(snaps).select("id_user")
    b = latest_balances(snaps).filter(F.col("asset") == coin)
    last = b.groupBy("id_user").agg(
        F.max_by((F.col("free_dec") + F.col("locked_dec")), "pos").alias("amount"))
    return (users.join(last, "id_user", "left")
            .select("id_user", F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
                    .alias("amount")))


def held_asset_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the newest catalogue description of each coin they hold."""
    b = latest_balances(read_landed(spark, base_dir, "balance_snapshots"))
    held = (b.filter((F.col("free_dec") != 0) | (F.col("locked_dec") != 0))
            .select("id_user", "asset").distinct())
    coins = read_landed(spark, base_dir, "coin_feed")
    newest = coin_rows(parsed_coins(rows_at(coins, latest_time(coins))))
    # The coin catalogue is market-sized: Spark sends it to every task while it measures it as
    # small, and splits a coin held by very many users at run time otherwise.
    catalogue = newest.select("coin", "name").distinct()
    return (held.join(catalogue, held["asset"] == catalogue["coin"])
            .select("id_user", "coin", "name"))


def snapshot_vs_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile snapshot balances with balances rebuilt from the ledger.

    The ledger balance is the sum of all balance movements up to the snapshot's time. Output per
    (user, asset) seen on either side: snapshot_total, ledger_total, difference.
    """
    snaps = read_landed(spark, base_dir, "balance_snapshots")
    h = (latest_balances(snaps).groupBy("id_user", "asset")
         .agg(F.sum(F.col("free_dec") + F.col("locked_dec")).alias("snapshot_total"),
              F.first("update_ms").alias("_u")))
    cutoff = latest_snapshots(snaps).select("id_user", ms_to_ts("update_ms").alias("cutoff"))

    ledger = (join_per_key(balance_moves(spark, base_dir), cutoff, "id_user", ["asset", "time", "delta"])
              .filter(F.col("time") <= F.col("cutoff"))
              .groupBy("id_user", "asset").agg(F.sum("delta").alias("ledger_total")))
    j = h.join(ledger, ["id_user", "asset"], "full")
    s = F.coalesce(F.col("snapshot_total"), F.lit(0))
    lt = F.coalesce(F.col("ledger_total"), F.lit(0))
    return j.select("id_user", "asset", s.cast("double").alias("snapshot_total"),
                    lt.cast("double").alias("ledger_total"),
                    (s - lt).cast("double").alias("difference"))


def balance_before_trade(spark: SparkSession, base_dir: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    """Per trade, what the user last held of the asset they gave up and the share of it that was traded.

    The balance comes from the user's latest account snapshot before the trade; an asset it doesn't
    list counts as 0. Without an earlier snapshot both are null. Trades of pairs that were never listed
    are left out, as their assets are unknown.
    """
    landed = read_landed(spark, base_dir, "trade_feed").filter(F.col("fetched_at") < ntz(as_of))
    gives_quote = F.col("is_buyer")
    trades = (distinct_trades(landed).join(listed_pairs(read_landed(spark, base_dir, "symbol_feed")), "symbol")
              .select("id_user", "symbol", "id", "time_ms",
                      F.when(gives_quote, F.col("quote_asset")).otherwise(F.col("base_asset")).alias("asset"),
                      F.when(gives_quote, F.col("quote_qty")).otherwise(F.col("qty")).alias("amount")))
    balances = snapshot_balances(read_landed(spark, base_dir, "balance_snapshots"))
    held = (latest_before(trades, balances, ["id_user"], "time_ms", "update_ms")
            .join(balances.filter("asset is not null"), ["id_user", "update_ms", "asset"], "left"))
    balance = F.when(F.col("update_ms").isNotNull(), F.coalesce(F.col("balance").cast("double"), F.lit(0.0)))
    return held.withColumn("balance", balance).select(
        "id_user", "symbol", "id", "asset", "amount", ms_to_ts("update_ms").alias("snapshot_time"), "balance",
        F.when(F.col("balance") != 0, F.col("amount") / F.col("balance")).alias("share"))
