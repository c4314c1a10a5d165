"""Every recorded change of a user's balances, from trades, income and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.numbers import parse_decimal
from kontor.functions.times import ms_to_ts, parse_text_time
from kontor.operators.catalogues import symbol_fetches, symbols_of
from kontor.operators.pages import (deposit_is_valid, deposit_records, dividend_is_valid,
                                    dividend_records, fiat_is_valid, fiat_records,
                                    withdrawal_is_valid, withdrawal_records)
from kontor.operators.trades import distinct_trades
from kontor.sources import read_landed

KINDS = ["traded", "fees", "income", "transferred"]


def listed_pairs(symbol_feed: DataFrame) -> DataFrame:
    """symbol, base_asset, quote_asset of every pair ever listed, from its newest listing."""
    return (symbols_of(symbol_fetches(symbol_feed)).groupBy("symbol")
            .agg(F.max_by(F.struct("base_asset", "quote_asset"), "fetched_at").alias("v"))
            .select("symbol", "v.*"))


def _move(asset, kind: str, delta):
    return F.struct(asset.alias("asset"), F.lit(kind).alias("kind"), delta.alias("delta"))


def trade_moves(trade_feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both sides and the fee of every distinct trade of a listed pair."""
    # A product with a sign would round amounts to fewer decimals.
    bought = lambda amount: F.when(F.col("is_buyer"), amount).otherwise(-amount)
    return distinct_trades(trade_feed).join(pairs, "symbol").select("id_user", "time", F.inline(F.array(
        _move(F.col("base_asset"), "traded", bought(F.col("qty_dec"))),
        _move(F.col("quote_asset"), "traded", bought(-F.col("quote_dec"))),
        _move(F.col("commission_asset"), "fees", -F.col("commission_dec")))))


def balance_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_user, time, asset, kind, delta: one row per change of a balance.

    Trades move both assets of their pair and the fee asset. Dividends are income. Completed
    deposits, withdrawals with their fee, and fiat transfers are transfers, as is the crypto side
    of fiat purchases and sales, whose money moves outside the account. A record counts once
    however often it landed; records with invalid numbers are left out.
    """
    trades = trade_moves(read_landed(spark, base_dir, "trade_feed"),
                         listed_pairs(read_landed(spark, base_dir, "symbol_feed")))
    income = (dividend_records(read_landed(spark, base_dir, "dividend_pages"))
              .filter(dividend_is_valid()).dropDuplicates(["id_user", "id"])
              .select("id_user", ms_to_ts("divTime").alias("time"), "asset",
                      F.lit("income").alias("kind"), parse_decimal("amount").alias("delta")))
    pages = read_landed(spark, base_dir, "transfer_pages")
    deposits = (deposit_records(pages).filter(deposit_is_valid() & (F.col("status") == 1))
                .dropDuplicates(["id_user", "txId", "coin"])
                .select("id_user", ms_to_ts("insertTime").alias("time"), F.col("coin").alias("asset"),
                        F.lit("transferred").alias("kind"), parse_decimal("amount").alias("delta")))
    # Amount and fee stay two moves: their sum as one decimal would lose its last digit.
    withdrawals = (withdrawal_records(pages).filter(withdrawal_is_valid() & (F.col("status") == 6))
                   .dropDuplicates(["id_user", "id"])
                   .select("id_user", parse_text_time("applyTime").alias("time"), F.inline(F.array(
                       _move(F.col("coin"), "transferred", -parse_decimal("amount")),
                       _move(F.col("coin"), "transferred", -parse_decimal("transactionFee"))))))
    transfer, incoming = F.col("kind") == "transfer", F.col("transaction_type") == 0
    amount = parse_decimal(F.when(~transfer, F.col("obtainAmount"))
                           .when(incoming, F.col("amount")).otherwise(F.col("indicatedAmount")))
    valid = (transfer & fiat_is_valid("transfer")) | ((F.col("kind") == "trade") & fiat_is_valid("trade"))
    fiat = (fiat_records(read_landed(spark, base_dir, "fiat_pages"))
            .filter(valid & (F.col("status") == "Completed"))
            .withColumn("incoming", incoming).dropDuplicates(["id_user", "kind", "incoming", "orderNo"])
            .select("id_user", ms_to_ts("createTime").alias("time"),
                    F.when(transfer, F.col("fiatCurrency")).otherwise(F.col("cryptoCurrency")).alias("asset"),
                    F.lit("transferred").alias("kind"), F.when(incoming, amount).otherwise(-amount).alias("delta")))
    return (trades.unionByName(income).unionByName(deposits).unionByName(withdrawals)
            .unionByName(fiat))
