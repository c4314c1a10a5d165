"""Coin, network and trading-pair catalogues from successive fetches.

A fetch is one distinct landing time.  Picking the newest fetch, or the one
before it, is a one-row aggregate used as a scalar subquery: Spark runs it once
and filters the rows by the resulting value, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.json import object_is_valid, parse_object
from kontor.functions.text import blank_as_null_text
from kontor.sources import payloads as P


def rows_at(df: DataFrame, fetch_time: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Rows of ``df`` landed at the time held by the one-row frame ``fetch_time``."""
    return df.filter(F.col(ts) == fetch_time.select(ts).scalar())


def latest_time(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    return df.agg(F.max(ts).alias(ts))


def earliest_time(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    return df.agg(F.min(ts).alias(ts))


def previous_time(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """The greatest landing time before the newest one (one row, null when none)."""
    newest = latest_time(df, ts).scalar()
    return df.filter(F.col(ts) < newest).agg(F.max(ts).alias(ts))


# --------------------------------------------------------------------- coins
def parsed_coins(coin_feed: DataFrame) -> DataFrame:
    """Coin rows with the payload parsed; exact repeats removed."""
    return (coin_feed.dropDuplicates()
            .withColumn("p", parse_object("payload", P.COIN))
            .withColumn("payload_valid", object_is_valid("p")))


def coin_rows(parsed: DataFrame, coin_from_column: bool = False) -> DataFrame:
    """Typed coin rows: first network's withdraw flag; rows without a name give nothing."""
    ok = parsed.filter(F.col("payload_valid") & F.col("p.name").isNotNull())
    coin = F.col("coin") if coin_from_column else F.col("p.coin")
    return ok.select(
        coin.alias("coin"),
        F.col("p.name").alias("name"),
        F.col("p.withdrawAllEnable").alias("withdraw_all_enable"),
        F.col("p.trading").alias("trading"),
        F.get(F.col("p.networkList"), 0)["withdrawEnable"].alias("withdraw_enable"),
    )


NETWORK_TEXT = ["coin", "network", "deposit_desc", "withdraw_desc", "address_regex",
                "memo_regex", "withdraw_fee"]


def network_rows(parsed: DataFrame) -> DataFrame:
    """One row per network object; every blank text becomes the text 'NULL'."""
    ok = parsed.filter(F.col("payload_valid"))
    n = ok.select(F.col("coin").alias("coin_column"), "fetched_at",
                  F.explode("p.networkList").alias("n"))
    cols = {
        "coin": F.col("n.coin"),
        "network": F.col("n.network"),
        "is_default": F.col("n.isDefault"),
        "deposit_enable": F.col("n.depositEnable"),
        "withdraw_enable": F.col("n.withdrawEnable"),
        "deposit_desc": F.col("n.depositDesc"),
        "withdraw_desc": F.col("n.withdrawDesc"),
        "address_regex": F.col("n.addressRegex"),
        "memo_regex": F.col("n.memoRegex"),
        "withdraw_fee": F.col("n.withdrawFee"),
        "min_confirm": F.col("n.minConfirm"),
    }
    return n.select("coin_column", "fetched_at", *[
        (blank_as_null_text(c) if name in NETWORK_TEXT else c).alias(name)
        for name, c in cols.items()])


NETWORK_COLUMNS = ["coin", "network", "is_default", "deposit_enable", "withdraw_enable",
                   "deposit_desc", "withdraw_desc", "address_regex", "memo_regex",
                   "withdraw_fee", "min_confirm"]


# ------------------------------------------------------------------- symbols
def symbol_fetches(symbol_feed: DataFrame) -> DataFrame:
    """Bodies that are real catalogue fetches (valid JSON with a symbols array)."""
    parsed = symbol_feed.withColumn("p", parse_object("body", P.SYMBOLS_PAGE))
    return parsed.filter(object_is_valid("p") & F.col("p.symbols").isNotNull())


def symbols_of(fetches: DataFrame) -> DataFrame:
    """Distinct symbols per fetch; a symbol listed twice in a body counts once."""
    s = fetches.select("fetched_at", F.explode("p.symbols").alias("s"))
    return (s.groupBy("fetched_at", F.col("s.symbol").alias("symbol"))
            .agg(F.min(F.struct(F.col("s.baseAsset").alias("base_asset"),
                                F.col("s.quoteAsset").alias("quote_asset"),
                                F.col("s.status").alias("status"))).alias("v"))
            .select("fetched_at", "symbol", "v.*"))
