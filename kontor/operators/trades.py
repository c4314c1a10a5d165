"""Trade fills: validation, typing and the one-row-per-trade view.

A fill is valid when its identifiers, time and fee asset are present and its
four amounts are plain decimal text.  Re-fetches of a trade differ only in the
landing time, so any valid copy of a key gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.numbers import all_plain_decimal, all_present, parse_decimal, parse_double
from kontor.functions.times import ms_to_ts

TRADE_KEY = ["id_user", "symbol", "id"]
TRADE_NUMBERS = ["price", "qty", "quoteQty", "commission"]
TRADE_REQUIRED = ["id", "id_user", "symbol", "orderId", "time", "commissionAsset"]

TRADE_COLUMNS = ["id_user", "symbol", "id", "id_order", "price", "qty", "quote_qty",
                 "commission", "commission_asset", "time", "is_buyer", "is_maker",
                 "is_best_match"]


def trade_is_valid() -> Column:
    return all_present(TRADE_REQUIRED) & all_plain_decimal(TRADE_NUMBERS)


def trade_rejection_reason() -> Column:
    """Short text naming the first failed rule, null for a valid fill."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in TRADE_REQUIRED]
    checks += [(~all_plain_decimal([c]), f"{c} is not a number") for c in TRADE_NUMBERS]
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def typed_trades(feed: DataFrame) -> DataFrame:
    """Typed columns of the trades table, plus landing time and exact amounts."""
    return feed.select(
        "id_user", "symbol", "id",
        F.col("orderId").alias("id_order"),
        parse_double("price").alias("price"),
        parse_double("qty").alias("qty"),
        parse_double("quoteQty").alias("quote_qty"),
        parse_double("commission").alias("commission"),
        F.col("commissionAsset").alias("commission_asset"),
        ms_to_ts("time").alias("time"),
        F.col("isBuyer").alias("is_buyer"),
        F.col("isMaker").alias("is_maker"),
        F.col("isBestMatch").alias("is_best_match"),
        F.col("time").alias("time_ms"),
        "fetched_at",
        parse_decimal("qty").alias("qty_dec"),
        parse_decimal("quoteQty").alias("quote_dec"),
        parse_decimal("commission").alias("commission_dec"),
        parse_decimal("price").alias("price_dec"),
    )


def valid_trade_rows(feed: DataFrame) -> DataFrame:
    """Every valid landed fill, typed; repeats kept."""
    return typed_trades(feed.filter(trade_is_valid()))


def distinct_trades(feed: DataFrame) -> DataFrame:
    """One typed row per (id_user, symbol, id) that has a valid landed row."""
    return valid_trade_rows(feed).dropDuplicates(TRADE_KEY)


def trades_table(feed: DataFrame) -> DataFrame:
    """Rows of the trades table: the contract columns only."""
    return distinct_trades(feed).select(*TRADE_COLUMNS)
