"""Spot orders: validation, typing and the current state of each order.

An order is landed again every time it changes; its current state is the
valid version with the greatest update time, then the latest landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.numbers import all_plain_decimal, all_present, parse_double
from kontor.functions.times import ms_to_ts

ORDER_KEY = ["id_user", "symbol", "orderId"]
ORDER_NUMBERS = ["price", "origQty", "executedQty", "cummulativeQuoteQty", "stopPrice",
                 "icebergQty", "origQuoteOrderQty"]
ORDER_REQUIRED = ["id_user", "symbol", "orderId", "status", "side", "type", "time",
                  "updateTime"]
OPEN_STATUSES = ["NEW", "PARTIALLY_FILLED"]

ORDER_COLUMNS = ["id_user", "symbol", "id_order", "client_order_id", "price", "orig_qty",
                 "executed_qty", "cumulative_quote_qty", "stop_price", "iceberg_qty",
                 "orig_quote_order_qty", "status", "time_in_force", "type_order", "side",
                 "time", "update_time", "is_working"]


def order_is_valid() -> Column:
    return all_present(ORDER_REQUIRED) & all_plain_decimal(ORDER_NUMBERS)


def version_is_valid() -> Column:
    """Enough for the order's state and amounts; side and type may be missing."""
    return all_present(["orderId", "status", "time", "updateTime"]) & all_plain_decimal(ORDER_NUMBERS)


def order_rejection_reason() -> Column:
    checks = [(F.col(c).isNull(), f"missing {c}") for c in ORDER_REQUIRED]
    checks += [(~all_plain_decimal([c]), f"{c} is not a number") for c in ORDER_NUMBERS]
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def typed_orders(feed: DataFrame) -> DataFrame:
    """Typed order columns plus the raw ordering fields (update ms, landing time)."""
    return feed.select(
        "id_user", "symbol",
        F.col("orderId").alias("id_order"),
        F.col("clientOrderId").alias("client_order_id"),
        parse_double("price").alias("price"),
        parse_double("origQty").alias("orig_qty"),
        parse_double("executedQty").alias("executed_qty"),
        parse_double("cummulativeQuoteQty").alias("cumulative_quote_qty"),
        parse_double("stopPrice").alias("stop_price"),
        parse_double("icebergQty").alias("iceberg_qty"),
        parse_double("origQuoteOrderQty").alias("orig_quote_order_qty"),
        "status",
        F.col("timeInForce").alias("time_in_force"),
        F.col("type").alias("type_order"),
        "side",
        ms_to_ts("time").alias("time"),
        ms_to_ts("updateTime").alias("update_time"),
        F.col("isWorking").alias("is_working"),
        F.col("updateTime").alias("update_ms"),
        "fetched_at",
    )


def current_orders(feed: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Current state per order key among valid versions.

    Picks the version with the greatest (update time, landing time) by a
    ``max_by`` aggregate, which combines map-side before the shuffle, so an
    order landed many times costs one row per partition, not one per copy.
    """
    key = key or ["id_user", "symbol", "id_order"]
    typed = typed_orders(feed.filter(order_is_valid()))
    rest = [c for c in typed.columns if c not in key]
    picked = (typed.groupBy(*key)
              .agg(F.max_by(F.struct(*rest), F.struct("update_ms", "fetched_at")).alias("v"),
                   F.max("fetched_at").alias("last_seen")))
    return picked.select(*key, "v.*", "last_seen")
