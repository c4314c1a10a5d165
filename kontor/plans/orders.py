"""Order-level views: open orders, reconciliation with fills, and selection /
deletion by conjunctions of column equalities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.numbers import parse_double
from kontor.functions.times import ms_to_ts
from kontor.operators.orders import OPEN_STATUSES, current_orders, order_is_valid, version_is_valid
from kontor.operators.trades import distinct_trades, trade_is_valid
from kontor.sources import read_landed
from kontor.storage.tables import TableStore


def equality_condition(conditions: dict[str, object]) -> Column:
    """AND of column equalities; a None value matches only nulls.

    Returns a predicate that is true only when every comparison is true (never
    null), so callers can keep the complement safely.
    """
    parts = [F.col(c).isNull() if v is None else F.col(c) == F.lit(v)
             for c, v in conditions.items()]
    return F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))


def select_where(df: DataFrame, conditions: dict[str, object], columns: list[str]) -> DataFrame:
    return df.filter(equality_condition(conditions)).select(*columns)


def delete_where(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Rows that remain after deleting those where every comparison is true.

    Comparisons with SQL equality: a null on either side makes the row stay.
    """
    parts = [F.col(c) == F.lit(v) for c, v in conditions.items()]
    hit = F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))
    return df.filter(~hit)


SELECT_CONDITIONS = {"status": "CANCELED", "type": "MARKET", "clientOrderId": None}
DELETE_CONDITIONS = {"status": "NEW", "type": "LIMIT", "timeInForce": "IOC"}


def select_orders_where(spark: SparkSession, base_dir: str,
                        conditions: dict | None = None) -> DataFrame:
    """Landed order rows meeting all equalities (repeats kept), chosen columns."""
    feed = read_landed(spark, base_dir, "order_feed")
    return select_where(feed, conditions or SELECT_CONDITIONS,
                        ["id_user", "orderId", "symbol", "executedQty", "fetched_at"])


def delete_orders_where(spark: SparkSession, base_dir: str, conditions: dict | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """Delete matching landed order rows and publish what remains as a new version."""
    feed = read_landed(spark, base_dir, "order_feed")
    remaining = delete_where(feed, conditions or DELETE_CONDITIONS).select(
        "orderId", "updateTime", "fetched_at", "status", "type", "timeInForce")
    store = store or TableStore.for_run(spark, "delete-orders")
    store.publish("order_feed", remaining)
    return store.read("order_feed")


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and pair: open orders in their current state and quantity left."""
    cur = current_orders(read_landed(spark, base_dir, "order_feed"))
    op = cur.filter(F.col("status").isin(OPEN_STATUSES))
    return (op.groupBy("id_user", "symbol")
            .agg(F.count(F.lit(1)).alias("n_open"),
                 F.sum(F.col("orig_qty") - F.col("executed_qty")).alias("remaining_qty")))


def orders_with_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders having at least one valid fill of the same user (semi join)."""
    orders = (read_landed(spark, base_dir, "order_feed").filter(order_is_valid())
              .select("id_user", "symbol", F.col("orderId").alias("id_order")).distinct())
    fills = (read_landed(spark, base_dir, "trade_feed").filter(trade_is_valid())
             .select("id_user", F.col("orderId").alias("id_order")))
    return (orders.join(fills, ["id_user", "id_order"], "left_semi")
            .select("id_user", "symbol", "id_order"))


def orphan_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid trades whose order has no valid landed row of the same user."""
    trades = distinct_trades(read_landed(spark, base_dir, "trade_feed"))
    orders = (read_landed(spark, base_dir, "order_feed").filter(order_is_valid())
              .select("id_user", F.col("orderId").alias("id_order")))
    return (trades.join(orders, ["id_user", "id_order"], "left_anti")
            .select("id_user", "symbol", "id", "id_order"))


def order_trade_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's current executed quantity against the sum of its fills."""
    cur = current_orders(read_landed(spark, base_dir, "order_feed"),
                         key=["id_user", "id_order"])
    fills = (distinct_trades(read_landed(spark, base_dir, "trade_feed"))
             .dropDuplicates(["id_user", "id"])
             .groupBy("id_user", "id_order")
             .agg(F.sum("qty_dec").alias("traded"), F.count(F.lit(1)).alias("n_trades")))
    j = cur.join(fills, ["id_user", "id_order"], "left")
    traded = F.coalesce(F.col("traded").cast("double"), F.lit(0.0))
    return j.select(
        "id_user", "symbol", "id_order", "executed_qty",
        traded.alias("traded_qty"),
        F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
        (F.abs(F.col("executed_qty") - traded)
         <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.col("executed_qty"))).alias("matched"))


def order_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's versions in order, with the time it stayed in each status.

    Successive versions with one status are one stay: all carry the milliseconds from the
    first of them to the first version after them, null while the order is still in it.
    """
    feed = read_landed(spark, base_dir, "order_feed").filter(version_is_valid())
    order = ["id_user", "symbol", F.col("orderId").alias("id_order")]
    versions = feed.select(*order, "updateTime", "fetched_at", "status", parse_double("executedQty").alias("qty"))
    order[-1] = "id_order"
    versions = versions.groupBy(*order, "updateTime").agg(
        F.max(F.struct("fetched_at", "status", "qty")).alias("v")).select(*order, "updateTime", "v.status", "v.qty")
    w = Window.partitionBy(*order).orderBy("updateTime")
    changed = versions.select("*", F.row_number().over(w).alias("version_no"), F.when(
        F.lag("status").over(w).isNull() | (F.lag("status").over(w) != F.col("status")),
        F.col("updateTime")).alias("began"))
    since = F.max("began").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.min("began").over(w.rowsBetween(1, Window.unboundedFollowing))
    return changed.select(*order, F.col("version_no").cast("int"), "status", F.col("qty").alias("executed_qty"),
                          ms_to_ts("updateTime").alias("update_time"), (until - since).alias("status_ms"))
