"""Trading analytics over the users' own fills.

All jobs start from the distinct valid trades (one per user, pair and trade
id) and aggregate with built-in functions; sums of amounts are exact decimals
reported as doubles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.times import day_start, month_start, ntz, ts_to_ms, utc_date
from kontor.operators.candles import INTERVALS, merged_parts, ohlcv, trade_parts
from kontor.operators.fifo import fifo_realized
from kontor.operators.medians import preceding_medians
from kontor.operators.scans import HOUR_MS, chunk_of, running_sums
from kontor.operators.topn import top_n_per_group
from kontor.operators.trades import distinct_trades, valid_trade_rows
from kontor.sources import read_landed
from kontor.storage.tables import TableStore


def _time_range(start=None, end=None):
    """Predicate on the landed epoch-ms column, so Parquet min/max statistics skip
    row groups outside the range (copies of a trade share its time, so filtering
    before de-duplication changes nothing)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time") >= ts_to_ms(ntz(start)))
    if end is not None:
        cond = cond & (F.col("time") < ts_to_ms(ntz(end)))
    return cond


def _trades(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    feed = read_landed(spark, base_dir, "trade_feed")
    if start is not None or end is not None:
        feed = feed.filter(_time_range(start, end))
    return distinct_trades(feed)


def _dsum(c):
    return F.sum(c).cast("double")


def commission_by_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading fees paid by each user per fee asset."""
    t = _trades(spark, base_dir)
    return (t.groupBy("id_user", "commission_asset")
            .agg(_dsum("commission_dec").alias("total_commission"),
                 F.count(F.lit(1)).alias("n_trades")))


def user_symbol_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought / sold quantity and quote per user and pair, average buy price, count."""
    t = _trades(spark, base_dir)
    zero = F.lit(0).cast("decimal(38,12)")
    buy, sell = F.col("is_buyer"), ~F.col("is_buyer")
    g = t.groupBy("id_user", "symbol").agg(
        F.sum(F.when(buy, F.col("qty_dec")).otherwise(zero)).alias("bq"),
        F.sum(F.when(buy, F.col("quote_dec")).otherwise(zero)).alias("bv"),
        F.sum(F.when(sell, F.col("qty_dec")).otherwise(zero)).alias("sq"),
        F.sum(F.when(sell, F.col("quote_dec")).otherwise(zero)).alias("sv"),
        F.count(F.lit(1)).alias("n_trades"))
    return g.select(
        "id_user", "symbol",
        F.col("bq").cast("double").alias("buy_qty"),
        F.col("bv").cast("double").alias("buy_quote"),
        F.col("sq").cast("double").alias("sell_qty"),
        F.col("sv").cast("double").alias("sell_quote"),
        F.when(F.col("bq") != 0, F.col("bv").cast("double") / F.col("bq").cast("double"))
        .alias("avg_buy_price"),
        "n_trades")


def maker_taker_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of fills made as maker, and the maker quote volume, per pair and month."""
    t = _trades(spark, base_dir)
    maker = F.col("is_maker")
    return (t.groupBy("symbol", month_start("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 (F.sum(F.when(maker, 1).otherwise(0)) / F.count(F.lit(1))).alias("maker_share"),
                 F.coalesce(_dsum(F.when(maker, F.col("quote_dec"))), F.lit(0.0))
                 .alias("maker_quote")))


def top_traders_by_volume(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The top-n users by quote volume in each pair (ties: smaller user id first).

    Ranking runs over one row per (pair, user), cut to the top n inside hash
    buckets of users first, so even the busiest pair never sorts all its users
    in one task.
    """
    t = _trades(spark, base_dir)
    vol = t.groupBy("symbol", "id_user").agg(F.sum("quote_dec").alias("v"))
    ranked = top_n_per_group(vol, ["symbol"], [F.col("v").desc(), F.col("id_user").asc()],
                             top_n, ["id_user"], rank_col="rank")
    return (ranked
            .select("symbol", F.col("rank").cast("int").alias("rank"), "id_user",
                    F.col("v").cast("double").alias("volume")))


def approx_distinct_traders(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trading users per pair and UTC day."""
    t = valid_trade_rows(read_landed(spark, base_dir, "trade_feed"))
    return (t.groupBy("symbol", utc_date("time").alias("day"))
            .agg(F.approx_count_distinct("id_user", rsd).alias("traders")))


def approx_trade_size_quantiles(spark: SparkSession, base_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of trade quote size per pair (exact trade count).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, with rank error at most n / accuracy.
    """
    t = _trades(spark, base_dir)
    q = F.percentile_approx("quote_qty", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return g.select("symbol", "n_trades", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_pairs(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Pairs carrying at least ``share`` of all fills, with their fill counts.

    Counting per pair is an aggregate combined map-side (output: one row per
    pair); the grand total is a scalar subquery over those counts.
    """
    t = _trades(spark, base_dir)
    per = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"))
    total = per.agg(F.sum("n_trades")).scalar()
    return per.filter(F.col("n_trades") >= F.lit(share) * total).select("symbol", "n_trades")


def daily_klines_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily OHLCV candles per pair from the users' own fills."""
    t = _trades(spark, base_dir).withColumn("open_time", day_start("time"))
    return ohlcv(t, ["symbol", "open_time"])


def ticker_24h(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    """24-hour ticker per pair at ``as_of`` from the users' fills; no change in percent from an open of zero."""
    end = dt.datetime.fromisoformat(as_of)
    t = _trades(spark, base_dir, end - dt.timedelta(hours=24), end)
    c = ohlcv(t, ["symbol"])
    return c.select("symbol", "open", "high", "low", F.col("close").alias("last"), "volume",
                    "quote_volume", F.col("num_trade").alias("n_trades"),
                    F.when(F.col("open") != 0, (F.col("close") - F.col("open")) / F.col("open") * 100)
                    .alias("change_pct"))


def running_position(spark: SparkSession, base_dir: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Base-asset position of each user in each pair after every fill (time, then id)."""
    t = _trades(spark, base_dir).withColumn("chunk", chunk_of("time_ms", chunk_ms))
    signed = F.when(F.col("is_buyer"), F.col("qty_dec")).otherwise(-F.col("qty_dec"))
    r = running_sums(t, ["id_user", "symbol"], ["time_ms", "id"], "chunk",
                     {"position": signed})
    return r.select("id_user", "symbol", "id", "time",
                    F.col("position").cast("double").alias("position"))


def realized_pnl_fifo(spark: SparkSession, base_dir: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Realized profit per user and pair by FIFO matching of sells against earlier buys."""
    return fifo_realized(_trades(spark, base_dir), chunk_ms)


def traded_symbols(spark: SparkSession, base_dir: str, start: str = "2024-01-01",
                   end: str = "2024-07-01") -> DataFrame:
    """Distinct pairs with a valid fill in [start, end): the trade-fetch work list."""
    feed = read_landed(spark, base_dir, "trade_feed").filter(_time_range(start, end))
    return valid_trade_rows(feed).select("symbol").distinct()


def user_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users, fills and new registrations per UTC day."""
    t = _trades(spark, base_dir)
    acts = (t.groupBy(utc_date("time").alias("day"))
            .agg(F.countDistinct("id_user").alias("active_users"),
                 F.count(F.lit(1)).alias("n_trades")))
    regs = (read_landed(spark, base_dir, "accounts")
            .groupBy(utc_date("registered_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_users")))
    j = acts.join(regs, "day", "full")
    return j.select("day",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
                    F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))


def loaded_trades(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    """Distinct valid trades landed before the run time, as the trades table holds them."""
    return distinct_trades(read_landed(spark, base_dir, "trade_feed").filter(F.col("fetched_at") < ntz(as_of)))


def candles_by_interval(spark: SparkSession, base_dir: str, as_of: str = "2025-03-01 00:00:00",
                        store: TableStore | None = None) -> DataFrame:
    """Minute, hour, day and month candles of every pair, written as the table ``candles``.

    Trades are read once, for the minutes; every longer candle is merged from the next shorter ones.
    """
    store = store or TableStore.for_run(spark, "candles")
    parts, candles = trade_parts(loaded_trades(spark, base_dir, as_of)), []
    for interval, unit in INTERVALS.items():
        if candles:
            parts = merged_parts(parts, unit)
        store.publish(f"candle_parts_{interval}", parts)
        parts = store.read(f"candle_parts_{interval}")
        candles.append(parts.select(
            "symbol", F.lit(interval).alias("interval"), "open_time", F.col("first.price").alias("open"), "high", "low",
            F.col("last.price").alias("close"), F.col("volume").cast("double").alias("volume"),
            F.col("quote_volume").cast("double").alias("quote_volume"), "num_trade"))
    store.publish("candles", reduce(DataFrame.unionByName, candles))
    return store.read("candles")


# 2 ** 14 registers: a standard error below 1 %, so that 5 % are never missed in practice.
SKETCH = 14


def store_daily_traders(trades: DataFrame, store: TableStore) -> None:
    """Write who traded each pair on each day, as sketches of a few kilobytes, to ``daily_traders``."""
    store.publish("daily_traders", trades.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.hll_sketch_agg("id_user", F.lit(SKETCH)).alias("traders")))


def traders_between(store: TableStore, first: str, last: str) -> DataFrame:
    """Approximate distinct traders per pair from day ``first`` to ``last``, from the stored sketches alone."""
    days = store.read("daily_traders").filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("symbol").agg(F.hll_sketch_estimate(F.hll_union_agg("traders")).alias("traders"))


def rolling_active_traders(spark: SparkSession, base_dir: str, as_of: str = "2025-03-01 00:00:00",
                           store: TableStore | None = None) -> DataFrame:
    """Approximate distinct traders per pair over the last 7, 30 and 365 days of every trading day.

    A pair's sketches, one per day, are merged over each period; trades are read once.
    """
    store = store or TableStore.for_run(spark, "active-traders")
    store_daily_traders(loaded_trades(spark, base_dir, as_of), store)
    days = Window.partitionBy("symbol").orderBy(F.unix_date("day"))
    return store.read("daily_traders").select("symbol", "day", *[
        F.hll_sketch_estimate(F.hll_union_agg("traders").over(days.rangeBetween(1 - n, 0))).alias(f"traders_{n}d")
        for n in (7, 30, 365)])


def off_market_trades(spark: SparkSession, base_dir: str, as_of: str = "2025-03-01 00:00:00",
                      hours: int = 24, percent: float = 10.0) -> DataFrame:
    """Trades priced more than ``percent`` away from the pair's median price in the ``hours`` before.

    Points out mistyped prices and fills against a thin order book.
    """
    trades = loaded_trades(spark, base_dir, as_of).select("id_user", "symbol", "id", "time", "price", "time_ms")
    near = preceding_medians(trades, "symbol", "time_ms", "price", hours * HOUR_MS)
    off = F.col("price") - F.col("median")
    return near.filter((F.col("median") != 0) & (F.abs(off) > F.abs("median") * (percent / 100))).select(
        "id_user", "symbol", "id", "time", "price", F.col("median").alias("market_price"), "n_before",
        (100 * off / F.col("median")).alias("deviation_pct"))
