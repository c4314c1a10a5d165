"""Fetch planning: effective starts, request grids, history lengths and the
newest-N dividend view that a limited history request returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.numbers import is_plain_decimal, parse_double
from kontor.functions.times import ms_to_ts, ntz, ts_to_ms, ts_to_ms_whole_seconds
from kontor.operators.catalogues import latest_time, rows_at, symbol_fetches, symbols_of
from kontor.operators.pages import dividend_records
from kontor.operators.spread import join_per_key
from kontor.operators.topn import top_n_per_group
from kontor.sources import read_landed

WATERMARK = "2024-06-01 00:00:00"
AS_OF = "2024-12-01 00:00:00"


def effective_starts(accounts: DataFrame, watermark) -> DataFrame:
    """id_user, start_date = the later of the stored watermark and registration.

    ``greatest`` skips nulls, so with no stored watermark the start is the
    registration time (a cross join with an empty watermark would drop users).
    """
    wm = watermark if not isinstance(watermark, (str, type(None))) else ntz(watermark)
    return accounts.select("id_user", F.greatest(wm, F.col("registered_at")).alias("start_date"))


def effective_start(spark: SparkSession, base_dir: str, watermark: str | None = WATERMARK) -> DataFrame:
    """Per user, the start of the next incremental fetch."""
    return effective_starts(read_landed(spark, base_dir, "accounts"), watermark)


def tradable_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    f = symbol_fetches(read_landed(spark, base_dir, "symbol_feed"))
    return (symbols_of(rows_at(f, latest_time(f))).filter(F.col("status") == "TRADING")
            .select("symbol").distinct())


def request_grid(spark: SparkSession, base_dir: str, watermark: str = WATERMARK,
                 as_of: str = AS_OF) -> DataFrame:
    """Order-history fetch plan: every user with every tradable pair and its window.

    The plan is by definition users x pairs; pairs are bounded by the exchange's listings.
    """
    starts = effective_start(spark, base_dir, watermark)
    pairs = tradable_pairs(spark, base_dir)
    return starts.crossJoin(pairs).select(
        "id_user", "symbol",
        ts_to_ms_whole_seconds("start_date").cast("bigint").alias("start_ms"),
        ts_to_ms(ntz(as_of)).cast("bigint").alias("end_ms"))


def days_to_fetch_of(accounts: DataFrame, watermark, as_of) -> DataFrame:
    s = effective_starts(accounts, watermark)
    return s.select("id_user", F.datediff(F.to_date(ntz(as_of)), F.to_date("start_date"))
                    .cast("int").alias("limit_div"))


def days_to_fetch(spark: SparkSession, base_dir: str, watermark: str = WATERMARK,
                  as_of: str = AS_OF) -> DataFrame:
    """Whole calendar days of dividend history the next run asks for, per user."""
    return days_to_fetch_of(read_landed(spark, base_dir, "accounts"), watermark, as_of)


def last_n_dividends(spark: SparkSession, base_dir: str, watermark: str = WATERMARK,
                     as_of: str = AS_OF) -> DataFrame:
    """Each user's newest N dividends per asset, N = that user's days to fetch."""
    n = days_to_fetch_of(read_landed(spark, base_dir, "accounts"), watermark, as_of)
    rec = dividend_records(read_landed(spark, base_dir, "dividend_pages"))
    d = (rec.filter(F.col("id").isNotNull() & is_plain_decimal("amount"))
         .dropDuplicates(["id_user", "id"])
         .select("id_user", "asset", "id", parse_double("amount").alias("amount"),
                 ms_to_ts("divTime").alias("div_time"),
                 F.col("id").try_cast("decimal(38,0)").alias("id_num")))
    d = join_per_key(d, n.filter(F.col("limit_div") > 0), "id_user", ["id"])
    top = top_n_per_group(d, ["id_user", "asset"],
                          [F.col("div_time").desc_nulls_last(), F.col("id_num").desc(),
                           F.col("id").desc()],
                          F.col("limit_div"), ["id"])
    return top.select("id_user", "asset", "id", "amount", "div_time",
                      F.col("rn").cast("int").alias("rn"))
