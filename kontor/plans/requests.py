"""What the next run has to request: trades, dividends, and gaps in the transfer histories.

Every plan is also published as a table of the store, for the fetcher to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.json import is_json_array, parse_object
from kontor.functions.times import ms_to_ts, ntz, parse_text_time, ts_to_ms, ts_to_ms_whole_seconds
from kontor.operators.catalogues import latest_time, rows_at
from kontor.operators.orders import version_is_valid
from kontor.operators.pages import dividend_records
from kontor.operators.paging import page_windows
from kontor.plans.planning import AS_OF, WATERMARK, days_to_fetch_of, effective_starts
from kontor.sources import payloads as P
from kontor.sources import read_landed
from kontor.storage.tables import TableStore

RUN_TIME = "2025-03-01 00:00:00"
HISTORY_BEGIN = "2017-01-01 00:00:00"
PAGE_CAP = 500          # a page with so many records may lack older ones
WINDOW_MS = 30 * 86_400_000


def _published(spark: SparkSession, store: TableStore | None, name: str, plan: DataFrame) -> DataFrame:
    store = store or TableStore.for_run(spark, name.replace("_", "-"))
    store.publish(name, plan)
    return store.read(name)


def trade_requests(spark: SparkSession, base_dir: str, watermark: str = WATERMARK, as_of: str = AS_OF,
                   store: TableStore | None = None) -> DataFrame:
    """Every user with every pair that occurs in the orders landed before the run.

    The plan is by definition users x pairs; pairs are bounded by the exchange's listings.
    """
    orders = read_landed(spark, base_dir, "order_feed").filter(F.col("fetched_at") < ntz(as_of))
    pairs = orders.filter(version_is_valid() & F.col("symbol").isNotNull()).select("symbol").distinct()
    plan = effective_starts(read_landed(spark, base_dir, "accounts"), watermark).crossJoin(pairs).select(
        "id_user", "symbol", ts_to_ms_whole_seconds("start_date").cast("bigint").alias("start_ms"),
        ts_to_ms(ntz(as_of)).cast("bigint").alias("end_ms"))
    return _published(spark, store, "trade_requests", plan)


def dividend_requests(spark: SparkSession, base_dir: str, watermark: str = WATERMARK,
                      as_of: str = RUN_TIME, store: TableStore | None = None) -> DataFrame:
    """Dividend requests per user and listed asset.

    A full page over all assets may have lost older rows, so each asset is fetched again by
    itself until a page of its own lands after the user's last full page. Other assets are
    brought up to date over the days since the user's last run.
    """
    landed = lambda table: read_landed(spark, base_dir, table).filter(F.col("fetched_at") < ntz(as_of))
    accounts, coins = read_landed(spark, base_dir, "accounts"), landed("coin_feed")
    assets = rows_at(coins, latest_time(coins)).select(F.col("coin").alias("asset")).dropna().distinct()
    pages = (landed("dividend_pages").withColumn("page", parse_object("body", P.DIVIDEND_PAGE))
             .filter(F.col("page.rows").isNotNull()))
    full = (pages.filter(F.col("asset").isNull() & (F.size("page.rows") >= PAGE_CAP))
            .groupBy("id_user").agg(F.max("fetched_at").alias("full_at")))
    own = pages.groupBy("id_user", "asset").agg(F.max("fetched_at").alias("own_at"))
    users = days_to_fetch_of(accounts, watermark, as_of).join(full, "id_user", "left")
    again = F.col("full_at").isNotNull() & (F.col("own_at").isNull() | (F.col("own_at") <= F.col("full_at")))
    plan = (users.crossJoin(assets).join(own, ["id_user", "asset"], "left")
            .filter(again | (F.col("limit_div") >= 1))
            .select("id_user", "asset", F.when(again, "refetch").otherwise("update").alias("reason"),
                    F.when(again, PAGE_CAP).otherwise(F.col("limit_div")).cast("int").alias("request_limit")))
    return _published(spark, store, "dividend_requests", plan)


def uncovered(covers: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The parts of each wanted time range that no cover holds, cut into windows.

    covers: keys, s, e (epoch ms, e exclusive); wanted: keys, lo, hi, one row per key. Covers
    are reduced to one per start before the window function, so repeated pages cost nothing
    there. Returns keys, start_ms, end_ms (exclusive).
    """
    none = F.lit(None).cast("bigint")
    marks = (covers.select(*keys, "s", "e", none.alias("lo"), none.alias("hi"))
             .unionByName(wanted.select(*keys, F.col("hi").alias("s"), F.col("hi").alias("e"), "lo", "hi"))
             .groupBy(*keys, "s").agg(*[F.max(c).alias(c) for c in ("e", "lo", "hi")]))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    gaps = marks.select(*keys, F.max("lo").over(whole).alias("lo"), F.max("e").over(before).alias("held"),
                        F.least("s", F.max("hi").over(whole)).alias("until"))
    # greatest() skips a missing earlier cover.
    gaps = (gaps.filter(F.col("lo").isNotNull()).withColumn("since", F.greatest("lo", "held"))
            .filter(F.col("since") < F.col("until")))
    return gaps.select(*keys, "until", F.explode(F.sequence(
        F.col("since"), F.col("until") - 1, F.lit(WINDOW_MS).cast("bigint"))).alias("start_ms")).select(
        *keys, "start_ms", F.least(F.col("start_ms") + WINDOW_MS, "until").alias("end_ms"))


def _cover(start: str, end: str, n_records: Column, oldest: Column) -> list[Column]:
    """What a page covers: its window up to its landing; a full page only after its oldest record."""
    after = F.when(oldest.isNotNull(), F.greatest(F.col(start), oldest + 1))
    return [F.when(n_records >= PAGE_CAP, after).otherwise(F.col(start)).alias("s"),
            F.least(F.col(end), ts_to_ms("fetched_at")).cast("bigint").alias("e")]


def fiat_covers(pages: DataFrame) -> DataFrame:
    """id_user, kind, transaction_type, s, e of every fiat page with a data array."""
    times = F.from_json("body", "data array<struct<createTime: bigint>>")["data"]["createTime"]
    parsed = pages.withColumn("page", parse_object("body", P.FIAT_PAGE)).filter(F.col("page.data").isNotNull())
    return parsed.select("id_user", "kind", "transaction_type", *_cover(
        "begin_time", "end_time", F.size("page.data"), F.array_min(times))).filter("s < e")


def crypto_covers(pages: DataFrame) -> DataFrame:
    """id_user, direction, s, e of every crypto transfer page that holds an array."""
    records = F.from_json("body", "array<struct<insertTime: bigint, applyTime: string>>")
    times = F.transform(records, lambda r: F.coalesce(r["insertTime"], ts_to_ms(parse_text_time(r["applyTime"]))))
    return pages.filter(is_json_array("body")).select("id_user", "direction", *_cover(
        "start_time", "end_time", F.json_array_length("body"), F.array_min(times))).filter("s < e")


def history_fetch_plan(spark: SparkSession, base_dir: str, as_of: str = RUN_TIME,
                       store: TableStore | None = None) -> DataFrame:
    """Windows still to request until every user's six transfer histories are complete.

    Failed requests, missing windows and what a full page cut off are alike: time that no
    landed page covers.
    """
    first = F.col("transaction_type") == 0
    fiat = fiat_covers(read_landed(spark, base_dir, "fiat_pages")).select("id_user", F.when(
        F.col("kind") == "transfer", F.when(first, "fiat deposit").otherwise("fiat withdraw"))
        .otherwise(F.when(first, "fiat buy").otherwise("fiat sell")).alias("history"), "s", "e")
    crypto = crypto_covers(read_landed(spark, base_dir, "transfer_pages")).select(
        "id_user", F.concat(F.lit("crypto "), "direction").alias("history"), "s", "e")
    histories = ["crypto deposit", "crypto withdraw", "fiat deposit", "fiat withdraw", "fiat buy", "fiat sell"]
    wanted = read_landed(spark, base_dir, "accounts").select("id_user").distinct().select(
        "id_user", F.explode(F.array(*map(F.lit, histories))).alias("history"),
        ts_to_ms(ntz(HISTORY_BEGIN)).cast("bigint").alias("lo"), ts_to_ms(ntz(as_of)).cast("bigint").alias("hi"))
    return _published(spark, store, "history_fetch_plan",
                      uncovered(crypto.unionByName(fiat), wanted, ["id_user", "history"]))


def unfetched_fiat_windows(spark: SparkSession, base_dir: str,
                           as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Fiat history since registration that no page with a data array covers, per request kind."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(t).alias("transaction_type"))
                      for k in ("transfer", "trade") for t in (0, 1)])
    wanted = (read_landed(spark, base_dir, "accounts").groupBy("id_user").agg(F.min("registered_at").alias("at"))
              .select("id_user", ts_to_ms(F.to_date("at").cast("timestamp_ntz")).cast("bigint").alias("lo"),
                      ts_to_ms(ntz(as_of)).cast("bigint").alias("hi"), F.explode(kinds).alias("k"))
              .select("id_user", "k.*", "lo", "hi").filter("lo < hi"))
    gaps = uncovered(fiat_covers(read_landed(spark, base_dir, "fiat_pages")), wanted,
                     ["id_user", "kind", "transaction_type"])
    return gaps.select("id_user", "kind", "transaction_type", ms_to_ts("start_ms").alias("window_start"),
                       ms_to_ts("end_ms").alias("window_end"), F.col("start_ms").alias("begin_time"),
                       F.col("end_ms").alias("end_time"))


def refetch_windows(spark: SparkSession, base_dir: str, as_of: str = RUN_TIME, page: int = PAGE_CAP,
                    store: TableStore | None = None) -> DataFrame:
    """Requests that fetch every known order, trade and dividend history again.

    Histories are cut where known records would fill a page, so no answer is cut off. Records count
    whether or not their amounts are valid.
    """
    def records(rows: DataFrame, history: str, record: str, time: str, symbol: Column) -> DataFrame:
        key = F.to_json(F.struct(F.lit(history).alias("history"), "id_user", symbol.alias("symbol")))
        return rows.select(key.alias("history"), F.col(record).cast("string").alias("record"), F.col(time).alias("time"))

    landed = lambda table: read_landed(spark, base_dir, table)
    known = (records(landed("order_feed"), "orders", "orderId", "time", F.col("symbol"))
             .unionByName(records(landed("trade_feed"), "trades", "id", "time", F.col("symbol")))
             .unionByName(records(dividend_records(landed("dividend_pages")), "dividends", "id", "divTime",
                                  F.lit(None).cast("string"))))
    # Both ends are whole seconds of UTC.
    since, until = (spark.range(1).select(ts_to_ms(ntz(HISTORY_BEGIN)), ts_to_ms(ntz(as_of))).first())
    key = F.from_json("history", "history string, id_user bigint, symbol string").alias("key")
    plan = page_windows(known, since, until, page).select(key, "start_ms", "end_ms", "n_known")
    return _published(spark, store, "refetch_windows", plan.select("key.*", "start_ms", "end_ms", "n_known"))
