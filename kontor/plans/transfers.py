"""Money movements: crypto transfers, fiat flows, dividends and the backfill plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.json import object_is_valid, parse_object
from kontor.functions.numbers import is_plain_decimal, parse_decimal, parse_double
from kontor.functions.times import add_days, micros_between, month_start, ms_to_ts, ntz, parse_text_time, ts_to_ms
from kontor.operators.graph import connected_components
from kontor.operators.pages import deposit_records, dividend_records, fiat_records, withdrawal_records
from kontor.session import shared_dir
from kontor.sources import payloads as P
from kontor.sources import read_landed
from kontor.storage.tables import TableStore

INTERNAL_PREFIX = "Internal transfer"


def internal_transfer_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each internal withdrawal paired with the deposit carrying the same txId and coin."""
    pages = read_landed(spark, base_dir, "transfer_pages")
    wd = (withdrawal_records(pages).dropDuplicates(["id_user", "id"])
          .filter(F.col("txId").startswith(INTERNAL_PREFIX))
          .select(F.col("txId").alias("tx_id"), "coin", F.col("id_user").alias("from_user"),
                  parse_double("amount").alias("amount"),
                  parse_text_time("applyTime").alias("withdraw_time")))
    dep = (deposit_records(pages).dropDuplicates(["id_user", "txId", "coin"])
           .filter(F.col("txId").startswith(INTERNAL_PREFIX))
           .select(F.col("txId").alias("tx_id"), "coin", F.col("id_user").alias("to_user"),
                   ms_to_ts("insertTime").alias("deposit_time")))
    return wd.join(dep, ["tx_id", "coin"]).select(
        "tx_id", "coin", "from_user", "to_user", "amount", "withdraw_time", "deposit_time")


def address_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users linked, directly or through others, by withdrawing to a common address."""
    pages = read_landed(spark, base_dir, "transfer_pages")
    edges = (withdrawal_records(pages)
             .filter(F.col("address").isNotNull() & (F.col("address") != ""))
             .select("id_user", F.col("address").alias("value")))
    return connected_components(edges, "id_user", "value")


def net_crypto_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed deposits, completed withdrawals with fees, and the net per user and coin."""
    pages = read_landed(spark, base_dir, "transfer_pages")
    dep = (deposit_records(pages)
           .filter((F.col("status") == 1) & is_plain_decimal("amount"))
           .dropDuplicates(["id_user", "txId", "coin"])
           .select("id_user", "coin", parse_decimal("amount").alias("dep"),
                   F.lit(None).cast("decimal(38,12)").alias("wd")))
    wd = (withdrawal_records(pages)
          .filter((F.col("status") == 6) & is_plain_decimal("amount")
                  & is_plain_decimal("transactionFee"))
          .dropDuplicates(["id_user", "id"])
          .select("id_user", "coin", F.lit(None).cast("decimal(38,12)").alias("dep"),
                  (parse_decimal("amount") + parse_decimal("transactionFee")).alias("wd")))
    g = dep.unionByName(wd).groupBy("id_user", "coin").agg(
        F.coalesce(F.sum("dep"), F.lit(0)).alias("d"), F.coalesce(F.sum("wd"), F.lit(0)).alias("w"))
    return g.select("id_user", "coin", F.col("d").cast("double").alias("deposited"),
                    F.col("w").cast("double").alias("withdrawn"),
                    (F.col("d") - F.col("w")).cast("double").alias("net"))


def fiat_volume_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed fiat volume per month, fiat currency and flow (D / W / B / S)."""
    rec = fiat_records(read_landed(spark, base_dir, "fiat_pages"))
    is_transfer = F.col("kind") == "transfer"
    zero = F.col("transaction_type") == 0
    flow = (F.when(is_transfer, F.when(zero, "D").otherwise("W"))
            .otherwise(F.when(zero, "B").otherwise("S")))
    amount = F.when(is_transfer, F.col("indicatedAmount")).otherwise(F.col("sourceAmount"))
    done = (rec.filter((F.col("status") == "Completed") & is_plain_decimal(amount))
            .select("id_user", "kind", "orderNo", flow.alias("flow"),
                    F.col("fiatCurrency").alias("fiat_currency"),
                    month_start(ms_to_ts("createTime")).alias("month"),
                    parse_decimal(amount).alias("amount"))
            .dropDuplicates(["id_user", "kind", "orderNo"]))
    return (done.groupBy("month", "fiat_currency", "flow")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("amount").cast("double").alias("amount")))


def dividend_income_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend and staking income per user, asset and month."""
    rec = dividend_records(read_landed(spark, base_dir, "dividend_pages"))
    d = (rec.filter(is_plain_decimal("amount")).dropDuplicates(["id_user", "id"])
         .select("id_user", "asset", month_start(ms_to_ts("divTime")).alias("month"),
                 parse_decimal("amount").alias("amount")))
    return (d.groupBy("id_user", "asset", "month")
            .agg(F.count(F.lit(1)).alias("n_dividends"),
                 F.sum("amount").cast("double").alias("amount")))


def withdrawal_confirm_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each withdrawal record carries a confirmNo value, an explicit null or no key."""
    rec = withdrawal_records(read_landed(spark, base_dir, "transfer_pages"))
    state = (F.when(~F.col("has_confirm_no"), "absent")
             .when(F.col("confirmNo").isNull(), "null").otherwise("value"))
    return (rec.dropDuplicates(["id_user", "id"])
            .select("id_user", F.col("id").alias("id_bin"), state.alias("confirm_state"),
                    F.col("confirmNo").alias("confirmno")))


# ------------------------------------------------------------------ backfill
BACKFILL_ORIGIN = dt.datetime(2017, 1, 1)
BACKFILL_SPAN_DAYS = 30
# The fetcher steps 31 days between 30-day windows, leaving a one-day gap.
BACKFILL_STEP_DAYS = 31


def backfill_windows(spark: SparkSession, origin: dt.datetime = BACKFILL_ORIGIN,
                     until: dt.datetime = dt.datetime(2025, 1, 1),
                     span_days: int = BACKFILL_SPAN_DAYS,
                     step_days: int = BACKFILL_STEP_DAYS) -> DataFrame:
    """The request windows: start = origin + k * step while start <= until, end = start + span."""
    seq = F.sequence(ntz(origin), ntz(until), F.make_dt_interval(F.lit(step_days)))
    return (spark.range(1).select(F.explode(seq).alias("start_date"))
            .select("start_date",
                    add_days("start_date", span_days).alias("end_date")))


def outside_backfill_windows(ts, origin: dt.datetime = BACKFILL_ORIGIN,
                             until: dt.datetime = dt.datetime(2025, 1, 1),
                             span_days: int = BACKFILL_SPAN_DAYS,
                             step_days: int = BACKFILL_STEP_DAYS):
    """True when ``ts`` lies in no closed window [start, start + span].

    Arithmetic instead of a range join: the only candidate window of a time is
    k = floor((ts - origin) / step), so no row is ever paired with windows.
    """
    day_us = 86_400_000_000
    off = micros_between(ntz(origin), ts)
    k = F.floor(off / F.lit(step_days * day_us))
    k_max = (until - origin) // dt.timedelta(days=step_days)
    inside = ((off >= 0) & (k <= k_max)
              & (off - k * F.lit(step_days * day_us) <= F.lit(span_days * day_us)))
    return ~inside


def backfill_gap_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiat records whose creation time falls in the gaps between backfill windows."""
    rec = fiat_records(read_landed(spark, base_dir, "fiat_pages"))
    t = rec.select("id_user", "kind", F.col("orderNo").alias("orderno"),
                   ms_to_ts("createTime").alias("create_time"))
    return (t.filter(F.col("create_time").isNotNull()
                     & outside_backfill_windows(F.col("create_time")))
            .dropDuplicates(["id_user", "kind", "orderno"]))


# --------------------------------------------------------- page saturation
PAGE_CAP = 500


def page_saturation(spark: SparkSession, base_dir: str, cap: int = PAGE_CAP,
                    store: TableStore | None = None) -> DataFrame:
    """Dividend pages that hit the row cap; saturated requests form the refetch plan."""
    pages = read_landed(spark, base_dir, "dividend_pages")
    parsed = pages.withColumn("page", parse_object("body", P.DIVIDEND_PAGE))
    ok = parsed.filter(object_is_valid("page"))
    n = F.when(F.col("page.rows").isNull(), F.lit(0)).otherwise(F.size("page.rows"))
    out = ok.select("id_user", "asset", "fetched_at", n.cast("int").alias("n_rows"),
                    (n >= cap).alias("saturated"), F.sha2("body", 256).alias("print"))
    # Repeated pages are told by a print of the body, so whole bodies are not shuffled.
    out = out.dropDuplicates().drop("print")
    store = store or TableStore.for_run(spark, "page-saturation")
    store.publish("dividend_refetch_plan",
                  out.filter("saturated").select("id_user", "asset", "fetched_at"))
    return out


# ------------------------------------------------------------- fetch plan
def backfill_plan_of(accounts: DataFrame, as_of: str = "2025-01-01 00:00:00",
                     span_days: int = BACKFILL_SPAN_DAYS) -> DataFrame:
    """Per user, the history windows to request: from the registration day, windows
    of ``span_days``, each starting where the last one ends, while the start is not after as_of.

    One row per user and window (a few dozen per user over the history), built
    with ``sequence`` inside each row, so the plan grows with the users only.
    """
    day0 = F.to_date("registered_at").cast("timestamp_ntz")
    starts = F.sequence(day0, ntz(as_of), F.make_dt_interval(F.lit(span_days)))
    w = (accounts.filter(day0 <= ntz(as_of))
         .select("id_user", F.explode(starts).alias("window_start")))
    end = add_days("window_start", span_days)
    return w.select("id_user", "window_start", end.alias("window_end"),
                    ts_to_ms("window_start").alias("begin_time"), ts_to_ms(end).alias("end_time"))


def backfill_plan(spark: SparkSession, base_dir: str,
                  as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """The fiat-history request windows of every registered user up to ``as_of``."""
    return backfill_plan_of(read_landed(spark, base_dir, "accounts"), as_of)


# ------------------------------------------------------------------ trails
def transfer_trails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which users money can have reached from each user over internal transfers.

    Returns from_user, to_user, hops (fewest transfers) and first_arrival. Every round follows the
    pairs that the last one found or found to be reached earlier by one more transfer. Whoever holds the
    money earliest can pass it on by every later transfer, so one time per pair is enough, and trails
    that turn in circles end by themselves.
    """
    shared_dir(spark)  # makes sure the checkpoint folder is set before checkpoint()
    steps = (internal_transfer_matches(spark, base_dir).dropna(subset=["from_user", "to_user", "withdraw_time", "deposit_time"])
             .select("from_user", "to_user", "withdraw_time", "deposit_time").distinct().checkpoint())
    arrival = F.min("deposit_time").alias("first_arrival")
    known = steps.filter("from_user != to_user").groupBy("from_user", "to_user").agg(
        F.lit(1).alias("hops"), arrival).withColumn("changed", F.lit(True)).checkpoint()
    onward = steps.select(F.col("from_user").alias("via"), F.col("to_user").alias("next"), "withdraw_time", "deposit_time")
    hops = 1
    while not known.filter("changed").isEmpty():
        hops += 1
        found = (known.filter("changed").join(onward, F.col("to_user") == F.col("via"))
                 .filter("withdraw_time >= first_arrival and next != from_user")
                 .groupBy("from_user", F.col("next").alias("to_user")).agg(arrival))
        found = found.select("from_user", "to_user", F.col("first_arrival").alias("again"))
        both = known.join(found, ["from_user", "to_user"], "full")
        known = both.select(
            "from_user", "to_user", F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.least("first_arrival", "again").alias("first_arrival"),
            F.coalesce(F.col("again") < F.col("first_arrival"), F.col("first_arrival").isNull()).alias("changed")).checkpoint()
    return known.drop("changed")
