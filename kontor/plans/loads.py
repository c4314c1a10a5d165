"""Loading landed data into the target tables, for all users in one plan.

Every load follows the same steps: read the landed rows after the stored
watermark and before the run time, quarantine rows that fail validation,
type and reduce them to one row per natural key, then either append only keys
the table does not hold yet (facts) or merge newer versions over older ones
(orders, whose state changes).  The watermark is stamped only after the write
has committed, so a stopped run is simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators import pages as PG
from kontor.operators.ids import assign_ids
from kontor.operators.spread import join_per_key
from kontor.operators.orders import ORDER_COLUMNS, current_orders, order_is_valid
from kontor.operators.trades import TRADE_COLUMNS, TRADE_KEY, distinct_trades, trade_is_valid
from kontor.functions.json import is_json_array, is_json_object
from kontor.functions.times import ntz, ts_to_ms
from kontor.sources import read_landed
from kontor.storage.control import stamp, watermark_of, watermarks
from kontor.storage.schemas import TARGET_SCHEMAS
from kontor.storage.tables import TableStore
from kontor.storage.writes import (PART, append_new_keys, append_new_rows, conform, merge_newest,
                                   merge_newest_by_partition)

AS_OF = "2025-03-01 00:00:00"


@dataclass
class LoadSpec:
    """How one target table is loaded from one landed feed."""
    table: str
    feed: str
    key: list[str]
    rows: Callable[[DataFrame], DataFrame]
    columns: list[str]
    bad: Callable[[DataFrame], DataFrame] | None = None
    select_feed: Callable[[DataFrame], DataFrame] | None = None
    merge_order: list[str] = field(default_factory=list)
    # Event-time column whose date partitions an append-only table.  Every copy
    # of a record carries the same event time, so a key can only repeat inside
    # its own date partition and the new-key test reads only touched dates.
    date_col: str | None = None
    # For paged feeds whose rejected records are kept: the records of valid pages (from which
    # ``rows`` then starts) and the condition of those that fail validation.
    records: Callable[[DataFrame], DataFrame] | None = None
    is_rejected: Callable[[], Column] | None = None


def _bad_object_pages(pages):
    return pages.filter(~is_json_object("body"))


def _bad_array_pages(pages):
    return pages.filter(~is_json_array("body"))


def _merge_orders(feed: DataFrame) -> DataFrame:
    return current_orders(feed).drop("last_seen")


SPECS: dict[str, LoadSpec] = {
    "orders": LoadSpec(
        "orders", "order_feed", ["id_user", "symbol", "id_order"], _merge_orders,
        ORDER_COLUMNS, bad=lambda f: f.filter(~order_is_valid()),
        merge_order=["update_ms", "fetched_at"], date_col="time"),
    "trades": LoadSpec(
        "trades", "trade_feed", TRADE_KEY,
        lambda f: distinct_trades(f).select(*TRADE_COLUMNS), TRADE_COLUMNS,
        bad=lambda f: f.filter(~trade_is_valid()), date_col="time"),
    "dividends": LoadSpec(
        "dividends", "dividend_pages", PG.DIVIDEND_KEY,
        lambda r: PG.typed_dividends(r).select(*PG.DIVIDEND_COLUMNS), PG.DIVIDEND_COLUMNS,
        bad=_bad_object_pages, date_col="div_time", records=PG.dividend_records,
        is_rejected=lambda: ~PG.dividend_is_valid()),
    "deposits_crypto": LoadSpec(
        "deposits_crypto", "transfer_pages", PG.DEPOSIT_KEY,
        lambda f: PG.deposits(f).select(*PG.DEPOSIT_COLUMNS), PG.DEPOSIT_COLUMNS,
        bad=_bad_array_pages, date_col="inserttime",
        select_feed=lambda f: f.filter(F.col("direction") == "deposit")),
    "withdraw_crypto": LoadSpec(
        "withdraw_crypto", "transfer_pages", PG.WITHDRAWAL_KEY,
        lambda r: PG.typed_withdrawals(r).select(*PG.WITHDRAWAL_COLUMNS), PG.WITHDRAWAL_COLUMNS,
        bad=_bad_array_pages, date_col="applytime", records=PG.withdrawal_records,
        is_rejected=lambda: F.col("has_confirm_no") & ~PG.withdrawal_is_valid(),
        select_feed=lambda f: f.filter(F.col("direction") == "withdraw")),
    "deposit_withdraw_fiat": LoadSpec(
        "deposit_withdraw_fiat", "fiat_pages", PG.FIAT_TRANSFER_KEY,
        lambda r: PG.typed_fiat_transfers(r).select(*PG.FIAT_TRANSFER_COLUMNS),
        PG.FIAT_TRANSFER_COLUMNS, bad=_bad_object_pages, date_col="createtime",
        records=lambda f: PG.fiat_records(f, "transfer"),
        is_rejected=lambda: ~PG.fiat_is_valid("transfer"),
        select_feed=lambda f: f.filter(F.col("kind") == "transfer")),
    "buy_sell_fiat": LoadSpec(
        "buy_sell_fiat", "fiat_pages", PG.FIAT_TRADE_KEY,
        lambda r: PG.typed_fiat_trades(r).select(*PG.FIAT_TRADE_COLUMNS), PG.FIAT_TRADE_COLUMNS,
        bad=_bad_object_pages, date_col="createtime",
        records=lambda f: PG.fiat_records(f, "trade"),
        is_rejected=lambda: ~PG.fiat_is_valid("trade"),
        select_feed=lambda f: f.filter(F.col("kind") == "trade")),
}


def landed_batch(feed: DataFrame, spec: LoadSpec, as_of=AS_OF, since=None,
                 users: DataFrame | None = None) -> DataFrame:
    """Landed rows of one load run: after the watermark, before the run time."""
    if spec.select_feed is not None:
        feed = spec.select_feed(feed)
    feed = feed.filter(F.col("fetched_at") < (ntz(as_of) if isinstance(as_of, str) else as_of))
    if since is not None:
        feed = feed.filter(F.col("fetched_at") > ntz(since))
    if users is not None:
        feed = feed.join(users.select("id_user"), "id_user", "left_semi")
    return feed


def write_rows(store: TableStore, spec: LoadSpec, rows: DataFrame) -> None:
    """Merge or append one run's rows into the target table."""
    if spec.merge_order and spec.date_col is not None:
        # State rows are partitioned by the month of a time fixed per key.
        rows = rows.withColumn(PART, F.trunc(F.to_date(spec.date_col), "month"))
        merge_newest_by_partition(store, spec.table, rows, spec.key, spec.merge_order, PART)
    elif spec.merge_order:
        merge_newest(store, spec.table, rows, spec.key, spec.merge_order)
    else:
        append_new_keys(store, spec.table, rows, spec.key, spec.date_col)


def run_load(store: TableStore, feed: DataFrame, spec: LoadSpec, as_of=AS_OF,
             incremental: bool = True, users: DataFrame | None = None,
             complete: bool = True) -> None:
    """One load run of ``spec`` from ``feed`` into ``store``.

    A run that leaves out users the table is kept for is not ``complete`` and must not
    move the table's watermark: the others' rows before it would never be read.
    """
    since = watermark_of(store, spec.table) if incremental else None
    batch = landed_batch(feed, spec, as_of, since, users)
    if spec.bad is not None:
        append_new_rows(store, f"quarantine_{spec.feed}", spec.bad(batch))
    source = batch
    if spec.records is not None:
        # Parsed once for both the rejected records and the rows; only rejected ones keep their text.
        source = (spec.records(batch).withColumn("is_rejected", spec.is_rejected())
                  .withColumn("raw", F.when(F.col("is_rejected"), F.col("raw"))).persist())
    rows = spec.rows(source)
    target = TARGET_SCHEMAS[spec.table]
    # Kept for the run: a write first looks up which months the rows touch.
    rows = conform(rows, target,
                   keep=[c for c in rows.columns if c not in target.fieldNames()]).persist()
    try:
        if spec.records is not None:
            append_new_rows(store, f"quarantine_{spec.table}_records",
                            source.filter("is_rejected").select("id_user", "fetched_at", "raw"))
        write_rows(store, spec, rows)
    finally:
        rows.unpersist()
        if source is not batch:
            source.unpersist()
    if not complete:
        return
    # Stamp only after the write committed: the newest landing time this run read.
    stamp(store, batch.agg(F.max("fetched_at").alias("update_date"))
          .select(F.lit(spec.table).alias("name_table"), "update_date")
          .filter(F.col("update_date").isNotNull()))


def load_table(spark: SparkSession, base_dir: str, table: str, as_of=AS_OF,
               store: TableStore | None = None) -> DataFrame:
    """Load one target table from its landed feed and return the table."""
    spec = SPECS[table]
    store = store or TableStore.for_run(spark, f"load-{table}")
    run_load(store, read_landed(spark, base_dir, spec.feed), spec, as_of)
    return store.read(table).select(*spec.columns)


def load_orders(spark, base_dir, as_of=AS_OF, store=None):
    """Orders table: each order's current valid version, merged over older versions."""
    return load_table(spark, base_dir, "orders", as_of, store)


def load_trades(spark, base_dir, as_of=AS_OF, store=None):
    """Trades table: one row per valid trade key, appended only when new."""
    return load_table(spark, base_dir, "trades", as_of, store)


def load_dividends(spark, base_dir, as_of=AS_OF, store=None):
    """Dividends table: one row per (user, dividend id) over valid page records."""
    return load_table(spark, base_dir, "dividends", as_of, store)


def load_crypto_deposits(spark, base_dir, as_of=AS_OF, store=None):
    """Crypto deposits table: one row per (user, txid, coin)."""
    return load_table(spark, base_dir, "deposits_crypto", as_of, store)


def load_crypto_withdrawals(spark, base_dir, as_of=AS_OF, store=None):
    """Crypto withdrawals table: records carrying a confirmNo key, one per (user, id)."""
    return load_table(spark, base_dir, "withdraw_crypto", as_of, store)


def load_fiat_transfers(spark, base_dir, as_of=AS_OF, store=None):
    """Fiat transfers table: deposits and withdrawals with a D/W flag, one watermark."""
    return load_table(spark, base_dir, "deposit_withdraw_fiat", as_of, store)


def load_fiat_trades(spark, base_dir, as_of=AS_OF, store=None):
    """Fiat trades table: buys and sells with a B/S flag, its own watermark."""
    return load_table(spark, base_dir, "buy_sell_fiat", as_of, store)


WATERMARKED_FEEDS = ["order_feed", "trade_feed", "dividend_pages", "fiat_pages",
                     "transfer_pages", "balance_snapshots"]


def load_watermarks(spark: SparkSession, base_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """Control table after loading: per feed the newest landing time seen (upserted)."""
    store = store or TableStore.for_run(spark, "watermarks")
    stamps = None
    for name in WATERMARKED_FEEDS:
        s = (read_landed(spark, base_dir, name).agg(F.max("fetched_at").alias("update_date"))
             .select(F.lit(name).alias("name_table"), "update_date"))
        stamps = s if stamps is None else stamps.unionByName(s)
    stamp(store, stamps.filter(F.col("update_date").isNotNull()))
    return watermarks(store)


# --------------------------------------------------------------- incremental
def incremental_trades(spark: SparkSession, base_dir: str,
                       watermark: str = "2024-06-01 00:00:00",
                       as_of: str = "2024-12-01 00:00:00",
                       store: TableStore | None = None) -> DataFrame:
    """One incremental trades run for all users at once.

    Reads the stored watermark, takes each user's valid distinct trades with
    time in [max(watermark, registration), as_of), appends the new keys to the
    trades table and stamps ``as_of`` after the write.
    """
    from kontor.plans.planning import effective_starts

    store = store or TableStore.for_run(spark, "incremental-trades")
    if watermark is not None and watermark_of(store, "trades_time") is None:
        # A fresh store holds no watermark yet: record the one this run starts from.
        stamp(store, spark.range(1).select(F.lit("trades_time").alias("name_table"),
                                           ntz(watermark).alias("update_date")))
    stored = watermark_of(store, "trades_time")
    starts = effective_starts(read_landed(spark, base_dir, "accounts"), ntz(stored))
    feed = read_landed(spark, base_dir, "trade_feed")
    # Every start is at or after the watermark: prune the scan with both bounds.
    feed = feed.filter(F.col("time") < ts_to_ms(ntz(as_of)))
    if stored is not None:
        feed = feed.filter(F.col("time") >= ts_to_ms(ntz(stored)))

    def of_this_run(trades: DataFrame) -> DataFrame:
        return (join_per_key(trades, starts, "id_user", ["symbol", "id"])
                .filter((F.col("time") >= F.col("start_date")) & (F.col("time") < ntz(as_of))))

    batch = conform(of_this_run(distinct_trades(feed)), TARGET_SCHEMAS["trades"])
    append_new_keys(store, "trades", batch, TRADE_KEY, SPECS["trades"].date_col)
    stamp(store, spark.range(1).select(F.lit("trades_time").alias("name_table"),
                                       ntz(as_of).alias("update_date")))
    return of_this_run(store.read("trades")).select("id_user", "symbol", "id", "time", "qty", "price")


def rerun_after_stop(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """A trades load stopped midway, then started again with the same input.

    The stopped attempt is modelled as one that got through the landed rows
    up to the middle of their landing-time range, wrote that output and died
    before stamping its watermark.  The restart reads everything again; the
    key anti-join makes the result equal to one clean run.
    """
    store = store or TableStore.for_run(spark, "rerun-trades")
    feed = read_landed(spark, base_dir, "trade_feed")
    spec = SPECS["trades"]
    span = feed.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if span["lo"] is not None:
        middle = span["lo"] + (span["hi"] - span["lo"]) / 2
        part = spec.rows(feed.filter(F.col("fetched_at") <= F.lit(middle)))
        # The stopped attempt: output written, no stamp.
        append_new_keys(store, "trades", part, TRADE_KEY, date_col="time")
    run_load(store, feed, spec, as_of="9999-12-31 00:00:00")
    return store.read("trades").select("id_user", "symbol", "id", "qty", "time")


# ----------------------------------------------------------------- identity
def append_with_ids(store: TableStore, table: str, batch: DataFrame, key: list[str],
                    id_col: str) -> None:
    """Append a batch with surrogate ids above the largest id already in the table."""
    if store.exists(table):
        top = store.read(table).agg(F.max(id_col)).first()[0] or 0
    else:
        top = 0
    store.append(table, assign_ids(batch, key, id_col, start_after=int(top)))


def assign_row_ids(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Give every loaded trade a surrogate identity, unique and above any used before."""
    store = store or TableStore.for_run(spark, "trade-ids")
    batch = distinct_trades(read_landed(spark, base_dir, "trade_feed")).select(*TRADE_KEY)
    append_with_ids(store, "trade_ids", batch, TRADE_KEY, "id_trade")
    return store.read("trade_ids").select("id_trade", *TRADE_KEY)


# ------------------------------------------------------------------ sign-ups
NICKNAME_MAX = 10


def accepted_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sign-ups to register: well-formed, new nickname, first request per nickname."""
    nick = F.col("nickname")
    ok = signups.filter(nick.isNotNull() & (nick != "") & (F.char_length(nick) <= NICKNAME_MAX))
    new = ok.join(accounts.select("nickname").distinct(), "nickname", "left_anti")
    first = new.groupBy("nickname").agg(
        F.min(F.struct("submitted_at", "request_id")).alias("f"))
    return first.select(F.col("f.request_id").alias("request_id"), "nickname",
                        F.col("f.submitted_at").alias("registered_at"))


def register_users(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Register a batch of sign-ups; accepted users get new ids, no secrets are stored."""
    accounts = read_landed(spark, base_dir, "accounts")
    accepted = accepted_signups(read_landed(spark, base_dir, "signups"), accounts)
    store = store or TableStore.for_run(spark, "register-users")
    store.publish("users", accounts.select("id_user", "nickname", "registered_at"))
    top = accounts.agg(F.max("id_user")).first()[0] or 0
    store.append("users", assign_ids(accepted, ["request_id"], "id_user", start_after=int(top))
                 .select("id_user", "nickname", "registered_at"))
    return accepted


# ------------------------------------------------------------- orchestration
def create_tables(spark: SparkSession, base_dir: str | None = None,
                  store: TableStore | None = None) -> DataFrame:
    """Create the eleven target tables with their fixed schemas when missing."""
    store = store or TableStore.for_run(spark, "create-tables")
    rows = [(name, store.create(name, schema), len(schema.fields))
            for name, schema in TARGET_SCHEMAS.items()]
    return spark.createDataFrame(rows, "name_table string, created boolean, n_columns int")


def _now() -> str:
    """The run time of scheduled jobs, in UTC as landing times are."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


LOAD_ORDER = ["dividends", "orders", "trades", "deposits_crypto", "withdraw_crypto",
              "deposit_withdraw_fiat", "buy_sell_fiat"]


def _loaded_summary(spark: SparkSession, store: TableStore, tables) -> DataFrame:
    wm = watermarks(store)
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("name_table"), "n_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(wm, "name_table", "left")


def load_users(spark: SparkSession, base_dir: str, store: TableStore, users: DataFrame,
               as_of=AS_OF, incremental: bool = True, complete: bool = False) -> None:
    """Load all seven data tables for ``users``; trades only after orders.

    Every landed trade is loaded, also one that landed before its order: the watermark
    moves past it, so no later run would see it again.
    """
    for table in LOAD_ORDER:
        spec = SPECS[table]
        run_load(store, read_landed(spark, base_dir, spec.feed), spec, as_of,
                 incremental=incremental, users=users, complete=complete)


def first_load_user(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                    as_of=None) -> DataFrame:
    """First full-history load of users not yet in the users table, up to now by default.

    Users are registered after their tables are loaded, so a stopped run is run again.

    Output: per target table its row count and watermark after the load.
    """
    store = store or TableStore.for_run(spark, "first-load")
    as_of = as_of or _now()
    accounts = (read_landed(spark, base_dir, "accounts").select("id_user", "nickname", "registered_at")
                .filter(F.col("registered_at") < ntz(as_of)))
    known = store.read_or_empty("users", TARGET_SCHEMAS["users"])
    new_users = accounts.join(known.select("id_user"), "id_user", "left_anti")
    load_users(spark, base_dir, store, new_users, as_of, incremental=False,
               complete=known.isEmpty())
    store.append("users", new_users)
    return _loaded_summary(spark, store, LOAD_ORDER)


def daily_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                  as_of=None) -> DataFrame:
    """A scheduled run, up to now by default: sync catalogues, load every user's tables (trades after
    orders) from their watermarks, then report tables and watermarks."""
    from kontor.plans.catalogues import sync_coins, sync_networks, sync_symbols

    store = store or TableStore.for_run(spark, "daily-refresh")
    sync_symbols(spark, base_dir, store)
    sync_coins(spark, base_dir, store)
    sync_networks(spark, base_dir, store)
    users = read_landed(spark, base_dir, "accounts").select("id_user")
    load_users(spark, base_dir, store, users, as_of or _now(), incremental=True, complete=True)
    return _loaded_summary(spark, store, ["symbols", "crypto", "networks", *LOAD_ORDER])


def scheduled_runs(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                   run_times=("2024-01-01 00:00:00", "2024-07-01 00:00:00", AS_OF)) -> DataFrame:
    """Rows per table and user after several scheduled runs over one store.

    Each run first loads the users registered since the run before, then refreshes everyone from
    the stored watermarks. The last refresh is stopped after it wrote trades but before it stamped
    them, and started again. The tables must equal those of a single full load.
    """
    store = store or TableStore.for_run(spark, "scheduled-runs")
    create_tables(spark, base_dir, store)
    for at in run_times:
        again = not store.read("users").isEmpty()
        first_load_user(spark, base_dir, store, at)
        if not again:
            continue
        users = store.read("users").select("id_user")
        if at == run_times[-1]:
            # The stopped attempt: some tables are done, trades are written without a stamp.
            for table in LOAD_ORDER[:LOAD_ORDER.index("trades") + 1]:
                run_load(store, read_landed(spark, base_dir, SPECS[table].feed), SPECS[table], at,
                         users=users, complete=table != "trades")
        load_users(spark, base_dir, store, users, at, complete=True)
    counts = [store.read(t).groupBy("id_user").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("name_table"), "id_user", "n_rows") for t in LOAD_ORDER]
    return reduce(DataFrame.unionByName, counts)
