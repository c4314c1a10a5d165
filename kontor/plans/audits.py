"""Checks of landed history against itself: pages that lack records, and what a load changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.json import is_json_array, parse_array, parse_object
from kontor.functions.times import epoch, micros_between, parse_text_time, ts_to_ms
from kontor.operators.differences import changes
from kontor.operators.intervals import points_in_windows
from kontor.plans.loads import SPECS, run_load
from kontor.plans.requests import PAGE_CAP
from kontor.sources import payloads as P
from kontor.sources import read_landed
from kontor.storage.tables import TableStore
from kontor.storage.writes import PART

def _pages(pages: DataFrame, source: str, history: Column, since: str | None, until: str | None,
           elements: Column, record) -> DataFrame:
    bound = lambda c: F.lit(None).cast("bigint") if c is None else F.col(c)
    # Repeated rows are one page.
    return pages.distinct().withColumn("elements", elements).filter("elements is not null").select(
        F.lit(source).alias("source"), "id_user", "fetched_at", history.alias("history"), bound(since).alias("since"),
        bound(until).alias("until"), F.size("elements").alias("n_elements"),
        F.transform("elements", record).alias("records"))


def history_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct landed page of transfers, fiat and dividends that holds a record array.

    Returns source, id_user, fetched_at, history (which of the user's histories it is a part of), since
    and until (the window it was asked for, null for all time), n_elements, records (id, time, asset).
    """
    transfers = read_landed(spark, base_dir, "transfer_pages").filter(is_json_array("body"))
    fiat = read_landed(spark, base_dir, "fiat_pages")
    dividends = read_landed(spark, base_dir, "dividend_pages")
    known = lambda key, time: F.struct(key.alias("record"), time.alias("time"), F.lit(None).cast("string").alias("asset"))
    deposit = _pages(transfers.filter("direction = 'deposit'"), "transfer_pages", F.col("direction"), "start_time",
                     "end_time", parse_array("body", P.DEPOSIT),
                     lambda r: known(F.concat(r["txId"], F.lit("\n"), r["coin"]), r["insertTime"]))
    withdrawal = _pages(transfers.filter("direction != 'deposit'"), "transfer_pages", F.col("direction"), "start_time",
                        "end_time", parse_array("body", P.WITHDRAWAL),
                        lambda r: known(r["id"], ts_to_ms(parse_text_time(r["applyTime"]))))
    fiat = _pages(fiat, "fiat_pages", F.concat("kind", F.lit(" "), "transaction_type"), "begin_time", "end_time",
                  parse_object("body", P.FIAT_PAGE)["data"], lambda raw: _fiat_record(raw, known))
    dividend = _pages(dividends, "dividend_pages", F.coalesce(F.concat(F.lit("asset "), "asset"), F.lit("all")), None,
                      None, parse_object("body", P.DIVIDEND_PAGE)["rows"], _dividend_record)
    return deposit.unionByName(withdrawal).unionByName(fiat).unionByName(dividend)


def _fiat_record(raw: Column, known) -> Column:
    r = F.from_json(raw, P.FIAT_RECORD)
    return known(r["orderNo"], r["createTime"])


def _dividend_record(raw: Column) -> Column:
    r = F.from_json(raw, P.DIVIDEND)
    return F.struct(r["id"].alias("record"), r["divTime"].alias("time"), r["asset"].alias("asset"))


def page_audit(spark: SparkSession, base_dir: str, cap: int = PAGE_CAP,
               store: TableStore | None = None) -> DataFrame:
    """Per landed history page, how many records it holds, should hold and lacks.

    A page should hold every record that any page of the same history shows inside the page's
    window and before the page was fetched; a page of ``cap`` elements or more, which may be cut
    off, only those later than its oldest. A dividend page for one asset answers for that asset,
    one without for all. So a page is matched with few records beyond its own, however many pages a
    user has. Each missing record is listed with its page in the table ``missing_records``.
    """
    store = store or TableStore.for_run(spark, "page-audit")
    pages = history_pages(spark, base_dir).withColumn("page", F.monotonically_increasing_id())
    store.publish("history_pages", pages)
    pages = store.read("history_pages")
    listed = pages.select("source", "id_user", "history", F.inline("records")).filter(
        "record is not null and time is not null")
    # A dividend belongs to the history of its asset and to that of all assets.
    history = F.when(F.col("source") != "dividend_pages", F.array("history")).otherwise(
        F.array_compact(F.array(F.lit("all"), F.concat(F.lit("asset "), "asset"))))
    group = ["source", "id_user", "history"]
    known = (listed.withColumn("history", F.explode(history)).groupBy(*group, "record")
             .agg(F.min("time").alias("time")))
    # A page's own records are told apart in its row, without a shuffle.
    held = F.array_distinct(F.filter("records", lambda r: r["record"].isNotNull() & r["time"].isNotNull())["record"])
    own = pages.select("page", *group, "n_elements", F.explode(held).alias("record"))
    oldest = (own.filter(F.col("n_elements") >= cap).join(known, [*group, "record"])
              .groupBy("page").agg((F.min("time") + 1).alias("after_oldest")))
    fetched = F.ceil(micros_between(epoch(), "fetched_at") / 1000).cast("bigint")
    windows = pages.select("page", *group, "since", F.least("until", fetched).alias("until")).join(
        oldest, "page", "left").select(
        "page", *group, F.greatest("since", "after_oldest", F.lit(0).cast("bigint")).alias("since"), "until")
    expected = points_in_windows(known, windows, group, "time", "since", "until").select("page", "record", "time")
    store.publish("expected_records", expected.join(own.select("page", "record", F.lit(True).alias("there")),
                                                    ["page", "record"], "left"))
    expected = store.read("expected_records")
    store.publish("missing_records", expected.filter("there is null").join(
        pages.select("page", *group, "fetched_at"), "page").drop("page", "there"))
    counts = expected.groupBy("page").agg(F.count(F.lit(1)).alias("n_expected"),
                                          F.count_if(F.col("there").isNull()).alias("n_missing"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (pages.select("page", "source", "id_user", "fetched_at", F.size(held).alias("n_records"))
            .join(counts, "page", "left")
            .select("source", "id_user", "fetched_at", none("n_records"), none("n_expected"), none("n_missing")))


def order_changes(spark: SparkSession, base_dir: str, before: str = "2024-07-01 00:00:00",
                  as_of: str = "2025-03-01 00:00:00", store: TableStore | None = None) -> DataFrame:
    """What a load of the orders table changed: new orders, and changed ones with the columns that differ.

    The table as loaded ``before`` is compared with what the next load, ``as_of``, makes of it. Orders that
    landed again without a change give no row.
    """
    store = store or TableStore.for_run(spark, "order-changes")
    spec, states = SPECS["orders"], []
    for time in (before, as_of):
        run_load(store, read_landed(spark, base_dir, spec.feed), spec, time)
        # Files of a state are never overwritten, so the older one stays readable.
        states.append(store.read("orders").select(*spec.columns, PART))
    found = changes(*states, spec.key, PART).filter("change != 'removed'")
    return found.select(*spec.key, "change", "changed_columns", F.col("old.status").alias("old_status"),
                        F.col("new.status").alias("new_status"))
