"""The versioned table store: versions, partition rewrites, watermarks."""

from __future__ import annotations

import datetime as dt
import tempfile


from kontor.storage.control import stamp, watermark_of, watermarks
from kontor.storage.tables import TableStore
from kontor.storage.writes import append_new_keys, conform, merge_newest_by_partition


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="kontor-store-"))


def test_publish_makes_a_new_version_and_truncate_empties(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.publish("t", df) == 1
    assert store.publish("t", df.filter("k = 1")) == 2
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    # A fresh store on the same folder sees the same committed version.
    assert TableStore(spark, store.root).version("t") == 2
    store.truncate("t")
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]


def test_partition_rewrites_touch_only_their_partitions(spark):
    store = _store(spark)
    rows = spark.createDataFrame(
        [(1, "2024-01-01", 10, 1), (2, "2024-01-01", 20, 1), (3, "2024-02-01", 30, 1)],
        "k long, p string, v long, u long")
    merge_newest_by_partition(store, "s", rows, ["k"], ["u"], "p")
    newer = spark.createDataFrame([(2, "2024-01-01", 21, 2), (1, "2024-01-01", 99, 0)],
                                  "k long, p string, v long, u long")
    merge_newest_by_partition(store, "s", newer, ["k"], ["u"], "p")
    got = sorted(tuple(r) for r in store.read("s").select("k", "v").collect())
    assert got == [(1, 10), (2, 21), (3, 30)]  # the older version of key 1 did not win
    paths = store.partition_paths("s")
    assert len(paths) == 2 and paths["2024-01-01"] != paths["2024-02-01"].replace("2024-02-01", "2024-01-01")


def test_write_without_log_row_stays_invisible(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1, "x")], "k long, v string")
    store.publish("t", df)
    # A run that died after writing its files but before committing its version:
    df.write.parquet(store.path("t", 2, "leftover"))
    assert TableStore(spark, store.root).read("t").count() == 1


def test_append_new_keys_is_idempotent_with_month_partitions(spark):
    store = _store(spark)
    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 2, 5)), (3, None)],
        "k long, t timestamp_ntz")
    append_new_keys(store, "f", rows, ["k"], date_col="t")
    append_new_keys(store, "f", rows, ["k"], date_col="t")
    assert sorted(r.k for r in store.read("f").collect()) == [1, 2, 3]


def test_watermark_upsert_keeps_newest(spark):
    store = _store(spark)
    assert watermark_of(store, "trades") is None
    s1 = spark.createDataFrame([("trades", dt.datetime(2024, 1, 1))], "name_table string, update_date timestamp_ntz")
    s0 = spark.createDataFrame([("trades", dt.datetime(2023, 1, 1))], "name_table string, update_date timestamp_ntz")
    stamp(store, s1)
    stamp(store, s0)
    stamp(store, s1)
    assert watermarks(store).count() == 1
    assert watermark_of(store, "trades") == dt.datetime(2024, 1, 1)


def test_conform_matches_by_name_and_rejects_missing(spark):
    from pyspark.sql import types as T
    import pytest
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    assert conform(df, schema).schema == schema
    with pytest.raises(ValueError):
        conform(df.drop("b"), schema)


def _trade_count(store):
    return store.read("trades").select("id_user", "symbol", "id").distinct().count()


def test_tables_created_before_a_load_show_its_rows(spark, sf0001):
    from kontor.plans import loads
    clean = loads.load_orders(spark, sf0001).count()
    store = TableStore.for_run(spark, "created-first")
    loads.create_tables(spark, store=store)
    assert clean > 0 and loads.load_orders(spark, sf0001, store=store).count() == clean
    store.truncate("orders")
    assert store.read("orders").count() == 0


def test_new_users_first_load_keeps_other_users_rows(spark, sf0001):
    from kontor.plans import loads
    from kontor.sources import read_landed
    clean = loads.load_trades(spark, sf0001, as_of="9999-01-01 00:00:00").count()
    users = read_landed(spark, sf0001, "accounts").select("id_user")
    store = TableStore.for_run(spark, "two-groups")
    spec = loads.SPECS["trades"]
    feed = read_landed(spark, sf0001, "trade_feed")
    run = lambda who, **more: loads.run_load(store, feed, spec, users=who, **more)
    run(users.where("id_user % 2 = 0"), as_of="2024-01-01 00:00:00", complete=False)
    run(users.where("id_user % 2 = 1"), as_of="9999-01-01 00:00:00", incremental=False, complete=False)
    run(users, as_of="9999-01-01 00:00:00")
    assert _trade_count(store) == clean == store.read("trades").count()


def test_smaller_restart_keeps_what_a_stopped_load_wrote(spark, sf0001):
    from kontor.plans import loads
    from kontor.sources import read_landed
    store = TableStore.for_run(spark, "smaller-restart")
    feed = read_landed(spark, sf0001, "trade_feed")
    loads.run_load(store, feed, loads.SPECS["trades"], complete=False)
    before = store.read("trades").count()
    loads.run_load(store, feed.where("id_user = 1"), loads.SPECS["trades"], complete=False)
    assert store.read("trades").count() == before > 0


def test_a_load_reads_and_parses_its_pages_once_for_rows_and_rejects(spark):
    from pyspark.sql import functions as F

    from kontor.plans import loads

    store = _store(spark)
    # Made-up pages: one good record and one with a mistyped amount each.
    body = ('{"total": 2, "rows": [{"id": %d, "tranId": 1, "asset": "BTC", "amount": "1.5", "divTime": 1700000000000,'
            ' "enInfo": "x"}, {"id": %d, "tranId": 1, "asset": "BTC", "amount": "much", "divTime": 1700000000000}]}')
    pages = spark.createDataFrame([(1, "BTC", body % (i, i + 100)) for i in range(10)],
                                  "id_user long, asset string, body string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    feed = pages.withColumn("fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    feed = feed.mapInArrow(counted, feed.schema)
    store.create("dividends", loads.TARGET_SCHEMAS["dividends"])
    loads.run_load(store, feed, loads.SPECS["dividends"])
    assert store.read("dividends").count() == 10
    assert store.read("quarantine_dividends_records").filter("raw like '%much%'").count() == 10
    # Broken pages, records and the newest landing time: one pass each.
    assert read.value == 3 * 10
