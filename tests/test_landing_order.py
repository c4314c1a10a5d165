"""Streams and loads give the same tables whatever order files land in and wherever a run stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kontor.operators.trades import trade_is_valid
from kontor.plans.loads import SPECS, run_load
from kontor.sources import read_landed
from kontor.storage.tables import TableStore

KEY = ["id_user", "symbol", "id"]


@pytest.fixture(scope="module")
def backwards(spark, sf0001, tmp_path_factory):
    """The landed orders and trades in several files, the latest landings first."""
    folder = str(tmp_path_factory.mktemp("landed"))
    for name in ("order_feed", "trade_feed"):
        (read_landed(spark, sf0001, name).repartitionByRange(3, F.desc("fetched_at"))
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_load_stopped_before_its_watermark_repeats_no_rejected_row(spark, sf0001):
    feed, spec = read_landed(spark, sf0001, "trade_feed"), SPECS["trades"]
    # Some prices are spoilt for the test. A copy of a rejected row is a landed row of its own.
    feed = feed.withColumn("price", F.when(F.col("id") % 40 == 0, "NaN").otherwise(F.col("price")))
    feed = feed.unionByName(feed.filter(~trade_is_valid() & (F.col("id") % 80 == 0)))
    store = TableStore.for_run(spark, "stopped")
    run_load(store, feed, spec, incremental=False, complete=False)  # stops before the watermark
    run_load(TableStore(spark, store.root), feed, spec)
    rejected = TableStore(spark, store.root).read("quarantine_trade_feed")
    assert rejected.count() > 1 and same(rejected, feed.filter(~trade_is_valid()))
