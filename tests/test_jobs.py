"""Laws of the jobs: loads are idempotent and split-invariant, streams equal
batches and survive restarts, syncs reproduce the incoming catalogue, and the
approximate jobs stay within their error bounds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kontor.catalog import JOBS, check_sql
from kontor.plans import loads
from kontor.sources import read_landed
from kontor.storage.control import watermarks
from kontor.storage.tables import TableStore
from tests.compare import assert_same_rows, duck


def _store(spark, name):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"kontor-{name}-"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", ["orders", "trades", "dividends", "deposits_crypto",
                                   "withdraw_crypto", "deposit_withdraw_fiat", "buy_sell_fiat"])
def test_load_twice_equals_once_and_split_equals_single(spark, sf001, table):
    spec = loads.SPECS[table]
    feed = read_landed(spark, sf001, spec.feed)
    once = _store(spark, "once")
    loads.run_load(once, feed, spec)
    single = _rows(once.read(table).select(*spec.columns))
    loads.run_load(once, feed, spec)  # same input again: nothing changes
    assert _rows(once.read(table).select(*spec.columns)) == single
    split = _store(spark, "split")
    # Runs split by landing time: each run reads only rows after the stored watermark.
    for cut in ("2023-09-01", "2024-05-01", "2024-11-15"):
        loads.run_load(split, feed.filter(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz")),
                       spec)
    loads.run_load(split, feed, spec)
    assert _rows(split.read(table).select(*spec.columns)) == single


def test_watermark_is_newest_landing_and_upsert_keeps_one_row(spark, sf001):
    store = _store(spark, "wm")
    first = _rows(loads.load_watermarks(spark, sf001, store))
    again = _rows(loads.load_watermarks(spark, sf001, store))
    assert first == again and len(first) == 6


def test_rerun_after_stop_equals_clean_load(spark, sf001):
    clean = _rows(loads.load_trades(spark, sf001).select("id_user", "symbol", "id", "qty", "time"))
    rerun = _rows(loads.rerun_after_stop(spark, sf001))
    assert rerun == clean
    keys = [r[:3] for r in rerun]
    assert len(keys) == len(set(keys))


def test_incremental_trades_stamps_run_time(spark, sf001):
    store = _store(spark, "inc")
    loads.incremental_trades(spark, sf001, store=store)
    wm = {r.name_table: r.update_date for r in watermarks(store).collect()}
    assert str(wm["trades_time"]) == "2024-12-01 00:00:00"


def test_register_users_laws(spark, sf001):
    store = _store(spark, "reg")
    acc = loads.register_users(spark, sf001, store=store).collect()
    nicks = [r.nickname for r in acc]
    existing = {r.nickname for r in read_landed(spark, sf001, "accounts").collect()}
    assert len(nicks) == len(set(nicks)) and not (set(nicks) & existing)
    users = store.read("users")
    assert "api_secret" not in users.columns and "password" not in users.columns
    ids = [r.id_user for r in users.collect()]
    assert len(ids) == len(set(ids))


def test_seed_catalogue_second_run_writes_nothing(spark, sf001):
    from kontor.plans.catalogues import insert_if_empty, seed_catalogues
    store = _store(spark, "seed")
    rows = _rows(seed_catalogues(spark, sf001, store))
    assert insert_if_empty(store, "crypto", store.read("crypto")) is False
    assert _rows(store.read("crypto")) == rows


def test_sync_symbols_publishes_incoming_catalogue(spark, sf001):
    from kontor.plans.catalogues import symbol_rows, sync_symbols
    store = _store(spark, "sync")
    acts = sync_symbols(spark, sf001, store).collect()
    published = {r.symbol for r in store.read("symbols").collect()}
    incoming = {r.symbol for r in symbol_rows(spark, sf001).collect()}
    assert published == incoming
    stored = {r.symbol for r in acts if r.action in ("keep", "delete")}
    assert (stored - {r.symbol for r in acts if r.action == "delete"}) \
        | {r.symbol for r in acts if r.action == "add"} == incoming


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.symbol, r.day): r.traders for r in JOBS["approx_distinct_traders"](spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(((s, d), n) for s, d, n in con.execute("""
        select symbol, cast(make_timestamp("time" * 1000) as date), count(distinct id_user)
        from trade_feed where "orderId" is not null and "time" is not null and "commissionAsset" is not null
          and regexp_full_match(price, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          and regexp_full_match(qty, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          and regexp_full_match("quoteQty", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          and regexp_full_match(commission, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        group by 1, 2""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf001):
    from kontor.operators.trades import distinct_trades
    t = distinct_trades(read_landed(spark, sf001, "trade_feed")).select("symbol", "quote_qty")
    values = {}
    for r in t.collect():
        values.setdefault(r.symbol, []).append(r.quote_qty)
    for r in JOBS["approx_trade_size_quantiles"](spark, sf001).collect():
        v = sorted(values[r.symbol])
        n = len(v)
        assert r.n_trades == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


ODD_WITH_SQL = sorted(n for n in JOBS if check_sql(n) is not None)


@pytest.mark.parametrize("name", ODD_WITH_SQL)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    df = JOBS[name](spark, odd)
    res = duck(odd).execute(check_sql(name))
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), res.fetchall(), cols)
