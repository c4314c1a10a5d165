"""Trails, rolling trader counts and name comparison on small rows and against exact counts."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from kontor.plans import signups, trading, transfers
from kontor.sources.landed import LANDED_SCHEMAS
from kontor.storage.tables import TableStore


def test_trails_go_round_circles_and_respect_time(spark, monkeypatch):
    at = lambda day: dt.datetime(2024, 1, day)
    # from, to, sent, arrived: a circle 1-2-3-1, a late shortcut 1-3, and a transfer sent too early
    moves = [(1, 2, at(1), at(2)), (2, 3, at(2), at(3)), (3, 1, at(4), at(5)), (1, 3, at(8), at(9)), (3, 4, at(3), at(4)),
             (4, 5, at(1), at(2)), (6, 6, at(1), at(2)), (1, 2, at(1), at(2)), (5, 1, at(20), at(21)), (1, 6, at(22), at(23))]
    rows = spark.createDataFrame([(a, b, x, y) for a, b, x, y in moves],
                                 "from_user long, to_user long, withdraw_time timestamp_ntz, deposit_time timestamp_ntz")
    monkeypatch.setattr(transfers, "internal_transfer_matches", lambda *_: rows)
    want = {}
    frontier = [(m[0], m[1], m[3], 1) for m in moves]
    while frontier:
        source, user, arrived, hops = frontier.pop()
        if source != user:
            old = want.get((source, user), (hops, arrived))
            want[source, user] = (min(old[0], hops), min(old[1], arrived))
        if hops < 8:
            frontier += [(source, b, y, hops + 1) for a, b, x, y in moves if a == user and x >= arrived]
    got = {(r.from_user, r.to_user): (r.hops, r.first_arrival) for r in transfers.transfer_trails(spark, "").collect()}
    assert got == want


def test_stored_sketches_answer_any_period(spark, sf001):
    store = TableStore.for_run(spark, "traders")
    rolling = trading.rolling_active_traders(spark, sf001, store=store).collect()
    trades = trading.loaded_trades(spark, sf001, "2025-03-01").select("symbol", F.to_date("time").alias("day"), "id_user")
    known = {}
    for symbol, day, user in trades.distinct().collect():
        known.setdefault(symbol, []).append((day, user))
    near = lambda got, exact: abs(got - exact) <= (2 if exact < 40 else exact * 0.05)
    users = lambda symbol, first, last: len({u for d, u in known[symbol] if first <= d <= last})
    assert len(rolling) == len({(s, d) for s, v in known.items() for d, _ in v})
    for row in rolling:
        for days in (7, 30, 365):
            assert near(row[f"traders_{days}d"], users(row.symbol, row.day - dt.timedelta(days - 1), row.day))
    for row in trading.traders_between(store, "2024-02-10", "2024-05-03").collect():
        assert near(row.traders, users(row.symbol, dt.date(2024, 2, 10), dt.date(2024, 5, 3)))


def test_names_one_edit_apart_share_a_shortened_form(spark):
    names = ["", *map("".join, itertools.chain(*[itertools.product("aé", repeat=n) for n in range(1, 5)]))]
    forms = {r.n: set(r.f) for r in spark.createDataFrame([(n,) for n in names[1:]], "n string").select(
        "n", signups.shortened(F.col("n")).alias("f")).collect()}
    near = lambda a, b: a == b or any(a[:i] + a[i + 1:] in (b, b[:i] + b[i + 1:]) for i in range(len(a))) or any(
        b[:i] + b[i + 1:] == a for i in range(len(b)))
    assert all(forms[a] & forms[b] for a in forms for b in forms if near(a, b))
    odd = spark.createDataFrame([(n,) for n in ("  ", None, " AÉb ", "a b")], "n string")
    assert [r[0] for r in odd.select(signups.compared_name(F.col("n"))).collect()] == [None, None, "aÉb", "a b"]


def test_ticker_of_a_pair_that_opened_at_zero(spark, tmp_path):
    # Fills made up for this test; the first one of a promotion was free.
    noon = 1_735_560_000_000

    def fill(i, symbol, price):
        return (i, 7, symbol, dt.datetime(2024, 12, 31), i, price, "2", "0", "0", "BTX", noon + i, True, False, True)

    fills = [fill(1, "FREEBTX", "0.00"), fill(2, "FREEBTX", "5"), fill(3, "PAIDBTX", "4"), fill(4, "PAIDBTX", "5")]
    spark.createDataFrame(fills, LANDED_SCHEMAS["trade_feed"]).write.parquet(f"{tmp_path}/trade_feed.parquet")
    got = {r.symbol: (r.open, r.last, r.n_trades, r.change_pct) for r in trading.ticker_24h(spark, str(tmp_path)).collect()}
    assert got == {"FREEBTX": (0.0, 5.0, 2, None), "PAIDBTX": (4.0, 5.0, 2, 25.0)}
