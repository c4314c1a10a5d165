"""Operators checked against brute-force versions on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F
from kontor.operators.graph import connected_components
from kontor.operators.ids import assign_ids
from kontor.operators.setdiff import key_actions
from kontor.plans.transfers import backfill_windows, outside_backfill_windows

DAY = 86_400_000


def fifo_brute(rows):
    """Sequential FIFO over (user, symbol, time_ms, id, is_buyer, qty, price) rows."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    out = {}
    for key, rs in groups.items():
        lots, pnl, unmatched = deque(), 0.0, 0.0
        for _, _, _, _, buy, qty, price in sorted(rs, key=lambda r: (r[2], r[3])):
            if buy:
                lots.append([qty, price])
                continue
            left = qty
            while left > 1e-15 and lots:
                take = min(left, lots[0][0])
                pnl += take * (price - lots[0][1])
                lots[0][0] -= take
                left -= take
                if lots[0][0] <= 1e-15:
                    lots.popleft()
            unmatched += left
        out[key] = (pnl, sum(q for q, _ in lots), unmatched)
    return out


def _trade_frame(spark, rows):
    df = spark.createDataFrame(
        rows, "id_user long, symbol string, time_ms long, id long, is_buyer boolean, qty double, price double")
    return df.withColumn("qty_dec", F.col("qty").cast("decimal(38,12)"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fifo_on_landed_trades(spark, data_root, folder):
    import os
    from kontor.plans.trading import realized_pnl_fifo
    from kontor.operators.trades import distinct_trades
    from kontor.sources import read_landed

    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip(f"no {folder} tables")
    t = distinct_trades(read_landed(spark, sf001, "trade_feed"))
    rows = [(r.id_user, r.symbol, r.time_ms, r.id, r.is_buyer, r.qty, r.price) for r in t.collect()]
    exp = fifo_brute(rows)
    got = realized_pnl_fifo(spark, sf001).collect()
    assert len(got) == len(exp)
    for r in got:
        e = exp[(r.id_user, r.symbol)]
        assert r.realized_pnl == pytest.approx(e[0], rel=1e-7, abs=1e-6)
        assert r.open_qty == pytest.approx(e[1], rel=1e-9, abs=1e-7)
        assert r.unmatched_sell_qty == pytest.approx(e[2], rel=1e-9, abs=1e-7)


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_value = defaultdict(list)
    for u, v in pairs:
        find(u)
        by_value[v].append(u)
    for users in by_value.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {u: find(u) for u in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {u: (c, size[c]) for u, c in comp.items()}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # a long chain (worst case for plain propagation), a hub shared by many, singletons
    pairs = [(i, f"chain{i}") for i in range(1, 40)] + [(i + 1, f"chain{i}") for i in range(1, 40)]
    pairs += [(100 + i, "hub") for i in range(30)]
    pairs += [(200 + i, f"solo{i}") for i in range(10)]
    pairs += [(rng.randint(300, 340), f"r{rng.randint(0, 25)}") for _ in range(60)]
    df = spark.createDataFrame(pairs, "id_user long, value string")
    got = {r.id_user: (r.cluster_id, r.cluster_size)
           for r in connected_components(df, "id_user", "value").collect()}
    assert got == union_find(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_address_clusters_on_landed_pages(spark, data_root, folder):
    import os
    from kontor.operators.pages import withdrawal_records
    from kontor.plans.transfers import address_clusters
    from kontor.sources import read_landed

    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip(f"no {folder} tables")
    rec = withdrawal_records(read_landed(spark, sf001, "transfer_pages"))
    pairs = [(r.id_user, r.address) for r in rec.collect() if r.address]
    got = {r.id_user: (r.cluster_id, r.cluster_size)
           for r in address_clusters(spark, sf001).collect()}
    assert got == union_find(pairs)


def test_ids_are_unique_positive_and_grow(spark):
    a = spark.createDataFrame([(i % 7, f"s{i % 3}", i) for i in range(500)], "u long, s string, id long")
    first = assign_ids(a, ["u", "s", "id"], "n", start_after=0, buckets=5).collect()
    ids = [r.n for r in first]
    assert len(set(ids)) == 500 and min(ids) == 1 and max(ids) == 500
    again = {(r.u, r.s, r.id): r.n for r in assign_ids(a.repartition(3), ["u", "s", "id"], "n",
                                                         start_after=0, buckets=5).collect()}
    assert again == {(r.u, r.s, r.id): r.n for r in first}
    b = spark.createDataFrame([(1, "x", 10_000 + i) for i in range(50)], "u long, s string, id long")
    later = [r.n for r in assign_ids(b, ["u", "s", "id"], "n", start_after=max(ids)).collect()]
    assert min(later) > max(ids) and len(set(later)) == 50


def test_key_actions_law(spark):
    stored = spark.createDataFrame([("A",), ("B",), ("B",), ("c",), (None,)], "k string")
    incoming = spark.createDataFrame([("B",), ("C",), ("c ",), (None,)], "k string")
    acts = {r.k: r.action for r in key_actions(stored, incoming, ["k"]).collect()}
    assert acts == {"A": "delete", "B": "keep", "c": "delete", "C": "add", "c ": "add", None: "keep"}
    result = ({k for k in ["A", "B", "c", None]} - {k for k, a in acts.items() if a == "delete"}) \
        | {k for k, a in acts.items() if a == "add"}
    assert result == {"B", "C", "c ", None}


def test_backfill_gap_arithmetic_equals_window_join(spark):
    edges = []
    for k in (0, 1, 2, 50, 93, 94):
        s = dt.datetime(2017, 1, 1) + dt.timedelta(days=31 * k)
        edges += [s, s - dt.timedelta(microseconds=1), s + dt.timedelta(days=30),
                  s + dt.timedelta(days=30, microseconds=1), s + dt.timedelta(days=30, hours=12)]
    edges += [dt.datetime(2016, 12, 31, 23), dt.datetime(2025, 2, 1), dt.datetime(2024, 12, 31)]
    ts = spark.createDataFrame([(i, t) for i, t in enumerate(edges)], "i long, ts timestamp_ntz")
    got = {r.i for r in ts.filter(outside_backfill_windows(F.col("ts"))).collect()}
    w = backfill_windows(spark)
    inside = {r.i for r in ts.join(w, (F.col("ts") >= F.col("start_date"))
                                   & (F.col("ts") <= F.col("end_date"))).collect()}
    assert got == set(range(len(edges))) - inside
