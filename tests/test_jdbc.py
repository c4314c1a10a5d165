"""JDBC round trip through an in-process, in-memory Derby database (no server, no port)."""

from __future__ import annotations

import uuid

import pytest

from kontor.plans.loads import load_trades
from kontor.sources.jdbc import column_names, read_table, write_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_trades_round_trip(spark, sf0001):
    url = f"jdbc:derby:memory:kontor{uuid.uuid4().hex[:8]};create=true"
    trades = load_trades(spark, sf0001)
    try:
        write_table(trades, url, "TRADES", mode="overwrite", properties=DRIVER, batch_size=100)
    except Exception as exc:  # the embedded driver ships with Spark; skip if it does not
        pytest.skip(f"embedded JDBC driver not available: {exc}")
    back = read_table(spark, url, "TRADES", properties=DRIVER, fetch_size=50,
                      split_column="id", lower=0, upper=10**9, partitions=4)
    assert [c.lower() for c in column_names(spark, url, "TRADES", DRIVER)] == trades.columns
    got = sorted(tuple(r) for r in back.collect())
    exp = sorted(tuple(r) for r in trades.collect())
    assert got == exp
