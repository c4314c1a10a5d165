"""Snapshot-versus-ledger reconciliation on a tiny landed folder built by the test.

All accounts, amounts and ids below are made up for the test.
"""

from __future__ import annotations

import json
import tempfile

import pytest

from kontor.plans.holdings import snapshot_vs_ledger
from kontor.sources.landed import LANDED_SCHEMAS

T0 = 1714521600000  # 2024-05-01 00:00 UTC in epoch ms
HOUR = 3_600_000


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, LANDED_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def landed(spark):
    import datetime as dt
    folder = tempfile.mkdtemp(prefix="kontor-ledger-")
    at = dt.datetime(2024, 5, 2)
    symbols = {"symbols": [{"symbol": "AAAUSDQ", "status": "TRADING", "baseAsset": "AAA",
                            "quoteAsset": "USDQ"}]}
    _write(spark, folder, "symbol_feed", [(at, json.dumps(symbols))])
    trade = lambda i, buyer, qty, quote, fee, asset, t: (
        i, 7, "AAAUSDQ", at, 100 + i, str(quote / qty), str(qty), str(quote), str(fee), asset, t,
        buyer, False, True)
    _write(spark, folder, "trade_feed", [
        trade(1, True, 2.0, 10.0, 0.01, "AAA", T0 + HOUR),
        trade(2, False, 0.5, 3.0, 0.003, "USDQ", T0 + 2 * HOUR),
        trade(2, False, 0.5, 3.0, 0.003, "USDQ", T0 + 2 * HOUR),   # landed twice
        trade(3, True, 9.0, 9.0, 0.0, "AAA", T0 + 50 * HOUR),      # after the snapshot
    ])
    div = {"rows": [{"id": 1, "tranId": 11, "asset": "AAA", "amount": "0.1",
                     "divTime": T0 + 3 * HOUR, "enInfo": "Staking"}], "total": 1}
    _write(spark, folder, "dividend_pages", [(7, None, at, json.dumps(div))])
    dep = [{"amount": "20", "coin": "USDQ", "network": "X", "status": 1, "address": "a",
            "addressTag": "", "txId": "t1", "insertTime": T0 + 30 * 60_000, "transferType": 0,
            "confirmTimes": "1/1", "unlockConfirm": 0, "walletType": 0},
           {"amount": "5", "coin": "USDQ", "network": "X", "status": 0, "address": "a",
            "addressTag": "", "txId": "t2", "insertTime": T0 + 4 * HOUR, "transferType": 0,
            "confirmTimes": "0/1", "unlockConfirm": 0, "walletType": 0}]
    wd = [{"id": "w1", "amount": "1", "transactionFee": "0.5", "coin": "USDQ", "status": 6,
           "address": "b", "txId": "t3", "applyTime": "2024-05-01 05:00:00", "network": "X",
           "transferType": 0, "info": "", "walletType": 0}]
    _write(spark, folder, "transfer_pages", [
        (7, "deposit", T0 - 90 * 24 * HOUR, T0 + 24 * HOUR, at, json.dumps(dep)),
        (7, "withdraw", T0 - 90 * 24 * HOUR, T0 + 24 * HOUR, at, json.dumps(wd)),
    ])
    sale = {"orderNo": "f1", "sourceAmount": "50", "fiatCurrency": "EUR", "obtainAmount": "0.12345678",
            "cryptoCurrency": "BBB", "totalFee": "1", "price": "400", "status": "Completed",
            "createTime": T0 + HOUR, "updateTime": T0 + HOUR}
    page = {"code": "0", "data": [sale, {**sale, "orderNo": "f2", "status": "Failed"}]}
    _write(spark, folder, "fiat_pages", [(7, "trade", 0, T0, T0 + HOUR, at, json.dumps(page))])
    snap = {"code": 200, "msg": "", "snapshotVos": [{"type": "spot", "updateTime": T0 + 24 * HOUR,
            "data": {"totalAssetOfBtc": "0", "balances": [
                {"asset": "AAA", "free": "1.5", "locked": "0.09"},
                {"asset": "USDQ", "free": "11.497", "locked": "0"},
                {"asset": "ZZZ", "free": "1", "locked": "0.00000000"}]}}]}
    _write(spark, folder, "balance_snapshots", [(7, at, json.dumps(snap))])
    return folder


def test_snapshot_equals_rebuilt_ledger(spark, landed):
    got = {r.asset: (r.snapshot_total, r.ledger_total, r.difference)
           for r in snapshot_vs_ledger(spark, landed).collect()}
    # AAA: +2 bought - 0.01 fee - 0.5 sold + 0.1 dividend; USDQ: -10 + 3 - 0.003 + 20 - 1.5
    assert got["AAA"] == pytest.approx((1.59, 1.59, 0.0))
    assert got["USDQ"] == pytest.approx((11.497, 11.497, 0.0))
    assert got["ZZZ"] == pytest.approx((1.0, 0.0, 1.0))
    assert got["BBB"] == (0.0, 0.12345678, -0.12345678)
    assert set(got) == {"AAA", "BBB", "USDQ", "ZZZ"}
