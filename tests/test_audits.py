"""The audit of history pages on odd pages made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from kontor.plans.audits import page_audit
from kontor.sources.landed import LANDED_SCHEMAS
from kontor.storage.tables import TableStore

DAY = 86_400_000


def test_pages_with_nulls_repeats_and_cut_off_records(spark, tmp_path):
    at = lambda day: dt.datetime(1970, 1, 1) + dt.timedelta(day)
    deposits = lambda *r: json.dumps([{"txId": i, "coin": "BTX", "insertTime": t} for i, t in r])
    dividends = lambda *r: json.dumps({"rows": [{"id": i, "asset": a, "divTime": t} for i, a, t in r]})
    fiat = lambda *r: json.dumps({"data": [{"orderNo": i, "createTime": t} for i, t in r]})
    tables = {
        "transfer_pages": [
            (1, "deposit", 0, 10 * DAY, at(20), deposits(("a", DAY), ("a", DAY), ("b", 2 * DAY), (None, 5), ("c", None))),
            (1, "deposit", 0, 10 * DAY, at(21), deposits(("b", 3 * DAY))),
            (1, "deposit", 0, 10 * DAY, at(21), deposits(("b", 3 * DAY))),
            (1, "deposit", 0, 10 * DAY, at(22), deposits(("b", DAY), ("d", 4 * DAY), ("e", 5 * DAY))),
            (1, "deposit", 0, None, at(3), "[]"), (1, "deposit", None, 5 * DAY, at(23), deposits()),
            (None, "deposit", 0, 10 * DAY, at(24), deposits(("a", DAY), ("f", DAY), ("g", DAY))),
            (1, "deposit", 0, 10 * DAY, at(25), "no JSON"), (1, "deposit", 0, 10 * DAY, at(26), None)],
        "dividend_pages": [
            (1, None, at(30), dividends(("1", "BTX", DAY), ("2", "ETX", 2 * DAY), ("3", None, 3 * DAY))),
            (1, "BTX", at(31), dividends(("4", "BTX", 4 * DAY), ("2", "ETX", 2 * DAY), ("5", "BTX", 5 * DAY))),
            (2, "BTX", at(32), dividends())],
        "fiat_pages": [
            (1, "trade", 0, 0, 9 * DAY, at(40), fiat(("x", DAY), ("y", 2 * DAY))),
            (1, "trade", 0, 0, 9 * DAY, at(41), fiat(("x", DAY))),
            (1, None, 0, 0, 9 * DAY, at(42), fiat(("x", DAY), ("x", DAY), ("z", DAY)))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore.for_run(spark, "audit")
    got = {(r.fetched_at - at(0)).days: (r.n_records, r.n_expected, r.n_missing)
           for r in page_audit(spark, str(tmp_path), cap=3, store=store).collect()}
    assert got == {
        3: (0, 2, 2), 20: (2, 2, 2), 21: (1, 4, 3), 22: (3, 2, 0), 23: (0, 3, 3), 24: (3, 0, 0), 30: (3, 4, 2),
        31: (3, 1, 0), 32: (0, 0, 0), 40: (2, 2, 0), 41: (1, 2, 1), 42: (2, 0, 0)}
    lacks = sorted((r.fetched_at.toordinal() - at(0).toordinal(), r.record) for r in store.read("missing_records").collect())
    assert lacks == [
        (3, "a\nBTX"), (3, "b\nBTX"), (20, "d\nBTX"), (20, "e\nBTX"), (21, "a\nBTX"), (21, "d\nBTX"), (21, "e\nBTX"),
        (23, "a\nBTX"), (23, "b\nBTX"), (23, "d\nBTX"), (30, "4"), (30, "5"), (41, "y")]
