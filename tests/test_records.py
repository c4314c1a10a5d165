"""A field of an unexpected type costs its own record only; synced catalogues stay whole.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from kontor.operators import pages
from kontor.operators.catalogues import coin_rows, network_rows, parsed_coins
from kontor.plans import catalogues, requests
from kontor.sources.landed import LANDED_SCHEMAS
from kontor.storage.tables import TableStore

AT = dt.datetime(2024, 5, 2)


def test_mistyped_dividend_is_set_aside_alone(spark):
    good = {"id": 1, "tranId": 11, "asset": "AAA", "amount": "0.1", "divTime": 1714521600000, "enInfo": "x"}
    body = json.dumps({"rows": [good, {**good, "id": 2, "divTime": "soon"}, {**good, "id": 3}], "total": 3})
    landed = spark.createDataFrame([(7, None, AT, body)], LANDED_SCHEMAS["dividend_pages"])
    assert {r.id for r in pages.dividends(landed).collect()} == {"1", "3"}
    assert ['"soon"' in r.raw for r in pages.invalid_dividend_records(landed).collect()] == [True]


def test_mistyped_fiat_record_is_set_aside_alone(spark):
    good = {"orderNo": "a", "fiatCurrency": "EUR", "indicatedAmount": "5", "amount": "4", "totalFee": "1",
            "method": "card", "status": "Completed", "createTime": 1714521600000, "updateTime": 1714521600000}
    body = json.dumps({"code": "0", "data": [good, {**good, "orderNo": "b", "createTime": [1]}]})
    landed = spark.createDataFrame([(7, "transfer", 0, 0, 1, AT, body)], LANDED_SCHEMAS["fiat_pages"])
    assert [r.orderno for r in pages.fiat_transfers(landed).collect()] == ["a"]
    assert pages.invalid_fiat_records(landed, "transfer").count() == 1


def test_mistyped_coin_field_keeps_the_coin(spark):
    coin = {"coin": "AAA", "name": "Aaa", "trading": "perhaps", "networkList": [
        {"network": "N1", "coin": "AAA", "minConfirm": "many", "withdrawEnable": True},
        {"network": "N2", "coin": "AAA", "minConfirm": 3}]}
    parsed = parsed_coins(spark.createDataFrame([(AT, "AAA", json.dumps(coin)), (AT, "BBB", '{"coin": "B')],
                                                "fetched_at timestamp_ntz, coin string, payload string"))
    assert [(r.coin, r.trading, r.withdraw_enable) for r in coin_rows(parsed).collect()] == [("AAA", None, True)]
    assert {(r.network, r.min_confirm) for r in network_rows(parsed).collect()} == {("N1", None), ("N2", 3)}


def test_synced_catalogues_hold_every_kept_coin(spark, sf001):
    store = TableStore.for_run(spark, "sync-test")
    for _ in range(2):
        acts = catalogues.sync_coins(spark, sf001, store)
        stay = {r.coin for r in acts.where("action != 'delete'").collect()}
        assert {r.coin for r in store.read("crypto").collect()} == stay
    catalogues.sync_networks(spark, sf001, store)
    assert store.read("networks").columns == catalogues.NETWORK_COLUMNS


def test_full_page_leaves_what_it_cut_off_uncovered(spark):
    day = 86_400_000
    record = lambda t: {"coin": "AAA", "insertTime": t}
    page = lambda first, n, end: (7, "deposit", 0, end, dt.datetime(2024, 1, 1),
                                  json.dumps([record(first + i) for i in range(n)]))
    landed = spark.createDataFrame([page(20 * day, 500, 50 * day), page(60 * day, 1, 10 * day)],
                                   LANDED_SCHEMAS["transfer_pages"])
    wanted = spark.createDataFrame([(7, "deposit", 0, 100 * day)], "id_user long, direction string, lo long, hi long")
    gaps = requests.uncovered(requests.crypto_covers(landed), wanted, ["id_user", "direction"])
    assert sorted((r.start_ms, r.end_ms) for r in gaps.collect()) == [
        (10 * day, 20 * day + 1), (50 * day, 80 * day), (80 * day, 100 * day)]
