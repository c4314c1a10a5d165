"""Jobs over one store in several runs leave what a single run leaves."""

from __future__ import annotations

from kontor.catalog import check_sql
from kontor.plans.loads import scheduled_runs
from kontor.plans.statements import load_balance_history
from kontor.storage.tables import TableStore
from tests.compare import assert_same_rows, duck

LOADED = {"orders": "load_orders", "trades": "load_trades", "dividends": "load_dividends",
          "deposits_crypto": "load_crypto_deposits", "withdraw_crypto": "load_crypto_withdrawals",
          "deposit_withdraw_fiat": "load_fiat_transfers", "buy_sell_fiat": "load_fiat_trades"}


def test_scheduled_runs_equal_one_full_load(spark, sf0001):
    got = scheduled_runs(spark, sf0001).collect()
    con = duck(sf0001)
    expected = [row for table, job in LOADED.items() for row in con.execute(
        f"select '{table}', id_user, count(*) from ({check_sql(job)}\n) where id_user in "
        "(select id_user from accounts) group by all").fetchall()]
    assert_same_rows(got, expected, ["name_table", "id_user", "n_rows"])


def test_balance_history_in_several_runs_equals_one(spark, sf0001):
    once = load_balance_history(spark, sf0001)
    store = TableStore.for_run(spark, "balance-runs")
    for at in ("2023-09-01 00:00:00", "2024-05-17 12:00:00", "2025-03-01 00:00:00"):
        several = load_balance_history(spark, sf0001, at, store)
    again = load_balance_history(spark, sf0001, store=store)
    assert_same_rows(several.collect(), once.collect(), once.columns)
    assert_same_rows(again.collect(), once.collect(), once.columns)
