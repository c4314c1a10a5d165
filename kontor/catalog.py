"""Every job of the library by name, for the command line and for tests.

Each entry takes (spark, folder of landed tables) and returns a DataFrame.
"""

from __future__ import annotations

from kontor.plans import (audits, catalogues, holdings, loads, orders, planning, prices, quality, requests,
                          signups, statements, trading, transfers)
from kontor.streaming import jobs as streams

JOBS = {
    # trading analytics
    "commission_by_asset": trading.commission_by_asset,
    "user_symbol_summary": trading.user_symbol_summary,
    "maker_taker_share": trading.maker_taker_share,
    "top_traders_by_volume": trading.top_traders_by_volume,
    "approx_distinct_traders": trading.approx_distinct_traders,
    "approx_trade_size_quantiles": trading.approx_trade_size_quantiles,
    "heavy_hitter_pairs": trading.heavy_hitter_pairs,
    "daily_klines_from_trades": trading.daily_klines_from_trades,
    "candles_by_interval": trading.candles_by_interval,
    "rolling_active_traders": trading.rolling_active_traders,
    "off_market_trades": trading.off_market_trades,
    "ticker_24h": trading.ticker_24h,
    "running_position": trading.running_position,
    "realized_pnl_fifo": trading.realized_pnl_fifo,
    "traded_symbols": trading.traded_symbols,
    "user_activity_daily": trading.user_activity_daily,
    # orders
    "open_orders": orders.open_orders,
    "orders_with_trades": orders.orders_with_trades,
    "orphan_trades": orders.orphan_trades,
    "order_state_history": orders.order_state_history,
    "order_trade_reconciliation": orders.order_trade_reconciliation,
    "select_orders_where": orders.select_orders_where,
    "delete_orders_where": orders.delete_orders_where,
    # transfers, fiat, dividends
    "internal_transfer_matches": transfers.internal_transfer_matches,
    "address_clusters": transfers.address_clusters,
    "transfer_trails": transfers.transfer_trails,
    "net_crypto_flows": transfers.net_crypto_flows,
    "fiat_volume_monthly": transfers.fiat_volume_monthly,
    "dividend_income_monthly": transfers.dividend_income_monthly,
    "withdrawal_confirm_status": transfers.withdrawal_confirm_status,
    "backfill_gap_rows": transfers.backfill_gap_rows,
    "page_saturation": transfers.page_saturation,
    "backfill_plan": transfers.backfill_plan,
    "unfetched_fiat_windows": requests.unfetched_fiat_windows,
    "history_fetch_plan": requests.history_fetch_plan,
    "trade_requests": requests.trade_requests,
    "dividend_requests": requests.dividend_requests,
    "refetch_windows": requests.refetch_windows,
    # prices
    "kline_rows": prices.kline_rows,
    "close_series": prices.close_series,
    "close_one_day": prices.close_one_day,
    "close_open_end": prices.close_open_end,
    "last_price": prices.last_price,
    "price_change": prices.price_change,
    "close_trend": prices.close_trend,
    "return_volatility": prices.return_volatility,
    "portfolio_value": prices.portfolio_value,
    # holdings
    "holdings_nonzero": holdings.holdings_nonzero,
    "coin_balance": holdings.coin_balance,
    "balance_before_trade": holdings.balance_before_trade,
    "held_asset_descriptions": holdings.held_asset_descriptions,
    "snapshot_vs_ledger": holdings.snapshot_vs_ledger,
    "monthly_statement": statements.monthly_statement,
    "fee_rate_by_tier": statements.fee_rate_by_tier,
    "load_balance_history": statements.load_balance_history,
    # catalogues
    "coin_rows": catalogues.coin_rows_newest,
    "network_rows": catalogues.network_rows_newest,
    "symbol_rows": catalogues.symbol_rows,
    "catalogue_history": catalogues.catalogue_history,
    "network_status_history": catalogues.network_status_history,
    "sync_symbols": catalogues.sync_symbols,
    "sync_coins": catalogues.sync_coins,
    "sync_networks": catalogues.sync_networks,
    "seed_catalogues": catalogues.seed_catalogues,
    # planning
    "effective_start": planning.effective_start,
    "request_grid": planning.request_grid,
    "days_to_fetch": planning.days_to_fetch,
    "last_n_dividends": planning.last_n_dividends,
    # loads
    "load_orders": loads.load_orders,
    "load_trades": loads.load_trades,
    "load_dividends": loads.load_dividends,
    "load_crypto_deposits": loads.load_crypto_deposits,
    "load_crypto_withdrawals": loads.load_crypto_withdrawals,
    "load_fiat_transfers": loads.load_fiat_transfers,
    "load_fiat_trades": loads.load_fiat_trades,
    "load_watermarks": loads.load_watermarks,
    "incremental_trades": loads.incremental_trades,
    "rerun_after_stop": loads.rerun_after_stop,
    "assign_row_ids": loads.assign_row_ids,
    "register_users": loads.register_users,
    "lookalike_signups": signups.lookalike_signups,
    "create_tables": loads.create_tables,
    "first_load_user": loads.first_load_user,
    "daily_refresh": loads.daily_refresh,
    "scheduled_runs": loads.scheduled_runs,
    # quality and operations
    "fetch_triage": quality.fetch_triage,
    "retry_plan": quality.retry_plan,
    "quarantine_bad_rows": quality.quarantine_bad_rows,
    "duplicate_landing_report": quality.duplicate_landing_report,
    "late_arrivals": quality.late_arrivals,
    "table_counts": quality.table_counts,
    "purge_user": quality.purge_user,
    "page_audit": audits.page_audit,
    "order_changes": audits.order_changes,
    "column_profile": quality.column_profile,
    # streaming
    "stream_trades_ingest": streams.stream_trades_ingest,
    "stream_orders_upsert": streams.stream_orders_upsert,
    "stream_dedupe_trades": streams.stream_dedupe_trades,
    "stream_daily_klines": streams.stream_daily_klines,
    "stream_fetch_errors": streams.stream_fetch_errors,
    "stream_transfer_ingest": streams.stream_transfer_ingest,
    "stream_open_order_alerts": streams.stream_open_order_alerts,
    "stream_order_fills": streams.stream_order_fills,
}


def check_sql(name: str) -> str | None:
    """DuckDB SQL stating what a job returns, kept beside the job's code (or None)."""
    from pathlib import Path

    for folder in ("plans", "streaming"):
        p = Path(__file__).parent / folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None
