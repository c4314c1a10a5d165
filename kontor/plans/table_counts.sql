-- Row count and non-emptiness of every landed table.
select 'accounts' as name_table, count(*) as n_rows, count(*) > 0 as not_empty from accounts
union all select 'signups', count(*), count(*) > 0 from signups
union all select 'coin_feed', count(*), count(*) > 0 from coin_feed
union all select 'symbol_feed', count(*), count(*) > 0 from symbol_feed
union all select 'kline_feed', count(*), count(*) > 0 from kline_feed
union all select 'order_feed', count(*), count(*) > 0 from order_feed
union all select 'trade_feed', count(*), count(*) > 0 from trade_feed
union all select 'dividend_pages', count(*), count(*) > 0 from dividend_pages
union all select 'fiat_pages', count(*), count(*) > 0 from fiat_pages
union all select 'transfer_pages', count(*), count(*) > 0 from transfer_pages
union all select 'balance_snapshots', count(*), count(*) > 0 from balance_snapshots
union all select 'fetch_log', count(*), count(*) > 0 from fetch_log
