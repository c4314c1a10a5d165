-- Newest landing time per landed feed.
select 'order_feed' as name_table, max(fetched_at) as update_date from order_feed
union all select 'trade_feed', max(fetched_at) from trade_feed
union all select 'dividend_pages', max(fetched_at) from dividend_pages
union all select 'fiat_pages', max(fetched_at) from fiat_pages
union all select 'transfer_pages', max(fetched_at) from transfer_pages
union all select 'balance_snapshots', max(fetched_at) from balance_snapshots
