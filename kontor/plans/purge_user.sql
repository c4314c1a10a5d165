-- Rows of user 2 removed from, and rows remaining in, every landed user table.
select 'accounts' as name_table, count(*) filter (where id_user = 2) as n_removed, count(*) filter (where id_user is distinct from 2) as n_remaining from accounts
union all select 'order_feed', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from order_feed
union all select 'trade_feed', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from trade_feed
union all select 'dividend_pages', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from dividend_pages
union all select 'fiat_pages', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from fiat_pages
union all select 'transfer_pages', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from transfer_pages
union all select 'balance_snapshots', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from balance_snapshots
union all select 'fetch_log', count(*) filter (where id_user = 2), count(*) filter (where id_user is distinct from 2) from fetch_log
