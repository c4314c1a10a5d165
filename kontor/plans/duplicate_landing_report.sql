-- Exact repeats and repeated natural keys per landed feed.
with o as (select id_user, symbol, "orderId", count(*) as n from (select distinct * from order_feed) group by 1, 2, 3),
t as (select id_user, symbol, id, count(*) as n from (select distinct * from trade_feed) group by 1, 2, 3),
c as (select fetched_at, coin, count(*) as n from (select distinct * from coin_feed) group by 1, 2),
k as (select symbol, interval, k[1], count(*) as n from (select distinct * from kline_feed) group by 1, 2, 3)
select 'order_feed' as name_table, (select count(*) from order_feed) as n_rows, sum(n)::bigint as n_distinct_rows,
  count(*) as n_keys, count(*) filter (where n >= 2) as n_repeated_keys from o
union all select 'trade_feed', (select count(*) from trade_feed), sum(n)::bigint, count(*), count(*) filter (where n >= 2) from t
union all select 'coin_feed', (select count(*) from coin_feed), sum(n)::bigint, count(*), count(*) filter (where n >= 2) from c
union all select 'kline_feed', (select count(*) from kline_feed), sum(n)::bigint, count(*), count(*) filter (where n >= 2) from k
