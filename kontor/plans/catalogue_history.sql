-- Coins listed or delisted between consecutive coin fetches.
with c as (select distinct fetched_at, coin from coin_feed),
f as (select fetched_at, lag(fetched_at) over (order by fetched_at) as prev from (select distinct fetched_at from c))
select f.fetched_at, c.coin, 'listed' as change from f join c on c.fetched_at = f.fetched_at
where f.prev is not null and not exists (select 1 from c c2 where c2.fetched_at = f.prev and c2.coin = c.coin)
union all
select f.fetched_at, c.coin, 'delisted' from f join c on c.fetched_at = f.prev
where not exists (select 1 from c c2 where c2.fetched_at = f.fetched_at and c2.coin = c.coin)
