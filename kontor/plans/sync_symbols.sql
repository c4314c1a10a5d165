-- Symbols to add, delete or keep when the second-newest fetch is synced to the newest.
with f as (
  select fetched_at, body from symbol_feed
  where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false) and json_type(body, '$.symbols') = 'ARRAY'
),
s as (select distinct fetched_at, e->>'symbol' as symbol, e->>'baseAsset' as base_asset,
        e->>'quoteAsset' as quote_asset, e->>'status' as status
      from (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as e from f)),
t as (select max(fetched_at) as new, (select max(fetched_at) from f where fetched_at < (select max(fetched_at) from f)) as old from f),
inc as (select * from s where fetched_at = (select new from t)),
sto as (select * from s where fetched_at = (select old from t))
select symbol, 'add' as action, base_asset, quote_asset from inc where symbol not in (select symbol from sto)
union all select symbol, 'delete', base_asset, quote_asset from sto where symbol not in (select symbol from inc)
union all select symbol, 'keep', base_asset, quote_asset from inc where symbol in (select symbol from sto)
