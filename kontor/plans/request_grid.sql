-- Every user with every tradable pair and the millisecond window to request.
with f as (
  select fetched_at, body from symbol_feed
  where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false) and json_type(body, '$.symbols') = 'ARRAY'
),
s as (select distinct fetched_at, e->>'symbol' as symbol, e->>'baseAsset' as base_asset,
        e->>'quoteAsset' as quote_asset, e->>'status' as status
      from (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as e from f)),
p as (select distinct symbol from s where fetched_at = (select max(fetched_at) from f) and status = 'TRADING')
select a.id_user, p.symbol,
  epoch_us(greatest(timestamp '2024-06-01', a.registered_at)) // 1000000 * 1000 as start_ms,
  epoch_us(timestamp '2024-12-01') // 1000 as end_ms
from accounts a, p
