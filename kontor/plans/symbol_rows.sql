-- Symbols of the newest valid pair-catalogue fetch.
with f as (
  select fetched_at, body from symbol_feed
  where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false) and json_type(body, '$.symbols') = 'ARRAY'
),
s as (select distinct fetched_at, e->>'symbol' as symbol, e->>'baseAsset' as base_asset,
        e->>'quoteAsset' as quote_asset, e->>'status' as status
      from (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as e from f))
select symbol, base_asset, quote_asset, status from s where fetched_at = (select max(fetched_at) from f)
