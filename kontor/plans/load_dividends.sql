-- The dividends table: one row per user and dividend id over valid records.
with r as (
  select id_user, fetched_at, unnest(from_json(body, '{"rows":["JSON"]}').rows) as r
  from dividend_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false) and fetched_at < timestamp '2025-03-01'
)
select distinct on (id_user, r->>'id') id_user, r->>'id' as id, r->>'tranId' as tran_id, r->>'asset' as asset,
  cast(r->>'amount' as double) as amount, make_timestamp(cast(r->>'divTime' as bigint) * 1000) as div_time,
  r->>'enInfo' as en_info
from r
where r->>'id' is not null and r->>'tranId' is not null and r->>'asset' is not null and r->>'divTime' is not null
  and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
