-- The fiat transfers table with a D/W flag.
with r as (
  select id_user, kind, transaction_type, fetched_at, unnest(from_json(body, '{"data":["JSON"]}').data) as r
  from fiat_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
)
select distinct on (id_user, r->>'orderNo', case when transaction_type = 0 then 'D' else 'W' end)
  id_user, r->>'orderNo' as orderno, r->>'fiatCurrency' as fiatcurrency,
  cast(r->>'indicatedAmount' as double) as indicatedamount, cast(r->>'amount' as double) as amount,
  cast(r->>'totalFee' as double) as totalfee, r->>'method' as method, r->>'status' as status,
  make_timestamp(cast(r->>'createTime' as bigint) * 1000) as createtime,
  make_timestamp(cast(r->>'updateTime' as bigint) * 1000) as updatetime,
  case when transaction_type = 0 then 'D' else 'W' end as deposit_withdraw
from r
where kind = 'transfer' and fetched_at < timestamp '2025-03-01'
  and r->>'orderNo' is not null and r->>'createTime' is not null and r->>'updateTime' is not null
  and regexp_full_match(r->>'indicatedAmount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and regexp_full_match(r->>'totalFee', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
