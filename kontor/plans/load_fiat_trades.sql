-- The fiat trades table with a B/S flag.
with r as (
  select id_user, kind, transaction_type, fetched_at, unnest(from_json(body, '{"data":["JSON"]}').data) as r
  from fiat_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
)
select distinct on (id_user, r->>'orderNo', case when transaction_type = 0 then 'B' else 'S' end)
  id_user, r->>'orderNo' as orderno, cast(r->>'sourceAmount' as double) as sourceamount,
  r->>'fiatCurrency' as fiatcurrency, cast(r->>'obtainAmount' as double) as obtainamount,
  r->>'cryptoCurrency' as cryptocurrency, cast(r->>'totalFee' as double) as totalfee,
  cast(r->>'price' as double) as price, r->>'status' as status,
  make_timestamp(cast(r->>'createTime' as bigint) * 1000) as createtime,
  make_timestamp(cast(r->>'updateTime' as bigint) * 1000) as updatetime,
  case when transaction_type = 0 then 'B' else 'S' end as buy_sell
from r
where kind = 'trade' and fetched_at < timestamp '2025-03-01'
  and r->>'orderNo' is not null and r->>'createTime' is not null and r->>'updateTime' is not null
  and regexp_full_match(r->>'sourceAmount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(r->>'obtainAmount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and regexp_full_match(r->>'totalFee', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(r->>'price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
