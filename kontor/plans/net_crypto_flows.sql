-- Completed deposits, completed withdrawals with fees and the net per user and coin.
with r as (
  select id_user, direction, fetched_at, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
),
d as (select distinct on (id_user, r->>'txId', r->>'coin') id_user, r->>'coin' as coin,
        cast(r->>'amount' as decimal(38,12)) as amt
      from r where direction = 'deposit' and cast(r->>'status' as integer) = 1 and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
w as (select distinct on (id_user, r->>'id') id_user, r->>'coin' as coin,
        cast(r->>'amount' as decimal(38,12)) + cast(r->>'transactionFee' as decimal(38,12)) as amt
      from r where direction = 'withdraw' and cast(r->>'status' as bigint) = 6
        and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(r->>'transactionFee', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
u as (select id_user, coin, amt as dep, null::decimal(38,12) as wd from d
      union all select id_user, coin, null, amt from w)
select id_user, coin, coalesce(sum(dep), 0)::double as deposited, coalesce(sum(wd), 0)::double as withdrawn,
  (coalesce(sum(dep), 0) - coalesce(sum(wd), 0))::double as net
from u group by 1, 2
