-- The crypto withdrawals table: records carrying a confirmNo key.
with r as (
  select id_user, direction, fetched_at, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
)
select distinct on (id_user, r->>'id')
  id_user, r->>'id' as id_bin, cast(r->>'amount' as double) as amount,
  cast(r->>'transactionFee' as double) as transactionfee, r->>'coin' as coin,
  cast(r->>'status' as bigint) as status, r->>'address' as address, r->>'txId' as txid,
  try_strptime(r->>'applyTime', '%Y-%m-%d %H:%M:%S') as applytime, r->>'network' as network,
  cast(r->>'transferType' as bigint) as transfertype, r->>'info' as info,
  cast(r->>'confirmNo' as bigint) as confirmno, cast(r->>'walletType' as bigint) as wallettype
from r
where direction = 'withdraw' and fetched_at < timestamp '2025-03-01'
  and list_contains(json_keys(r), 'confirmNo')
  and r->>'id' is not null and r->>'coin' is not null and r->>'applyTime' is not null
  and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(r->>'transactionFee', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and try_strptime(r->>'applyTime', '%Y-%m-%d %H:%M:%S') is not null
