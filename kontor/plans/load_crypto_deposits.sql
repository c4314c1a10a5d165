-- The crypto deposits table: one row per user, txid and coin.
with r as (
  select id_user, direction, fetched_at, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
)
select distinct on (id_user, r->>'txId', r->>'coin')
  id_user, cast(r->>'amount' as double) as amount, r->>'coin' as coin, r->>'network' as network,
  cast(r->>'status' as integer) as status, r->>'address' as address, r->>'addressTag' as addresstag,
  r->>'txId' as txid, make_timestamp(cast(r->>'insertTime' as bigint) * 1000) as inserttime,
  cast(r->>'transferType' as integer) as transfertype, r->>'confirmTimes' as confirmtimes,
  cast(r->>'unlockConfirm' as integer) as unlockconfirm, cast(r->>'walletType' as integer) as wallettype
from r
where direction = 'deposit' and fetched_at < timestamp '2025-03-01'
  and r->>'coin' is not null and r->>'txId' is not null and r->>'insertTime' is not null
  and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
