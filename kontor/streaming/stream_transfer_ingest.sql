-- The streamed deposits table equals the batch deposits load.
with r as (
  select id_user, direction, fetched_at, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
)
select distinct on (id_user, r->>'txId', r->>'coin')
  id_user, r->>'txId' as txid, r->>'coin' as coin, cast(r->>'amount' as double) as amount,
  r->>'network' as network, cast(r->>'status' as integer) as status,
  make_timestamp(cast(r->>'insertTime' as bigint) * 1000) as inserttime
from r
where direction = 'deposit' and r->>'coin' is not null and r->>'txId' is not null and r->>'insertTime' is not null
  and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
