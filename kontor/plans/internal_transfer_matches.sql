-- Internal withdrawals paired with the deposit of the same txId and coin.
with r as (
  select id_user, direction, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
),
w as (select distinct on (id_user, r->>'id') id_user, r->>'txId' as tx_id, r->>'coin' as coin,
        cast(r->>'amount' as double) as amount, try_strptime(r->>'applyTime', '%Y-%m-%d %H:%M:%S') as withdraw_time
      from r where direction = 'withdraw'),
d as (select distinct on (id_user, r->>'txId', r->>'coin') id_user, r->>'txId' as tx_id, r->>'coin' as coin,
        make_timestamp(cast(r->>'insertTime' as bigint) * 1000) as deposit_time
      from r where direction = 'deposit')
select w.tx_id, w.coin, w.id_user as from_user, d.id_user as to_user, w.amount, w.withdraw_time, d.deposit_time
from w join d on w.tx_id = d.tx_id and w.coin = d.coin
where starts_with(w.tx_id, 'Internal transfer') and starts_with(d.tx_id, 'Internal transfer')
