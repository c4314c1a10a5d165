-- One row per network of the newest coin fetch; blank texts become 'NULL'.
with p as (select distinct * from coin_feed where fetched_at = (select max(fetched_at) from coin_feed)),
n as (select unnest(from_json(payload->'networkList', '["JSON"]')) as n from p
      where coalesce(case when json_valid(payload) then json_type(payload) end = 'OBJECT', false))
select case when n->>'coin' = '' then 'NULL' else n->>'coin' end as coin,
  case when n->>'network' = '' then 'NULL' else n->>'network' end as network,
  cast(n->>'isDefault' as boolean) as is_default, cast(n->>'depositEnable' as boolean) as deposit_enable,
  cast(n->>'withdrawEnable' as boolean) as withdraw_enable,
  case when n->>'depositDesc' = '' then 'NULL' else n->>'depositDesc' end as deposit_desc,
  case when n->>'withdrawDesc' = '' then 'NULL' else n->>'withdrawDesc' end as withdraw_desc,
  case when n->>'addressRegex' = '' then 'NULL' else n->>'addressRegex' end as address_regex,
  case when n->>'memoRegex' = '' then 'NULL' else n->>'memoRegex' end as memo_regex,
  case when n->>'withdrawFee' = '' then 'NULL' else n->>'withdrawFee' end as withdraw_fee,
  cast(n->>'minConfirm' as integer) as min_confirm
from n
