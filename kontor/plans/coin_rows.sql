-- Typed coin rows of the newest coin fetch.
with p as (select distinct * from coin_feed where fetched_at = (select max(fetched_at) from coin_feed))
select payload->>'coin' as coin, payload->>'name' as name,
  cast(payload->>'withdrawAllEnable' as boolean) as withdraw_all_enable,
  cast(payload->>'trading' as boolean) as trading,
  cast(payload->'networkList'->0->>'withdrawEnable' as boolean) as withdraw_enable
from p where coalesce(case when json_valid(payload) then json_type(payload) end = 'OBJECT', false) and payload->>'name' is not null
