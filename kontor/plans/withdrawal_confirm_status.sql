-- Whether each withdrawal carries a confirmNo value, an explicit null or no key.
with r as (
  select id_user, unnest(from_json(body, '["JSON"]')) as r
  from transfer_pages where direction = 'withdraw' and coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)
)
select distinct on (id_user, r->>'id') id_user, r->>'id' as id_bin,
  case when not list_contains(json_keys(r), 'confirmNo') then 'absent'
       when r->>'confirmNo' is null then 'null' else 'value' end as confirm_state,
  cast(r->>'confirmNo' as bigint) as confirmno
from r
