-- Balance of ETR per user from the newest snapshot, 0 when not listed.
with s as (
  select id_user, fetched_at, body from balance_snapshots
  where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
    and coalesce(len(from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos), 0) > 0
),
l as (select id_user, arg_max(body, (fetched_at, body)) as body from s group by 1),
b as (
  select id_user, cast(from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos[1] -> '$.data.updateTime' as bigint) as u0,
    cast(from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos[1] ->> 'updateTime' as bigint) as update_ms,
    unnest(from_json(from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos[1] -> '$.data.balances', '["JSON"]')) as e,
    generate_subscripts(from_json(from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos[1] -> '$.data.balances', '["JSON"]'), 1) as pos
  from l
),
e as (select id_user, update_ms, pos, e->>'asset' as asset,
        coalesce(case when regexp_full_match(e->>'free', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(e->>'free' as decimal(38,12)) end, 0) as free,
        coalesce(case when regexp_full_match(e->>'locked', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(e->>'locked' as decimal(38,12)) end, 0) as locked
      from b),
m as (select id_user, arg_max(free + locked, pos) as amount from e where asset = 'ETR' group by 1)
select l.id_user, coalesce(m.amount::double, 0) as amount from l left join m on m.id_user = l.id_user
