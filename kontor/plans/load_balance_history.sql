-- Non-zero balances of the newest account snapshot of each user and day.
with s as (select id_user, fetched_at, body, from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos as vos
      from balance_snapshots where fetched_at < timestamp '2025-03-01'
        and coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)),
e as (select id_user, fetched_at, body, unnest(vos) as v, generate_subscripts(vos, 1) as pos from s),
t as (select *, cast(v->>'updateTime' as bigint) as ms from e where v->>'updateTime' is not null),
d as (select distinct on (id_user, day) id_user, cast(make_timestamp(ms * 1000) as date) as day, v
      from t order by id_user, day, ms desc, fetched_at desc, body desc, pos desc),
b as (select id_user, day, unnest(from_json(v->'$.data.balances', '["JSON"]')) as b from d),
n as (select id_user, day, b->>'asset' as asset,
        coalesce(case when regexp_full_match(b->>'free', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(b->>'free' as decimal(38,12)) end, 0) as free,
        coalesce(case when regexp_full_match(b->>'locked', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(b->>'locked' as decimal(38,12)) end, 0) as locked
      from b)
select id_user, day, asset, cast(sum(free) as double) as free, cast(sum(locked) as double) as locked,
  cast(sum(free + locked) as double) as total
from n group by 1, 2, 3 having sum(free) <> 0 or sum(locked) <> 0
