-- Users reached from each user over internal transfers: fewest transfers and earliest arrival.
with recursive w as (
  select distinct on (id_user, r->>'id') id_user, r from (
    select id_user, unnest(from_json(body, '["JSON"]')) as r from transfer_pages
    where direction = 'withdraw' and case when json_valid(body) then json_type(body) end = 'ARRAY')
  where starts_with(r->>'txId', 'Internal transfer')
),
d as (
  select distinct on (id_user, r->>'txId', r->>'coin') id_user, r from (
    select id_user, unnest(from_json(body, '["JSON"]')) as r from transfer_pages
    where direction = 'deposit' and case when json_valid(body) then json_type(body) end = 'ARRAY')
  where starts_with(r->>'txId', 'Internal transfer')
),
m as (select distinct w.id_user as a, d.id_user as b, try_strptime(w.r->>'applyTime', '%Y-%m-%d %H:%M:%S') as sent,
        make_timestamp(cast(d.r->>'insertTime' as bigint) * 1000) as got
      from w join d on w.r->>'txId' = d.r->>'txId' and w.r->>'coin' = d.r->>'coin'),
t as (
  select a, b, got, 1 as hops from m
  union
  select t.a, m.b, m.got, t.hops + 1 from t join m on m.a = t.b and m.sent >= t.got where t.hops < 30
)
select a as from_user, b as to_user, cast(min(hops) as int) as hops, min(got) as first_arrival from t where a <> b group by a, b
