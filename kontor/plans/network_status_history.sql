-- Periods of one deposit and withdrawal status per coin network; unreadable payloads keep the last one.
with f as (select fetched_at, row_number() over (order by fetched_at) as no from (select distinct fetched_at from coin_feed)),
c as (select distinct on (coin, no) coin, no, payload,
        coalesce(case when json_valid(payload) then json_type(payload) end = 'OBJECT', false) as ok
      from coin_feed join f using (fetched_at)),
s as (select *, no - row_number() over (partition by coin order by no) as stay from c),
v as (select *, max(case when ok then no end) over (partition by coin, stay order by no) as from_no from s),
l as (select v.coin, v.no, from_json(c.payload->'networkList', '["JSON"]') as nets
      from v join c on c.coin = v.coin and c.no = v.from_no),
n as (select coin, no, unnest(nets) as n, generate_subscripts(nets, 1) as pos from l),
t as (select distinct on (coin, no, network) coin, no, n->>'network' as network,
        cast(n->>'depositEnable' as boolean) as d, cast(n->>'withdrawEnable' as boolean) as w
      from n order by coin, no, network, pos),
r as (select *, no - row_number() over (partition by coin, network, d, w order by no) as run from t),
p as (select coin, network, d, w, min(no) as a, max(no) + 1 as b from r group by coin, network, d, w, run)
select coin, network, d as deposit_enable, w as withdraw_enable, fa.fetched_at as valid_from, fb.fetched_at as valid_to
from p join f fa on fa.no = a left join f fb on fb.no = b
