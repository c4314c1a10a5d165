-- Value of each user's newest non-zero holdings in USDQ.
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
h as (select id_user, asset, any_value(update_ms) as at_ms, sum(free + locked) as amount from e group by 1, 2
      having sum(free) <> 0 or sum(locked) <> 0),
c as (select symbol, cast(k[1] as bigint) as open_ms, cast(arg_max(k, fetched_at)[5] as double) as close
      from kline_feed where interval = '1d' group by symbol, cast(k[1] as bigint)),
p as (select h.id_user, h.asset, h.amount,
        case when h.asset = 'USDQ' then 1.0 else
          (select arg_max(close, open_ms) from c where c.symbol = h.asset || 'USDQ' and c.open_ms <= h.at_ms) end as price
      from h)
select id_user, coalesce(sum(amount::double * price), 0) as value_usdq, count(*) as n_assets,
  count(*) filter (where price is null) as n_unpriced
from p group by 1
