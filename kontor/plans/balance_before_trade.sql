-- Each trade with the balance of the asset given up in the user's last earlier account snapshot.
with t as (
  select distinct on (id_user, symbol, id) id_user, symbol, id, "time" as ms, "isBuyer" as buyer,
    cast(qty as double) as qty, cast("quoteQty" as double) as quote
  from trade_feed
  where fetched_at < timestamp '2025-03-01' and id is not null and id_user is not null and symbol is not null
    and "orderId" is not null and "time" is not null and "commissionAsset" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
f as (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as e from symbol_feed
      where case when json_valid(body) then json_type(body, '$.symbols') end = 'ARRAY'),
p as (select distinct on (symbol) e->>'symbol' as symbol, e->>'baseAsset' as base, e->>'quoteAsset' as quote_asset
      from f order by symbol, fetched_at desc),
s as (select id_user, fetched_at, body, unnest(vos) as v, generate_subscripts(vos, 1) as pos
      from (select *, from_json(body, '{"snapshotVos":["JSON"]}').snapshotVos as vos from balance_snapshots
            where case when json_valid(body) then json_type(body) end = 'OBJECT')),
o as (select distinct on (id_user, ms) id_user, cast(v->>'updateTime' as bigint) as ms, v from s
      where v->>'updateTime' is not null order by id_user, ms, fetched_at desc, body desc, pos desc),
b as (select id_user, ms as snapshot_ms, unnest(from_json(v->'$.data.balances', '["JSON"]')) as b from o),
h as (select id_user, snapshot_ms, b->>'asset' as asset,
        sum(coalesce(case when regexp_full_match(b->>'free', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(b->>'free' as decimal(38,12)) end, 0)
          + coalesce(case when regexp_full_match(b->>'locked', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then cast(b->>'locked' as decimal(38,12)) end, 0)) as balance
      from b group by all),
x as (select t.id_user, t.symbol, t.id, if(buyer, quote_asset, base) as asset, if(buyer, t.quote, qty) as amount,
        (select max(ms) from o where o.id_user = t.id_user and o.ms < t.ms) as snapshot_ms
      from t join p using (symbol))
select id_user, symbol, id, asset, amount, make_timestamp(snapshot_ms * 1000) as snapshot_time,
  if(snapshot_ms is null, null, coalesce(cast(h.balance as double), 0)) as balance,
  if(h.balance <> 0, amount / cast(h.balance as double), null) as share
from x left join h using (id_user, snapshot_ms, asset)
