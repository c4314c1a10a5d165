-- Opening balance, movements by kind and closing balance per user, asset and month.
with t as (select distinct on (id_user, symbol, id) * from trade_feed
      where id is not null and id_user is not null and symbol is not null and orderId is not null and "time" is not null
        and commissionAsset is not null and try_cast(price as decimal(38,12)) is not null and try_cast(qty as decimal(38,12)) is not null
        and try_cast(quoteQty as decimal(38,12)) is not null and try_cast(commission as decimal(38,12)) is not null),
s as (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as s from symbol_feed
      where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)),
p as (select s->>'symbol' as symbol, arg_max(s->>'baseAsset', fetched_at) as base, arg_max(s->>'quoteAsset', fetched_at) as quote
      from s group by 1),
dv as (select id_user, unnest(from_json(body, '{"rows":["JSON"]}').rows) as r from dividend_pages
      where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)),
d as (select distinct on (id_user, r->>'id') * from dv
      where r->>'id' is not null and r->>'tranId' is not null and r->>'asset' is not null and r->>'divTime' is not null
        and try_cast(r->>'amount' as decimal(38,12)) is not null),
x as (select id_user, direction, unnest(from_json(body, '["JSON"]')) as r from transfer_pages
      where coalesce(case when json_valid(body) then json_type(body) end = 'ARRAY', false)),
dp as (select distinct on (id_user, r->>'txId', r->>'coin') * from x
      where direction = 'deposit' and r->>'status' = '1' and r->>'txId' is not null and r->>'coin' is not null
        and r->>'insertTime' is not null and try_cast(r->>'amount' as decimal(38,12)) is not null),
wd as (select distinct on (id_user, r->>'id') *, try_strptime(r->>'applyTime', '%Y-%m-%d %H:%M:%S') as happened from x
      where direction = 'withdraw' and r->>'status' = '6' and r->>'id' is not null and r->>'coin' is not null
        and try_strptime(r->>'applyTime', '%Y-%m-%d %H:%M:%S') is not null
        and try_cast(r->>'amount' as decimal(38,12)) is not null and try_cast(r->>'transactionFee' as decimal(38,12)) is not null),
fp as (select id_user, kind, transaction_type = 0 as incoming, unnest(from_json(body, '{"data":["JSON"]}').data) as r from fiat_pages
      where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)),
f as (select distinct on (id_user, kind, incoming, r->>'orderNo') * from fp
      where r->>'status' = 'Completed' and r->>'orderNo' is not null and r->>'createTime' is not null and r->>'updateTime' is not null
        and try_cast(r->>'totalFee' as decimal(38,12)) is not null
        and case when kind = 'transfer' then try_cast(r->>'indicatedAmount' as decimal(38,12)) is not null and try_cast(r->>'amount' as decimal(38,12)) is not null
                 else try_cast(r->>'sourceAmount' as decimal(38,12)) is not null and try_cast(r->>'obtainAmount' as decimal(38,12)) is not null and try_cast(r->>'price' as decimal(38,12)) is not null end),
m as (select id_user, base as asset, make_timestamp("time" * 1000) as happened, 'traded' as kind, case when isBuyer then try_cast(qty as decimal(38,12)) else -try_cast(qty as decimal(38,12)) end as delta from t join p using (symbol)
  union all select id_user, quote, make_timestamp("time" * 1000), 'traded', case when isBuyer then -try_cast(quoteQty as decimal(38,12)) else try_cast(quoteQty as decimal(38,12)) end from t join p using (symbol)
  union all select id_user, commissionAsset, make_timestamp("time" * 1000), 'fees', -try_cast(commission as decimal(38,12)) from t join p using (symbol)
  union all select id_user, r->>'asset', make_timestamp(cast(r->>'divTime' as bigint) * 1000), 'income', try_cast(r->>'amount' as decimal(38,12)) from d
  union all select id_user, r->>'coin', make_timestamp(cast(r->>'insertTime' as bigint) * 1000), 'transferred', try_cast(r->>'amount' as decimal(38,12)) from dp
  union all select id_user, r->>'coin', happened, 'transferred', -(try_cast(r->>'amount' as decimal(38,12)) + try_cast(r->>'transactionFee' as decimal(38,12))) from wd
  union all select id_user, case when kind = 'transfer' then r->>'fiatCurrency' else r->>'cryptoCurrency' end,
    make_timestamp(cast(r->>'createTime' as bigint) * 1000), 'transferred',
    case when kind = 'trade' and incoming then try_cast(r->>'obtainAmount' as decimal(38,12)) when kind = 'trade' then -try_cast(r->>'obtainAmount' as decimal(38,12))
         when incoming then try_cast(r->>'amount' as decimal(38,12)) else -try_cast(r->>'indicatedAmount' as decimal(38,12)) end from f),
g as (select id_user, asset, cast(date_trunc('month', happened) as date) as month,
        coalesce(sum(delta) filter (where kind = 'traded'), 0) as traded, coalesce(sum(delta) filter (where kind = 'fees'), 0) as fees,
        coalesce(sum(delta) filter (where kind = 'income'), 0) as income, coalesce(sum(delta) filter (where kind = 'transferred'), 0) as transferred,
        sum(delta) as change
      from m group by 1, 2, 3)
select id_user, asset, month, sum(change) over w - change as opening, traded, fees, income, transferred, sum(change) over w as closing
from g window w as (partition by id_user, asset order by month)
