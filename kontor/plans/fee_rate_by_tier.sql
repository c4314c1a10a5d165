-- Fees over traded volume per user and month, both valued in BTX by the closes of the day.
with t as (select distinct on (id_user, symbol, id) id_user, symbol, cast(make_timestamp("time" * 1000) as date) as day,
        cast(price as double) as price, cast(quoteQty as double) as volume, cast(commission as double) as fee, commissionAsset as paid_in
      from trade_feed
      where id is not null and id_user is not null and symbol is not null and orderId is not null and "time" is not null
        and commissionAsset is not null
        and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        and regexp_full_match(quoteQty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
s as (select fetched_at, unnest(from_json(body->'symbols', '["JSON"]')) as s from symbol_feed
      where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)),
p as (select s->>'symbol' as symbol, arg_max(s->>'baseAsset', fetched_at) as base, arg_max(s->>'quoteAsset', fetched_at) as quote
      from s group by 1),
c as (select symbol as pair, cast(make_timestamp(cast(k[1] as bigint) * 1000) as date) as day, try_cast(arg_max(k[5], fetched_at) as double) as close
      from kline_feed where interval = '1d' group by 1, 2 having close > 0),
v as (select id_user, date_trunc('month', t.day) as month, volume,
        case when paid_in = quote then fee when paid_in = base then fee * price
             else fee * (select close from c where c.pair = paid_in || quote and c.day = t.day) end as fee,
        case when quote = 'BTX' then 1.0 else (select close from c where c.pair = 'BTX' || quote and c.day = t.day) end as unit
      from t left join p using (symbol))
select id_user, cast(month as date) as month, count(*) as n_trades,
  count(*) filter (where fee / unit is null) as n_unpriced,
  coalesce(sum(volume / unit) filter (where fee / unit is not null), 0) as volume_btx,
  coalesce(sum(fee / unit), 0) as fee_btx,
  case when volume_btx <> 0 then fee_btx / volume_btx end as fee_rate
from v group by 1, 2
