-- Candles per pair by minute, hour, day and month, each from the trades themselves.
with v as (
  select * from trade_feed
  where fetched_at < timestamp '2025-03-01'
    and id is not null and id_user is not null and symbol is not null and "orderId" is not null
    and "time" is not null and "commissionAsset" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
t as (select distinct on (id_user, symbol, id) id_user, symbol, id, "time" as ms, cast(price as double) as price,
        cast(qty as decimal(38,12)) as qty, cast("quoteQty" as decimal(38,12)) as quote from v),
i as (select *, unnest([{'n': '1m', 'o': date_trunc('minute', make_timestamp(ms * 1000))}, {'n': '1h', 'o': date_trunc('hour', make_timestamp(ms * 1000))},
        {'n': '1d', 'o': cast(date_trunc('day', make_timestamp(ms * 1000)) as timestamp)}, {'n': '1M', 'o': cast(date_trunc('month', make_timestamp(ms * 1000)) as timestamp)}]) as i from t)
select symbol, i.n as interval, i.o as open_time, arg_min(price, (ms, id, id_user)) as open, max(price) as high, min(price) as low,
  arg_max(price, (ms, id, id_user)) as close, cast(sum(qty) as double) as volume, cast(sum(quote) as double) as quote_volume, count(*) as num_trade
from i group by all
