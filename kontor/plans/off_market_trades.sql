-- Trades more than ten percent away from the pair's median price of the 24 hours before.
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
t as (select distinct on (id_user, symbol, id) id_user, symbol, id, "time" as ms, cast(price as double) as price from v),
m as (select *, median(price) over w as market_price, count(*) over w as n_before from t
      window w as (partition by symbol order by ms range between 86400000 preceding and 1 preceding))
select id_user, symbol, id, cast(make_timestamp(ms * 1000) as timestamp) as time, price, market_price, n_before,
  100 * (price - market_price) / market_price as deviation_pct
from m where market_price <> 0 and abs(price - market_price) > 0.1 * abs(market_price)
