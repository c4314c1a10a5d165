-- Daily OHLCV candles per pair from distinct valid trades.
with v as (
  select * from trade_feed
  where id is not null and id_user is not null and symbol is not null and "orderId" is not null
    and "time" is not null and "commissionAsset" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
t as (
  select distinct on (id_user, symbol, id)
    id_user, symbol, id, "orderId" as id_order,
    cast(price as double) as price, cast(qty as decimal(38,12)) as qty,
    cast("quoteQty" as decimal(38,12)) as quote, cast(commission as decimal(38,12)) as commission,
    "commissionAsset" as commission_asset, make_timestamp("time" * 1000) as ts, "time" as ms,
    "isBuyer" as is_buyer, "isMaker" as is_maker
  from v
)
select symbol, date_trunc('day', ts) as open_time,
  arg_min(price, (ms, id)) as open, max(price) as high, min(price) as low, arg_max(price, (ms, id)) as close,
  sum(qty)::double as volume, sum(quote)::double as quote_volume, count(*) as num_trade,
  coalesce(sum(qty) filter (where is_buyer and not is_maker), 0)::double as taker_buy_base
from t group by 1, 2
