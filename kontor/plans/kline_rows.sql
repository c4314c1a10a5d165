-- Typed klines, the final fetch of each candle.
with c as (select symbol, interval, arg_max(k, fetched_at) as k from kline_feed group by symbol, interval, cast(k[1] as bigint))
select symbol, interval, make_timestamp(cast(k[1] as bigint) * 1000) as open_time,
  make_timestamp(cast(k[7] as bigint) * 1000) as close_time, cast(k[2] as double) as open,
  cast(k[3] as double) as high, cast(k[4] as double) as low, cast(k[5] as double) as close,
  cast(k[6] as double) as volume, cast(k[8] as double) as quote_volume, cast(k[9] as integer) as num_trade,
  cast(k[10] as double) as taker_buy_base, cast(k[11] as double) as taker_buy_quote
from c
