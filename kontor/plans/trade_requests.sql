-- Every user with every pair seen in valid orders landed before the run.
with p as (
  select distinct symbol from order_feed
  where symbol is not null and fetched_at < timestamp '2024-12-01' and "orderId" is not null and status is not null
    and "time" is not null and "updateTime" is not null
    and regexp_full_match("price", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
select id_user, symbol, epoch_ms(greatest(timestamp '2024-06-01', registered_at)) // 1000 * 1000 as start_ms,
  epoch_ms(timestamp '2024-12-01') as end_ms
from accounts cross join p
