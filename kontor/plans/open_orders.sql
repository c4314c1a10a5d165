-- Open orders per user and pair in their current state.
with v as (
  select * from order_feed
  where id_user is not null and symbol is not null and "orderId" is not null and status is not null
    and side is not null and type is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
c as (select id_user, symbol, "orderId", arg_max(v, ("updateTime", fetched_at)) as o from v group by 1, 2, 3)
select id_user, symbol, count(*) as n_open,
  sum(cast(o."origQty" as double) - cast(o."executedQty" as double)) as remaining_qty
from c where o.status in ('NEW', 'PARTIALLY_FILLED') group by 1, 2
