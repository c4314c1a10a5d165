-- The orders table: current valid version of each order landed before 2025-03-01.
with v as (
  select * from order_feed
  where fetched_at < timestamp '2025-03-01'
    and id_user is not null and symbol is not null and "orderId" is not null and status is not null
    and side is not null and type is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
c as (select arg_max(v, ("updateTime", fetched_at)) as o from v group by id_user, symbol, "orderId")
select o.id_user, o.symbol, o."orderId" as id_order, o."clientOrderId" as client_order_id,
  cast(o.price as double) as price, cast(o."origQty" as double) as orig_qty,
  cast(o."executedQty" as double) as executed_qty, cast(o."cummulativeQuoteQty" as double) as cumulative_quote_qty,
  cast(o."stopPrice" as double) as stop_price, cast(o."icebergQty" as double) as iceberg_qty,
  cast(o."origQuoteOrderQty" as double) as orig_quote_order_qty, o.status, o."timeInForce" as time_in_force,
  o.type as type_order, o.side, make_timestamp(o."time" * 1000) as time,
  make_timestamp(o."updateTime" * 1000) as update_time, o."isWorking" as is_working
from c
