-- Orders that the load of 2025-03-01 adds to the table of 2024-07-01 or changes in it, with the columns that differ.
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
s as (
  select id_user, symbol, "orderId" as id_order, arg_max(v, ("updateTime", fetched_at)) as w,
    arg_max(v, ("updateTime", fetched_at)) filter (fetched_at < timestamp '2024-07-01') as o
  from v group by all
),
d as (select id_user, symbol, id_order, o, w, list_filter([
    case when o."clientOrderId" is distinct from w."clientOrderId" then 'client_order_id' end,
    case when cast(o."cummulativeQuoteQty" as double) is distinct from cast(w."cummulativeQuoteQty" as double) then 'cumulative_quote_qty' end,
    case when cast(o."executedQty" as double) is distinct from cast(w."executedQty" as double) then 'executed_qty' end,
    case when cast(o."icebergQty" as double) is distinct from cast(w."icebergQty" as double) then 'iceberg_qty' end,
    case when o."isWorking" is distinct from w."isWorking" then 'is_working' end,
    case when cast(o."origQty" as double) is distinct from cast(w."origQty" as double) then 'orig_qty' end,
    case when cast(o."origQuoteOrderQty" as double) is distinct from cast(w."origQuoteOrderQty" as double) then 'orig_quote_order_qty' end,
    case when cast(o.price as double) is distinct from cast(w.price as double) then 'price' end,
    case when o.side is distinct from w.side then 'side' end,
    case when o.status is distinct from w.status then 'status' end,
    case when cast(o."stopPrice" as double) is distinct from cast(w."stopPrice" as double) then 'stop_price' end,
    case when o."time" is distinct from w."time" then 'time' end,
    case when o."timeInForce" is distinct from w."timeInForce" then 'time_in_force' end,
    case when o.type is distinct from w.type then 'type_order' end,
    case when o."updateTime" is distinct from w."updateTime" then 'update_time' end], lambda x: x is not null) as differs from s)
select id_user, symbol, id_order, if(o is null, 'added', 'changed') as change, if(o is null, null, differs) as changed_columns,
  o.status as old_status, w.status as new_status
from d where o is null or len(differs) > 0
