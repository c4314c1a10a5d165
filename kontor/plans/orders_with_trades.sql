-- Orders with at least one valid fill of the same user.
with v as (
  select * from order_feed
  where id_user is not null and symbol is not null and "orderId" is not null and status is not null
    and side is not null and type is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
select distinct id_user, symbol, "orderId" as id_order from v o
where exists (select 1 from trade_feed t where t.id_user = o.id_user and t."orderId" = o."orderId"
  and t."commissionAsset" is not null and regexp_full_match(t.price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(t.qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and regexp_full_match(t."quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(t.commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
