-- Distinct valid trades with no valid order row of the same user.
with v as (
  select * from order_feed
  where id_user is not null and symbol is not null and "orderId" is not null and status is not null
    and side is not null and type is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
select distinct on (id_user, symbol, id) id_user, symbol, id, "orderId" as id_order from trade_feed t
where id is not null and "orderId" is not null and "time" is not null and "commissionAsset" is not null
  and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  and not exists (select 1 from v where v.id_user = t.id_user and v."orderId" = t."orderId")
