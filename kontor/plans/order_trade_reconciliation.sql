-- Current executed quantity of each order against the sum of its fills.
with v as (
  select * from order_feed
  where id_user is not null and symbol is not null and "orderId" is not null and status is not null
    and side is not null and type is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
c as (select id_user, "orderId", arg_max(v, ("updateTime", fetched_at)) as o from v group by 1, 2),
f as (
  select id_user, "orderId", sum(cast(qty as decimal(38,12))) as traded, count(*) as n from (
    select distinct on (id_user, id) * from trade_feed
    where id is not null and "orderId" is not null and "time" is not null and "commissionAsset" is not null
      and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) group by 1, 2
)
select c.id_user, o.symbol, c."orderId" as id_order, cast(o."executedQty" as double) as executed_qty,
  coalesce(traded::double, 0) as traded_qty, coalesce(n, 0) as n_trades,
  abs(cast(o."executedQty" as double) - coalesce(traded::double, 0))
    <= 1e-9 * greatest(1.0, cast(o."executedQty" as double)) as matched
from c left join f on f.id_user = c.id_user and f."orderId" = c."orderId"
