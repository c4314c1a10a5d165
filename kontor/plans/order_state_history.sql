-- Every version of every order with the milliseconds the order stayed in its status.
with v as (
  select id_user, symbol, "orderId" as id_order, "updateTime" as u,
    max({'f': fetched_at, 's': status, 'q': cast("executedQty" as double)}) as x
  from order_feed
  where "orderId" is not null and status is not null and "time" is not null and "updateTime" is not null
    and regexp_full_match("price", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("executedQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("cummulativeQuoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("stopPrice", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("icebergQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("origQuoteOrderQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  group by 1, 2, 3, 4
),
n as (select *, row_number() over (partition by id_user, symbol, id_order order by u) as version_no from v),
-- versions with one status in a row share version_no minus their number within the status
r as (select *, version_no - row_number() over (partition by id_user, symbol, id_order, x.s order by u) as stay from n),
s as (select id_user, symbol, id_order, x.s as status, stay, min(u) as began from r group by all),
t as (select *, lead(began) over (partition by id_user, symbol, id_order order by began) as ended from s)
select r.id_user, r.symbol, r.id_order, cast(version_no as int) as version_no, r.x.s as status,
  r.x.q as executed_qty, make_timestamp(u * 1000) as update_time, ended - began as status_ms
from r join t on r.id_user is not distinct from t.id_user and r.symbol is not distinct from t.symbol
  and r.id_order = t.id_order and r.x.s = t.status and r.stay = t.stay
