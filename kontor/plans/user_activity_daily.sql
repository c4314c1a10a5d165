-- Active users, fills and registrations per day.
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
),
a as (select cast(ts as date) as day, count(distinct id_user) as active_users, count(*) as n_trades from t group by 1),
r as (select cast(registered_at as date) as day, count(*) as new_users from accounts group by 1)
select coalesce(a.day, r.day) as day, coalesce(active_users, 0) as active_users,
  coalesce(n_trades, 0) as n_trades, coalesce(new_users, 0) as new_users
from a full join r on a.day = r.day
