-- The trades table: one row per valid trade key landed before 2025-03-01.
with v as (
  select * from trade_feed
  where fetched_at < timestamp '2025-03-01'
    and id is not null and id_user is not null and symbol is not null and "orderId" is not null
    and "time" is not null and "commissionAsset" is not null
    and regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match("quoteQty", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    and regexp_full_match(commission, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
select distinct on (id_user, symbol, id)
  id_user, symbol, id, "orderId" as id_order, cast(price as double) as price, cast(qty as double) as qty,
  cast("quoteQty" as double) as quote_qty, cast(commission as double) as commission,
  "commissionAsset" as commission_asset, make_timestamp("time" * 1000) as time,
  "isBuyer" as is_buyer, "isMaker" as is_maker, "isBestMatch" as is_best_match
from v
