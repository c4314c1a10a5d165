-- Missing and distinct values of every column of the landed tables.
select 'accounts' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'nickname', 'position': 2, 'n_null': count(*) - count("nickname"), 'n_distinct': count(distinct "nickname")},
  {'column_name': 'registered_at', 'position': 3, 'n_null': count(*) - count("registered_at"), 'n_distinct': count(distinct "registered_at")},
  {'column_name': 'account_type', 'position': 4, 'n_null': count(*) - count("account_type"), 'n_distinct': count(distinct "account_type")},
  {'column_name': 'country', 'position': 5, 'n_null': count(*) - count("country"), 'n_distinct': count(distinct "country")}], recursive := true) from accounts)
union all
select 'signups' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'request_id', 'position': 1, 'n_null': count(*) - count("request_id"), 'n_distinct': count(distinct "request_id")},
  {'column_name': 'nickname', 'position': 2, 'n_null': count(*) - count("nickname"), 'n_distinct': count(distinct "nickname")},
  {'column_name': 'submitted_at', 'position': 3, 'n_null': count(*) - count("submitted_at"), 'n_distinct': count(distinct "submitted_at")},
  {'column_name': 'source', 'position': 4, 'n_null': count(*) - count("source"), 'n_distinct': count(distinct "source")}], recursive := true) from signups)
union all
select 'coin_feed' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'fetched_at', 'position': 1, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'coin', 'position': 2, 'n_null': count(*) - count("coin"), 'n_distinct': count(distinct "coin")},
  {'column_name': 'payload', 'position': 3, 'n_null': count(*) - count("payload"), 'n_distinct': count(distinct "payload")}], recursive := true) from coin_feed)
union all
select 'symbol_feed' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'fetched_at', 'position': 1, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'body', 'position': 2, 'n_null': count(*) - count("body"), 'n_distinct': count(distinct "body")}], recursive := true) from symbol_feed)
union all
select 'kline_feed' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'symbol', 'position': 1, 'n_null': count(*) - count("symbol"), 'n_distinct': count(distinct "symbol")},
  {'column_name': 'interval', 'position': 2, 'n_null': count(*) - count("interval"), 'n_distinct': count(distinct "interval")},
  {'column_name': 'fetched_at', 'position': 3, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'k', 'position': 4, 'n_null': count(*) - count("k"), 'n_distinct': count(distinct "k")}], recursive := true) from kline_feed)
union all
select 'order_feed' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'symbol', 'position': 2, 'n_null': count(*) - count("symbol"), 'n_distinct': count(distinct "symbol")},
  {'column_name': 'fetched_at', 'position': 3, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'orderId', 'position': 4, 'n_null': count(*) - count("orderId"), 'n_distinct': count(distinct "orderId")},
  {'column_name': 'clientOrderId', 'position': 5, 'n_null': count(*) - count("clientOrderId"), 'n_distinct': count(distinct "clientOrderId")},
  {'column_name': 'price', 'position': 6, 'n_null': count(*) - count("price"), 'n_distinct': count(distinct "price")},
  {'column_name': 'origQty', 'position': 7, 'n_null': count(*) - count("origQty"), 'n_distinct': count(distinct "origQty")},
  {'column_name': 'executedQty', 'position': 8, 'n_null': count(*) - count("executedQty"), 'n_distinct': count(distinct "executedQty")},
  {'column_name': 'cummulativeQuoteQty', 'position': 9, 'n_null': count(*) - count("cummulativeQuoteQty"), 'n_distinct': count(distinct "cummulativeQuoteQty")},
  {'column_name': 'status', 'position': 10, 'n_null': count(*) - count("status"), 'n_distinct': count(distinct "status")},
  {'column_name': 'timeInForce', 'position': 11, 'n_null': count(*) - count("timeInForce"), 'n_distinct': count(distinct "timeInForce")},
  {'column_name': 'type', 'position': 12, 'n_null': count(*) - count("type"), 'n_distinct': count(distinct "type")},
  {'column_name': 'side', 'position': 13, 'n_null': count(*) - count("side"), 'n_distinct': count(distinct "side")},
  {'column_name': 'stopPrice', 'position': 14, 'n_null': count(*) - count("stopPrice"), 'n_distinct': count(distinct "stopPrice")},
  {'column_name': 'icebergQty', 'position': 15, 'n_null': count(*) - count("icebergQty"), 'n_distinct': count(distinct "icebergQty")},
  {'column_name': 'time', 'position': 16, 'n_null': count(*) - count("time"), 'n_distinct': count(distinct "time")},
  {'column_name': 'updateTime', 'position': 17, 'n_null': count(*) - count("updateTime"), 'n_distinct': count(distinct "updateTime")},
  {'column_name': 'isWorking', 'position': 18, 'n_null': count(*) - count("isWorking"), 'n_distinct': count(distinct "isWorking")},
  {'column_name': 'origQuoteOrderQty', 'position': 19, 'n_null': count(*) - count("origQuoteOrderQty"), 'n_distinct': count(distinct "origQuoteOrderQty")}], recursive := true) from order_feed)
union all
select 'trade_feed' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id', 'position': 1, 'n_null': count(*) - count("id"), 'n_distinct': count(distinct "id")},
  {'column_name': 'id_user', 'position': 2, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'symbol', 'position': 3, 'n_null': count(*) - count("symbol"), 'n_distinct': count(distinct "symbol")},
  {'column_name': 'fetched_at', 'position': 4, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'orderId', 'position': 5, 'n_null': count(*) - count("orderId"), 'n_distinct': count(distinct "orderId")},
  {'column_name': 'price', 'position': 6, 'n_null': count(*) - count("price"), 'n_distinct': count(distinct "price")},
  {'column_name': 'qty', 'position': 7, 'n_null': count(*) - count("qty"), 'n_distinct': count(distinct "qty")},
  {'column_name': 'quoteQty', 'position': 8, 'n_null': count(*) - count("quoteQty"), 'n_distinct': count(distinct "quoteQty")},
  {'column_name': 'commission', 'position': 9, 'n_null': count(*) - count("commission"), 'n_distinct': count(distinct "commission")},
  {'column_name': 'commissionAsset', 'position': 10, 'n_null': count(*) - count("commissionAsset"), 'n_distinct': count(distinct "commissionAsset")},
  {'column_name': 'time', 'position': 11, 'n_null': count(*) - count("time"), 'n_distinct': count(distinct "time")},
  {'column_name': 'isBuyer', 'position': 12, 'n_null': count(*) - count("isBuyer"), 'n_distinct': count(distinct "isBuyer")},
  {'column_name': 'isMaker', 'position': 13, 'n_null': count(*) - count("isMaker"), 'n_distinct': count(distinct "isMaker")},
  {'column_name': 'isBestMatch', 'position': 14, 'n_null': count(*) - count("isBestMatch"), 'n_distinct': count(distinct "isBestMatch")}], recursive := true) from trade_feed)
union all
select 'dividend_pages' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'asset', 'position': 2, 'n_null': count(*) - count("asset"), 'n_distinct': count(distinct "asset")},
  {'column_name': 'fetched_at', 'position': 3, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'body', 'position': 4, 'n_null': count(*) - count("body"), 'n_distinct': count(distinct "body")}], recursive := true) from dividend_pages)
union all
select 'fiat_pages' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'kind', 'position': 2, 'n_null': count(*) - count("kind"), 'n_distinct': count(distinct "kind")},
  {'column_name': 'transaction_type', 'position': 3, 'n_null': count(*) - count("transaction_type"), 'n_distinct': count(distinct "transaction_type")},
  {'column_name': 'begin_time', 'position': 4, 'n_null': count(*) - count("begin_time"), 'n_distinct': count(distinct "begin_time")},
  {'column_name': 'end_time', 'position': 5, 'n_null': count(*) - count("end_time"), 'n_distinct': count(distinct "end_time")},
  {'column_name': 'fetched_at', 'position': 6, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'body', 'position': 7, 'n_null': count(*) - count("body"), 'n_distinct': count(distinct "body")}], recursive := true) from fiat_pages)
union all
select 'transfer_pages' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'direction', 'position': 2, 'n_null': count(*) - count("direction"), 'n_distinct': count(distinct "direction")},
  {'column_name': 'start_time', 'position': 3, 'n_null': count(*) - count("start_time"), 'n_distinct': count(distinct "start_time")},
  {'column_name': 'end_time', 'position': 4, 'n_null': count(*) - count("end_time"), 'n_distinct': count(distinct "end_time")},
  {'column_name': 'fetched_at', 'position': 5, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'body', 'position': 6, 'n_null': count(*) - count("body"), 'n_distinct': count(distinct "body")}], recursive := true) from transfer_pages)
union all
select 'balance_snapshots' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'id_user', 'position': 1, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'fetched_at', 'position': 2, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'body', 'position': 3, 'n_null': count(*) - count("body"), 'n_distinct': count(distinct "body")}], recursive := true) from balance_snapshots)
union all
select 'fetch_log' as name_table, column_name, cast(position as int) as position, n_null, n_distinct from (select unnest([
  {'column_name': 'request_id', 'position': 1, 'n_null': count(*) - count("request_id"), 'n_distinct': count(distinct "request_id")},
  {'column_name': 'id_user', 'position': 2, 'n_null': count(*) - count("id_user"), 'n_distinct': count(distinct "id_user")},
  {'column_name': 'endpoint', 'position': 3, 'n_null': count(*) - count("endpoint"), 'n_distinct': count(distinct "endpoint")},
  {'column_name': 'symbol', 'position': 4, 'n_null': count(*) - count("symbol"), 'n_distinct': count(distinct "symbol")},
  {'column_name': 'window_start', 'position': 5, 'n_null': count(*) - count("window_start"), 'n_distinct': count(distinct "window_start")},
  {'column_name': 'fetched_at', 'position': 6, 'n_null': count(*) - count("fetched_at"), 'n_distinct': count(distinct "fetched_at")},
  {'column_name': 'http_status', 'position': 7, 'n_null': count(*) - count("http_status"), 'n_distinct': count(distinct "http_status")},
  {'column_name': 'error', 'position': 8, 'n_null': count(*) - count("error"), 'n_distinct': count(distinct "error")}], recursive := true) from fetch_log)
