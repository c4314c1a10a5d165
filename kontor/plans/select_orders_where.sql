-- Landed order rows with status CANCELED, type MARKET and no client order id.
select id_user, "orderId", symbol, "executedQty", fetched_at from order_feed
where status = 'CANCELED' and type = 'MARKET' and "clientOrderId" is null
