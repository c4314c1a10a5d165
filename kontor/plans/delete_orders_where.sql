-- Landed order rows that remain after deleting NEW LIMIT IOC rows.
select "orderId", "updateTime", fetched_at, status, type, "timeInForce" from order_feed
where not coalesce(status = 'NEW' and type = 'LIMIT' and "timeInForce" = 'IOC', false)
