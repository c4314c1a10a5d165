-- Request windows over each known history, each ending at the time of its 500th known record.
with recursive a as (
  select 'orders' as history, id_user, symbol, cast("orderId" as varchar) as id, "time" as t from order_feed
  union all select 'trades', id_user, symbol, cast(id as varchar), "time" from trade_feed
  union all
  select 'dividends', id_user, null, r->>'id', cast(r->>'divTime' as bigint)
  from (select id_user, unnest(from_json(body -> '$.rows', '["JSON"]')) as r from dividend_pages
        where case when json_valid(body) then json_type(body, '$.rows') end = 'ARRAY')
),
k as (select history, id_user, symbol, id, min(t) as t from a where id is not null and t is not null group by all),
h as (select history, id_user, symbol,
        list_sort(list(t) filter (t >= epoch_ms(timestamp '2017-01-01') and t < epoch_ms(timestamp '2025-03-01'))) as ts
      from k group by all),
w as (
  select history, id_user, symbol, coalesce(ts, []) as ts, 0 as done, epoch_ms(timestamp '2017-01-01') as s,
    cast(null as bigint) as start_ms, cast(null as bigint) as end_ms, cast(null as bigint) as n
  from h
  union all
  select history, id_user, symbol, ts, done + len(list_filter(ts[done + 1:], lambda x: x < e)), e, s, e,
    len(list_filter(ts[done + 1:], lambda x: x < e))
  from (select *, case when len(ts) - done < 500 then epoch_ms(timestamp '2025-03-01')
                       when ts[done + 500] = s then s + 1 else ts[done + 500] end as e
        from w where s < epoch_ms(timestamp '2025-03-01'))
)
select history, id_user, symbol, start_ms, end_ms, n as n_known from w where start_ms is not null
