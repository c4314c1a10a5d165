-- Day-over-day close change per pair.
with c as (
  select symbol, arg_max(k, fetched_at) as k from kline_feed where interval = '1d'
  group by symbol, cast(k[1] as bigint)
),
d as (select symbol, make_timestamp(cast(k[1] as bigint) * 1000) as open_time,
        make_timestamp(cast(k[7] as bigint) * 1000) as close_time, cast(k[5] as double) as close from c),
p as (select *, lag(close) over (partition by symbol order by open_time) as prev from d)
select symbol, open_time, close as close_price, prev as prev_close,
  case when prev <> 0 then (close - prev) / prev * 100 end as change_pct from p
