-- Close of every pair on 2024-05-10.
with c as (
  select symbol, arg_max(k, fetched_at) as k from kline_feed where interval = '1d'
  group by symbol, cast(k[1] as bigint)
),
d as (select symbol, make_timestamp(cast(k[1] as bigint) * 1000) as open_time,
        make_timestamp(cast(k[7] as bigint) * 1000) as close_time, cast(k[5] as double) as close from c)
select symbol, arg_min(close, open_time) as close from d where cast(open_time as date) = date '2024-05-10' group by 1
