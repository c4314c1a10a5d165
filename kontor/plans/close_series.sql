-- Daily closes of every pair with open time in [2024-03-01, 2024-04-01).
with c as (
  select symbol, arg_max(k, fetched_at) as k from kline_feed where interval = '1d'
  group by symbol, cast(k[1] as bigint)
),
d as (select symbol, make_timestamp(cast(k[1] as bigint) * 1000) as open_time,
        make_timestamp(cast(k[7] as bigint) * 1000) as close_time, cast(k[5] as double) as close from c)
select symbol, close_time, close from d where open_time >= timestamp '2024-03-01' and open_time < timestamp '2024-04-01'
