-- Daily log-return volatility per pair.
with c as (
  select symbol, arg_max(k, fetched_at) as k from kline_feed where interval = '1d'
  group by symbol, cast(k[1] as bigint)
),
d as (select symbol, make_timestamp(cast(k[1] as bigint) * 1000) as open_time,
        make_timestamp(cast(k[7] as bigint) * 1000) as close_time, cast(k[5] as double) as close from c),
p as (select symbol, ln(close / lag(close) over (partition by symbol order by open_time)) as ret
      from d where close > 0),
g as (select symbol, count(ret) as n_returns, avg(ret) as mean_return, stddev_samp(ret) as volatility
      from p where ret is not null group by 1)
select symbol, n_returns, mean_return, volatility, volatility * sqrt(365.0) as annualized from g where n_returns >= 2
