-- Landing delay of trades and orders per month of the event.
with d as (
  select 'trade_feed' as name_table, make_timestamp("time" * 1000) as ev, fetched_at from trade_feed where "time" is not null
  union all
  select 'order_feed', make_timestamp("updateTime" * 1000), fetched_at from order_feed where "updateTime" is not null
),
h as (select name_table, cast(date_trunc('month', ev) as date) as month,
        cast(floor((epoch_us(fetched_at) - epoch_us(ev)) / 3600000000.0) as bigint) as h from d)
select name_table, month, count(*) as n_rows, count(*) filter (where h >= 24) as n_late_1d,
  count(*) filter (where h >= 168) as n_late_7d, max(h) as max_delay_hours
from h group by 1, 2
