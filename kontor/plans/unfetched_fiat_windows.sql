-- Fiat history since registration that no landed page with a data array covers, in windows of 30 days.
with c as (
  select id_user, kind, transaction_type, least(end_time, epoch_ms(fetched_at)) as e,
    case when json_array_length(body, '$.data') < 500 then begin_time else greatest(begin_time, 1 + list_min(
      list_transform(from_json(body -> '$.data', '["JSON"]'), lambda x: cast(x->>'createTime' as bigint)))) end as s
  from fiat_pages where case when json_valid(body) then json_type(body, '$.data') end = 'ARRAY'
),
h as (select id_user, kind, transaction_type, epoch_ms(cast(cast(min(registered_at) as date) as timestamp)) as lo,
        epoch_ms(timestamp '2025-01-01') as hi
      from accounts cross join (values ('transfer', 0), ('transfer', 1), ('trade', 0), ('trade', 1)) k(kind, transaction_type)
      group by 1, 2, 3),
m as (select h.*, c.s, c.e from h join c using (id_user, kind, transaction_type) where s < e
      union all select *, hi, hi from h where lo < hi),
b as (select *, max(e) over (partition by id_user, kind, transaction_type order by s, e rows between unbounded preceding and 1 preceding) as held from m),
g as (select *, greatest(lo, coalesce(held, lo)) as since, least(s, hi) as until from b where greatest(lo, coalesce(held, lo)) < least(s, hi)),
x as (select *, unnest(range(since, until, 2592000000)) as start_ms from g)
select id_user, kind, transaction_type, make_timestamp(start_ms * 1000) as window_start,
  make_timestamp(least(start_ms + 2592000000, until) * 1000) as window_end, start_ms as begin_time,
  least(start_ms + 2592000000, until) as end_time
from x
