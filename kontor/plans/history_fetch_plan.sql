-- Time of each user's six transfer histories that no landed page covers, in windows of 30 days.
with p as (
  select id_user, 'crypto ' || direction as history, start_time as s, end_time as e, fetched_at,
    case when case when json_valid(body) then json_type(body) end = 'ARRAY' then from_json(body, '["JSON"]') end as r
  from transfer_pages
  union all
  select id_user, 'fiat ' || case when kind = 'transfer' then if(transaction_type = 0, 'deposit', 'withdraw')
      else if(transaction_type = 0, 'buy', 'sell') end, begin_time, end_time, fetched_at,
    case when case when json_valid(body) then json_type(body, '$.data') end = 'ARRAY'
      then from_json(body -> '$.data', '["JSON"]') end
  from fiat_pages
),
c as (
  select id_user, history, least(e, epoch_ms(fetched_at)) as e,
    case when len(r) < 500 then s else greatest(s, 1 + list_min(list_transform(r, lambda x: coalesce(
      cast(x->>'insertTime' as bigint), cast(x->>'createTime' as bigint), epoch_ms(cast(x->>'applyTime' as timestamp)))))) end as s
  from p where r is not null
),
h as (select distinct id_user, history, epoch_ms(timestamp '2017-01-01') as lo, epoch_ms(timestamp '2025-03-01') as hi
      from accounts cross join (values ('crypto deposit'), ('crypto withdraw'), ('fiat deposit'), ('fiat withdraw'),
                                ('fiat buy'), ('fiat sell')) t(history)),
m as (select h.*, c.s, c.e from h join c using (id_user, history) where s < e union all select *, hi, hi from h),
b as (select *, max(e) over (partition by id_user, history order by s, e rows between unbounded preceding and 1 preceding) as held from m),
g as (select *, greatest(lo, coalesce(held, lo)) as since, least(s, hi) as until from b where greatest(lo, coalesce(held, lo)) < least(s, hi)),
x as (select *, unnest(range(since, until, 2592000000)) as start_ms from g)
select id_user, history, start_ms, least(start_ms + 2592000000, until) as end_ms from x
