-- Per landed history page: records on it, records that other pages say it should hold, and those it lacks.
with raw as (
  select distinct 'transfer_pages' as source, id_user, direction as history, start_time as s, end_time as e, fetched_at, body,
    case when case when json_valid(body) then json_type(body) end = 'ARRAY' then from_json(body, '["JSON"]') end as r
  from transfer_pages
  union all
  select distinct 'fiat_pages', id_user, kind || ' ' || transaction_type, begin_time, end_time, fetched_at, body,
    case when case when json_valid(body) then json_type(body, '$.data') end = 'ARRAY' then from_json(body -> '$.data', '["JSON"]') end
  from fiat_pages
  union all
  select distinct 'dividend_pages', id_user, asset, null, null, fetched_at, body,
    case when case when json_valid(body) then json_type(body, '$.rows') end = 'ARRAY' then from_json(body -> '$.rows', '["JSON"]') end
  from dividend_pages
),
p as (select row_number() over () as page, source, id_user, history, s, e, epoch_us(fetched_at) as f, fetched_at, r from raw where r is not null),
u as (select page, source, id_user, history, unnest(r) as x from p),
l as (
  select page, source, id_user, if(source = 'dividend_pages', x->>'asset', history) as part,
    case when source = 'fiat_pages' then x->>'orderNo' when source = 'dividend_pages' then x->>'id'
         when history = 'deposit' then (x->>'txId') || chr(10) || (x->>'coin') else x->>'id' end as id,
    case when source = 'fiat_pages' then cast(x->>'createTime' as bigint) when source = 'dividend_pages' then cast(x->>'divTime' as bigint)
         when history = 'deposit' then cast(x->>'insertTime' as bigint)
         else epoch_ms(try_strptime(x->>'applyTime', '%Y-%m-%d %H:%M:%S')) end as t
  from u
),
k as (select source, id_user, part, id, min(t) as t from l where id is not null and t is not null group by all),
o as (select distinct page, source, id_user, part, id from l where id is not null and t is not null),
h as (select page, count(*) as n, min(t) as oldest from o join k using (source, id_user, part, id) group by page),
x as (
  select p.page, k.id, o.id is null as lacks
  from p left join h using (page)
  join k on k.source = p.source and k.id_user = p.id_user and (k.part = p.history or (p.source = 'dividend_pages' and p.history is null))
    and k.t >= coalesce(p.s, 0) and k.t < coalesce(p.e, k.t + 1) and k.t * 1000 < p.f and (len(p.r) < 500 or k.t > h.oldest)
  left join o on o.page = p.page and o.id = k.id
),
c as (select page, count(*) as n, count(*) filter (lacks) as m from x group by page)
select source, id_user, fetched_at, coalesce(h.n, 0) as n_records, coalesce(c.n, 0) as n_expected, coalesce(c.m, 0) as n_missing
from p left join h using (page) left join c using (page)
