-- Fiat records created in the one-day gaps between the 31-day-stepped backfill windows.
with r as (
  select id_user, kind, unnest(from_json(body, '{"data":["JSON"]}').data) as r
  from fiat_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
),
w as (select s, s + interval 30 day as e
      from (select unnest(generate_series(timestamp '2017-01-01', timestamp '2025-01-01', interval 31 day)) as s)),
c as (select distinct on (id_user, kind, r->>'orderNo') id_user, kind, r->>'orderNo' as orderno,
        make_timestamp(cast(r->>'createTime' as bigint) * 1000) as create_time
      from r where r->>'createTime' is not null)
select * from c where not exists (select 1 from w where c.create_time >= w.s and c.create_time <= w.e)
