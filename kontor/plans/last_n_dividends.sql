-- Newest N dividends per user and asset, N = days from the effective start to the run time.
with r as (
  select id_user, fetched_at, unnest(from_json(body, '{"rows":["JSON"]}').rows) as r
  from dividend_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
),
n as (select id_user, cast(date_diff('day', cast(greatest(timestamp '2024-06-01', registered_at) as date),
        date '2024-12-01') as integer) as n from accounts),
d as (select distinct on (id_user, r->>'id') id_user, r->>'asset' as asset, r->>'id' as id,
        cast(r->>'amount' as double) as amount, make_timestamp(cast(r->>'divTime' as bigint) * 1000) as div_time
      from r where r->>'id' is not null and regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
k as (select d.*, n.n, row_number() over (partition by d.id_user, asset
        order by div_time desc nulls last, cast(id as decimal(38,0)) desc, id desc) as rn
      from d join n on n.id_user = d.id_user)
select id_user, asset, id, amount, div_time, cast(rn as integer) as rn from k where rn <= n
