-- Dividend income per user, asset and month.
with r as (
  select id_user, fetched_at, unnest(from_json(body, '{"rows":["JSON"]}').rows) as r
  from dividend_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
),
d as (select distinct on (id_user, r->>'id') id_user, r->>'asset' as asset,
        cast(date_trunc('month', make_timestamp(cast(r->>'divTime' as bigint) * 1000)) as date) as month,
        cast(r->>'amount' as decimal(38,12)) as amount
      from r where regexp_full_match(r->>'amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
select id_user, asset, month, count(*) as n_dividends, sum(amount)::double as amount from d group by 1, 2, 3
