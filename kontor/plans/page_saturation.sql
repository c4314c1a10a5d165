-- Dividend pages at the 500-row cap.
with p as (select distinct * from dividend_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false))
select id_user, asset, fetched_at,
  cast(coalesce(len(from_json(body, '{"rows":["JSON"]}').rows), 0) as integer) as n_rows,
  coalesce(len(from_json(body, '{"rows":["JSON"]}').rows), 0) >= 500 as saturated
from p
