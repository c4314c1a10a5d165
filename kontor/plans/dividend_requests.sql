-- Dividend requests per user and listed asset: again after a full page, else the days since the last run.
with a as (select distinct coin as asset from coin_feed where coin is not null and fetched_at =
             (select max(fetched_at) from coin_feed where fetched_at < timestamp '2025-03-01')),
p as (select id_user, asset, fetched_at, json_array_length(body, '$.rows') as n from dividend_pages
      where fetched_at < timestamp '2025-03-01'
        and case when json_valid(body) then json_type(body, '$.rows') end = 'ARRAY'),
g as (select u.id_user, a.asset,
        date_diff('day', cast(greatest(timestamp '2024-06-01', registered_at) as date), date '2025-03-01') as days,
        exists (select 1 from p f where f.id_user = u.id_user and f.asset is null and f.n >= 500
                and not exists (select 1 from p o where o.id_user = u.id_user and o.asset = a.asset
                                and o.fetched_at > f.fetched_at)) as again
      from accounts u cross join a)
select id_user, asset, case when again then 'refetch' else 'update' end as reason,
  cast(case when again then 500 else days end as int) as request_limit
from g where again or days >= 1
