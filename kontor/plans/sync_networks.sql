-- (coin, network) pairs to add, delete or keep between the two newest coin fetches.
with t as (select max(fetched_at) as new from coin_feed),
o as (select max(fetched_at) as old from coin_feed where fetched_at < (select new from t)),
n as (select fetched_at, coin, unnest(from_json(payload->'networkList', '["JSON"]'))->>'network' as network
      from coin_feed where coalesce(case when json_valid(payload) then json_type(payload) end = 'OBJECT', false)),
inc as (select distinct coin, network from n where fetched_at = (select new from t)),
sto as (select distinct coin, network from n where fetched_at = (select old from o))
select coin, network, 'add' as action from inc where (coin, network) not in (select (coin, network) from sto)
union all select coin, network, 'delete' from sto where (coin, network) not in (select (coin, network) from inc)
union all select coin, network, 'keep' from inc where (coin, network) in (select (coin, network) from sto)
