-- Coins to add, delete or keep when the second-newest coin fetch is synced to the newest.
with t as (select max(fetched_at) as new from coin_feed),
o as (select max(fetched_at) as old from coin_feed where fetched_at < (select new from t)),
inc as (select distinct coin from coin_feed where fetched_at = (select new from t)),
sto as (select distinct coin from coin_feed where fetched_at = (select old from o))
select coin, 'add' as action from inc where coin not in (select coin from sto)
union all select coin, 'delete' from sto where coin not in (select coin from inc)
union all select coin, 'keep' from inc where coin in (select coin from sto)
