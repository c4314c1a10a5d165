-- Start of the next incremental fetch per user.
select id_user, greatest(timestamp '2024-06-01', registered_at) as start_date from accounts
