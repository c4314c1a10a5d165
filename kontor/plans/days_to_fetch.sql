-- Calendar days of dividend history the next run asks for, per user.
select id_user, cast(date_diff('day', cast(greatest(timestamp '2024-06-01', registered_at) as date),
  date '2024-12-01') as integer) as limit_div from accounts
