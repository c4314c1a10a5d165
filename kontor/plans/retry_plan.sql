-- Request targets whose latest attempt was rate limited.
with g as (
  select id_user, endpoint, symbol, window_start,
    arg_max(fetched_at, (fetched_at, request_id)) as last_at,
    arg_max(coalesce(starts_with(lower(trim(error)), 'apierror(code=-1003)'), false), (fetched_at, request_id)) as retry,
    count(*) as attempts
  from fetch_log group by 1, 2, 3, 4
)
select id_user, endpoint, symbol, window_start, last_at as last_failed_at, attempts from g where retry
