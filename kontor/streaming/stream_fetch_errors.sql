-- Hourly request, error and rate-limit counts per endpoint.
select endpoint, date_trunc('hour', fetched_at) as hour, count(*) as n_requests, count(error) as n_errors,
  count(*) filter (where starts_with(lower(trim(error)), 'apierror(code=-1003)')) as n_rate_limited,
  count(error) / count(*) as error_rate
from fetch_log group by 1, 2
