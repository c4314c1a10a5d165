-- Action per API request from its error text.
select request_id, id_user, endpoint,
  case when error is null then 'ok'
       when starts_with(lower(trim(error)), 'apierror(code=-1121)') then 'skip'
       when starts_with(lower(trim(error)), 'apierror(code=-1003)') then 'retry'
       else 'abort' end as action
from fetch_log
