-- Accepted sign-ups: well-formed new nicknames, first request per nickname.
with ok as (
  select * from signups
  where nickname is not null and nickname <> '' and length(nickname) <= 10
    and nickname not in (select nickname from accounts where nickname is not null)
)
select arg_min(request_id, (submitted_at, request_id)) as request_id, nickname,
  arg_min(submitted_at, (submitted_at, request_id)) as registered_at
from ok group by nickname
