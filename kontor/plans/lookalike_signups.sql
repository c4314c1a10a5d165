-- Every sign-up and account whose nicknames are at most one edit apart, by comparing all of them.
with s as (select request_id, nickname, translate(trim(nickname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as a from signups),
u as (select id_user, nickname as existing_nickname, translate(trim(nickname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as b from accounts),
p as (select *, list_filter(range(1, length(a) + 1), lambda i: a[:i - 1] || a[i + 1:] = b) as d,
        list_filter(range(1, length(b) + 1), lambda i: b[:i - 1] || b[i + 1:] = a) as n,
        list_filter(range(1, length(a) + 1), lambda i: a[:i - 1] || a[i + 1:] = b[:i - 1] || b[i + 1:]) as r
      from s join u on a <> '' and b <> '' and abs(length(a) - length(b)) <= 1)
select request_id, id_user, nickname, existing_nickname, if(a = b, 0, 1)::int as edits
from p where a = b or len(d) > 0 or len(n) > 0 or (length(a) = length(b) and len(r) > 0)
