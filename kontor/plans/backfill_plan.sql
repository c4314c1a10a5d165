-- Fiat-history request windows per user: from the registration day, 30-day windows one after another.
select id_user, s as window_start, s + interval 30 day as window_end,
  epoch_us(s) // 1000 as begin_time, epoch_us(s + interval 30 day) // 1000 as end_time
from (select id_user, unnest(generate_series(cast(cast(registered_at as date) as timestamp),
        timestamp '2025-01-01', interval 30 day)) as s
      from accounts where cast(cast(registered_at as date) as timestamp) <= timestamp '2025-01-01')
